"""Write the eight exported tables as text dumps and bulk-load them back.

A dump is a directory with one file or subdirectory per table, named after the table. See ``sources.text_dump`` for the
supported layouts. ``charset`` is UTF-8 or Latin-1.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelworks.functions.fields import checksum_value
from reelworks.operators.relational import union_all
from reelworks.plans.loading import load_export
from reelworks.sources.export import Export, StoredExport, deduplicate_by_key
from reelworks.sources.schemas import EXPORTED_TABLES, ddl
from reelworks.sources.scratch import (
    map_concurrently,
    materialize,
    new_folder,
    scratch_scope,
)
from reelworks.sources.text_dump import (
    cast_columns_to_text,
    get_text_layout,
    parse_records,
)
from reelworks.sources.warehouse import Warehouse

QUARANTINE = "dump_quarantine"
TYPED_TABLES = {name: f"dump_{name}" for name in EXPORTED_TABLES}


def write_text_dump(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    layout: str = "escaped",
    charset: str = "UTF-8",
) -> DataFrame:
    """Write the deduplicated export to the output directory as text. Return the control totals expected on load."""
    export = Export(spark, input_dir)
    text_layout = get_text_layout(layout, charset)
    tables = {
        name: deduplicate_by_key(name, export.read(name)) for name in EXPORTED_TABLES
    }
    dump_dir = output_dir or new_folder(spark, "dump")
    map_concurrently(
        spark,
        lambda name: text_layout.write(
            cast_columns_to_text(tables[name]), f"{dump_dir}/{name}"
        ),
        tables,
    )
    return union_all(_compute_control_totals(name, df) for name, df in tables.items())


def load_text_dump(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    layout: str = "escaped",
    charset: str = "UTF-8",
    go_live: bool = False,
) -> DataFrame:
    """Load the dump in the input directory into typed ``dump_<name>`` tables and quarantine invalid records.

    With ``go_live``, also reinitialize the warehouse from the valid rows, as ``load_warehouse`` does from an export.
    Return the loaded and rejected record counts, null count and control total for each column.
    """
    tables = Warehouse(spark, input_dir, output_dir)
    text_layout = get_text_layout(layout, charset)

    def parse_table(name: str) -> DataFrame:
        schema = StructType.fromDDL(ddl(name))
        return materialize(
            parse_records(
                text_layout.read(spark, f"{input_dir}/{name}", schema.names), schema
            )
        )

    with scratch_scope():
        parsed_tables = dict(
            zip(EXPORTED_TABLES, map_concurrently(spark, parse_table, EXPORTED_TABLES))
        )
        valid_tables = {
            name: df.filter("reason IS NULL").select(*EXPORTED_TABLES[name])
            for name, df in parsed_tables.items()
        }
        if go_live:
            load_export(tables, StoredExport(spark, input_dir, valid_tables))
        with tables.commit() as commit:
            for name, df in valid_tables.items():
                commit.replace(TYPED_TABLES[name], df)
            commit.replace(
                QUARANTINE,
                union_all(
                    _get_rejected_records(name, df)
                    for name, df in parsed_tables.items()
                ),
            )

    rejected_counts = (
        F.count_if(F.col("reason") == reason).alias(f"n_{reason}")
        for reason in ("malformed", "unreadable")
    )
    totals = union_all(
        _compute_control_totals(name, tables[typed_name])
        for name, typed_name in TYPED_TABLES.items()
    )
    return (
        totals.join(
            tables[QUARANTINE].groupBy("table_name").agg(*rejected_counts),
            "table_name",
            "left",
        )
        .fillna(0)
        .withColumnRenamed("n_rows", "n_loaded")
        .select(
            "table_name",
            "column_name",
            "n_loaded",
            "n_malformed",
            "n_unreadable",
            "n_null",
            "control_total",
        )
    )


def _get_rejected_records(name: str, records: DataFrame) -> DataFrame:
    rejected = records.filter("reason IS NOT NULL")
    return rejected.select(
        F.lit(name).alias("table_name"), "reason", "bad_columns", "raw_text"
    )


def _compute_control_totals(name: str, rows: DataFrame) -> DataFrame:
    column_stats = (
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull(field.name)).alias("n_null"),
            F.zeroifnull(F.sum(checksum_value(field)).cast("double")).alias(
                "control_total"
            ),
        )
        for field in rows.schema
    )
    return rows.agg(F.array(*column_stats).alias("columns")).select(
        F.lit(name).alias("table_name"), F.inline("columns")
    )
