"""Data quality checks for primary keys, foreign keys, required fields, ranges and dates. Audited tables are not modified.

The individual checks and ``integrity_audit`` read tables from ``output_dir`` and fall back to the export.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks.operators import constraints, integrity, spellings
from reelworks.operators.integrity import VIOLATION_COLUMNS, Tables
from reelworks.operators.relational import union_all
from reelworks.plans import inputs, intake
from reelworks.policy import RUN_DATE
from reelworks.session import join_heavy_settings
from reelworks.sources.export import Export
from reelworks.sources.schemas import EXPORTED_TABLES, PRIMARY_KEYS
from reelworks.sources.scratch import materialize, run_concurrently
from reelworks.sources.warehouse import Warehouse


def integrity_audit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Check primary keys, foreign keys, required columns, ranges and dates, and store every violation.

    Returns a summary per rule, which is also stored under the run date.
    """
    tables = Warehouse(spark, input_dir, output_dir)
    violations = materialize(
        integrity.find_core_violations(_prepare_audit_tables(tables), run_date)
    )
    with tables.commit() as commit:
        commit.replace("violations", violations)
        commit.replace_day(
            "audit_summaries", integrity.summarize_violations(violations), run_date
        )
    return tables.on_day("audit_summaries", run_date)


def audit_warehouse(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Write the live tables' violations for the run date, flagging those absent from the export as ``is_new``.

    If none of the tables is stored yet, the export is loaded and its feeds are applied first.
    """
    tables = Warehouse(spark, input_dir, output_dir)
    export_tables = {name: tables.export.listings(name) for name in PRIMARY_KEYS}

    def audit_export() -> DataFrame:
        return materialize(
            integrity.find_value_violations(export_tables, run_date)
        ).withColumn("is_new", F.lit(False))

    def audit_live_tables() -> tuple[Warehouse, DataFrame]:
        live_tables = (
            tables
            if any(name in tables for name in PRIMARY_KEYS)
            else intake.run_intake_jobs(tables, run_date)
        )
        return live_tables, _find_live_violations(live_tables, run_date)

    # Ingestion runs many small steps that leave cores idle, so audit the export concurrently.
    with join_heavy_settings(spark):
        (live_tables, live_violations), export_violations = run_concurrently(
            spark, audit_live_tables, audit_export
        )
        violations = live_violations.join(
            export_violations, VIOLATION_COLUMNS, "left"
        ).fillna(True, "is_new")
        with live_tables.commit() as commit:
            commit.replace_day("warehouse_violations", violations, run_date)
    return live_tables.on_day("warehouse_violations", run_date)


def enforce_constraints(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Write each table's valid rows to ``kept_<table>`` and quarantine the rest in ``refused_rows``.

    Returns per-table counts of rows that are valid, violate a constraint, or reference a rejected row.
    """
    tables = Warehouse(spark, input_dir, output_dir)
    validated = constraints.validate_tables(
        {name: tables.unique(name) for name in PRIMARY_KEYS},
        _prepare_audit_tables(tables),
        run_date,
    )
    with tables.commit() as commit:
        for name, df in validated.items():
            commit.replace(f"kept_{name}", constraints.filter_valid_rows(df))
        commit.replace("refused_rows", constraints.refused_rows(validated))

    statuses = [
        df.select(F.lit(name).alias("table_name"), "status")
        for name, df in validated.items()
    ]
    counts = [
        F.count_if(F.col("status") == status).alias(f"n_{status}")
        for status in ("kept", "broken", "dependent")
    ]
    return (
        union_all([inputs.table_names(spark), *statuses])
        .groupBy("table_name")
        .agg(*counts)
    )


def check_primary_keys(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find duplicate primary keys in the fact tables and the genre and cast lists."""
    return integrity.find_duplicate_keys(
        _prepare_audit_tables(Warehouse(spark, input_dir, output_dir))
    ).drop("check_name", "rule")


def check_lookup_keys(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find containers, codecs, plans, actors, cards and devices with conflicting attributes for the same key."""
    return integrity.find_lookup_conflicts(
        _prepare_audit_tables(Warehouse(spark, input_dir, output_dir))
    )


def check_foreign_keys(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find rows that reference a nonexistent film, user, card, device, file, server or connection."""
    return integrity.dangling_links(
        _prepare_audit_tables(Warehouse(spark, input_dir, output_dir))
    ).drop("check_name")


def check_lookup_links(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find files, container blocks, payments and payments due that reference a nonexistent container or plan."""
    tables = _prepare_audit_tables(Warehouse(spark, input_dir, output_dir))
    container_violations = integrity.dangling_links(
        tables, integrity.CONTAINER_FOREIGN_KEYS
    )
    return container_violations.unionByName(
        integrity.broken_rules(tables, integrity.PLAN_RULES)
    ).drop("check_name")


def check_required(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find rows with a null in a required column or a string that exceeds its length limit."""
    return _find_row_violations(
        Warehouse(spark, input_dir, output_dir), integrity.build_required_rules()
    )


def check_folded_records(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find nested actor, award win, card and device records that violate a not-null or length constraint."""
    return _find_row_violations(
        Warehouse(spark, input_dir, output_dir), integrity.build_record_rules()
    )


def check_ranges(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find rows with an out-of-range score, size, quality, coordinate, card expiry, price or interval."""
    return _find_row_violations(
        Warehouse(spark, input_dir, output_dir), integrity.build_range_rules()
    )


def check_dates(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Find films, award wins and payments dated after the run date, and due dates on or before it."""
    return _find_row_violations(
        Warehouse(spark, input_dir, output_dir), integrity.build_date_rules(run_date)
    )


def check_spellings(
    spark: SparkSession, input_dir: str, collation: str = spellings.COLLATION
) -> DataFrame:
    """Find IDs and names in the export and its purchases that differ from others only by case or trailing spaces.

    Each variant includes the most frequent spelling and whether it causes a key collision under the collation.
    """
    export = Export(spark, input_dir)
    return spellings.find_variant_spellings(
        {name: export.read(name) for name in [*EXPORTED_TABLES, "purchases"]}, collation
    )


def _find_row_violations(
    tables: Warehouse, row_rules: list[integrity.RowRule]
) -> DataFrame:
    return integrity.broken_rules(_prepare_audit_tables(tables), row_rules).drop(
        "check_name"
    )


def _find_live_violations(tables: Warehouse, run_date: date) -> DataFrame:
    """Find violations in the live tables.

    Amendments never change primary or foreign keys, so they are joined in only for row-level rules.
    """
    unamended = tables.unamended()
    value_violations, key_violations = run_concurrently(
        tables.spark,
        lambda: materialize(
            integrity.find_value_violations(
                _prepare_audit_tables(tables),
                run_date,
                _prepare_audit_tables(unamended),
            )
        ),
        lambda: materialize(
            integrity.repeated_keys(
                {name: unamended.unique(name) for name in PRIMARY_KEYS}
            )
        ),
    )
    return value_violations.unionByName(key_violations.select(VIOLATION_COLUMNS))


def _prepare_audit_tables(tables: Warehouse) -> Tables:
    """Return the tables to audit, with duplicates preserved and one card row per holder."""
    audit_tables = {
        name: tables[name] if name in tables else tables.export.listings(name)
        for name in PRIMARY_KEYS
    }
    audit_tables["viewings"] = tables["viewings"]
    if "cards" in tables:
        audit_tables["cards"] = audit_tables["cards"].join(
            tables["card_holders"], "card_id", "left"
        )
    return audit_tables
