"""Warehouse ingestion jobs: full loads of the export and incremental loads of raw inbox records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks.operators import inbox
from reelworks.operators.changes import validate_inserts
from reelworks.operators.purchases import to_due_rows, to_payment_rows
from reelworks.operators.relational import estimate_size_bytes, union_all
from reelworks.plans import inputs
from reelworks.policy import RUN_DATE
from reelworks.sources.export import NESTED_TABLES, Export, deduplicate_by_key
from reelworks.sources.layout import MAX_BUCKET_BYTES, MIN_BUCKET_BYTES
from reelworks.sources.schemas import EXPORTED_TABLES, LOADED_KEYS, PRIMARY_KEYS
from reelworks.sources.scratch import map_concurrently, materialize
from reelworks.sources.warehouse import BUCKETS_NOTE, Commit, Warehouse

LOAD_REPORT = "load_report"
QUARANTINE = "inbox_quarantine"
RECORD_TABLES = {kind: f"inbox_{kind}s" for kind in inbox.RECORD_SCHEMAS}


def load_warehouse(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    n_buckets: int | None = None,
) -> DataFrame:
    """Overwrite the twenty entity, bridge and fact tables from the export, deduplicated by key.

    Logs, derived tables and metadata for the previous tables are dropped, and streams restart from the beginning.
    Fail before writing anything if an exported table does not match its declared schema. Return each table's
    ``rows_in`` (including duplicates) and ``rows_written``.

    Later joins of views and connections run in ``n_buckets`` tasks. The default is based on the size of the views.
    """
    tables = Warehouse(spark, input_dir, output_dir)
    map_concurrently(spark, tables.export.verify, EXPORTED_TABLES)
    load_export(tables, tables.export, n_buckets)
    return tables[LOAD_REPORT]


def load_export(
    tables: Warehouse,
    export: Export,
    n_buckets: int | None = None,
    extra_tables: dict[str, DataFrame] | None = None,
) -> None:
    """Reinitialize the warehouse from an export and any extra tables, then write a load report."""
    with tables.commit(
        {BUCKETS_NOTE: n_buckets or _choose_bucket_count(export)}
    ) as commit:
        commit.start_afresh()
        for name in LOADED_KEYS:
            commit.replace(name, deduplicate_by_key(name, export.table(name)))
        for name, df in (extra_tables or {}).items():
            commit.replace(name, df)
    with tables.commit() as commit:
        commit.replace(LOAD_REPORT, _build_load_report(tables, export))


def _choose_bucket_count(export: Export) -> int:
    """Choose enough buckets to stay under the maximum size, scaling up to one per core if the minimum size allows."""
    n_bytes = estimate_size_bytes(export.read("viewings"))
    n_cores = export.spark.sparkContext.defaultParallelism
    return max(
        n_bytes // MAX_BUCKET_BYTES + 1, min(n_bytes // MIN_BUCKET_BYTES, n_cores)
    )


def _build_load_report(tables: Warehouse, export: Export) -> DataFrame:
    counts = [inputs.table_names(tables.spark)]
    for name in PRIMARY_KEYS:
        source, rows_in_expr = _get_source_rows(export, name)
        counts.append(
            source.selectExpr(f"'{name}' AS table_name", f"{rows_in_expr} AS rows_in")
        )
        counts.append(
            tables[name].selectExpr(f"'{name}' AS table_name", "1 AS written")
        )
    grouped_by_table = union_all(counts).groupBy("table_name")
    return grouped_by_table.agg(
        F.zeroifnull(F.sum("rows_in")).alias("rows_in"),
        F.count("written").alias("rows_written"),
    )


def _get_source_rows(export: Export, name: str) -> tuple[DataFrame, str]:
    """Return a table's source rows in the export and a SQL expression for the number of rows each one produces."""
    if name in NESTED_TABLES:
        return (
            export.read(NESTED_TABLES[name].owner),
            f"size({NESTED_TABLES[name].entries})",
        )
    return export.table(name), "1"


def load_inbox(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Load valid inbox messages into one typed table per kind and quarantine the rest. Return each message's status."""
    tables = Warehouse(spark, input_dir, output_dir)
    with tables.commit() as commit:
        store_messages(tables, commit, tables["inbox"], run_date)
    return inputs.read_logged_decisions(tables, tables["inbox"], "inbox_log")


def store_messages(
    tables: Warehouse, commit: Commit, messages: DataFrame, run_date: date
) -> None:
    """Validate unprocessed messages and append each to its typed table or the quarantine table."""
    new_messages = inputs.read_unprocessed_rows(
        tables, messages, "inbox_log"
    ).distinct()
    validated = materialize(inbox.validate_messages(new_messages, run_date))
    for kind, table in RECORD_TABLES.items():
        commit.append(table, inbox.get_accepted_records(validated, kind))
    commit.append(QUARANTINE, inbox.get_rejected_messages(validated))
    commit.append("inbox_log", validated.select("msg_id", "kind", "status"))


def typed_reviews(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse review messages into their declared types, keeping partially parsed records."""
    return inbox.parse_records(
        Warehouse(spark, input_dir, output_dir)["inbox"], "review"
    )


def append_payments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Append valid payment messages to ``payments``, rejecting duplicates by user and payment date."""
    tables = Warehouse(spark, input_dir, output_dir)
    validated = _validate_for_insert(
        tables, run_date, "payment", "payments", "payment_log"
    )
    with tables.commit() as commit:
        commit.append(
            "payments", to_payment_rows(validated.filter("status = 'appended'"))
        )
        commit.append(
            "payment_log",
            validated.select("msg_id", "user_id", "paid_on", "amount", "status"),
        )
    return inputs.read_logged_decisions(tables, tables["inbox"], "payment_log")


def append_dues(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Append valid payment-due messages to ``payments_due``, rejecting those for users who already have one."""
    tables = Warehouse(spark, input_dir, output_dir)
    validated = _validate_for_insert(tables, run_date, "due", "payments_due", "due_log")
    with tables.commit() as commit:
        commit.append(
            "payments_due", to_due_rows(validated.filter("status = 'appended'"))
        )
        commit.append(
            "due_log",
            validated.select("msg_id", "user_id", "due_on", "amount", "status"),
        )
    return inputs.read_logged_decisions(tables, tables["inbox"], "due_log")


def _validate_for_insert(
    tables: Warehouse, run_date: date, kind: str, target_table: str, log: str
) -> DataFrame:
    """Return the valid, unprocessed messages of one kind with their insert status for the target table."""
    messages = inputs.read_unprocessed_rows(tables, tables["inbox"], log)
    incoming = inbox.get_accepted_records(
        materialize(inbox.validate_messages_of_kinds(messages, run_date, kind)), kind
    )
    return materialize(
        validate_inserts(
            tables.around(target_table, incoming),
            incoming,
            PRIMARY_KEYS[target_table],
            "msg_id",
        )
    )
