"""Daily intake pipeline that applies all four feeds to one warehouse. Intended to be run by an external scheduler.

Each job commits its tables together with a decision log and skips records that are already logged. An interrupted
run can therefore be restarted safely, and a rerun processes only newly arrived records.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks.operators.relational import union_all
from reelworks.plans import billing, catalogue, loading, playback, ratings, spellings
from reelworks.plans.delivery_counts import rewriting
from reelworks.policy import RUN_DATE
from reelworks.session import join_heavy_settings
from reelworks.sources.schemas import PRIMARY_KEYS
from reelworks.sources.scratch import map_concurrently, scratch_scope
from reelworks.sources.upkeep import merge_amendments, compact_small_folders
from reelworks.sources.warehouse import Warehouse

# Order matters: reviews reference films, inbox payments can block purchases, and purchases affect routing.
# No chain reads a table that another writes, so the chains run concurrently.
DATED_JOB_CHAINS = (
    (loading.load_inbox,),
    (catalogue.ingest_films, ratings.incremental_ratings),
    (loading.append_payments, loading.append_dues, billing.process_purchases),
)

# The expression summed for each table's reconciliation control total.
CONTROL_TOTAL_COLUMNS = {
    "films": "rating",
    "payments": "amount",
    "payments_due": "amount",
    "servers": "free_bandwidth",
    "viewings": "int(view_end IS NULL)",
}


def apply_feeds(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Apply the inbox, purchases, play requests and playback events, each on top of the preceding feeds' changes.

    Load the export first if the warehouse is not yet loaded. If ``unify_spellings`` has run, first normalize the feeds
    to the warehouse's spellings. Return each table's ``rows_before`` (at load time), ``rows_after``, and a
    ``control_total`` of its ratings, amounts, free bandwidth or open views.
    """
    tables = run_intake_jobs(Warehouse(spark, input_dir, output_dir), run_date)
    grouped_by_table = union_all(
        tables[name].selectExpr(
            f"'{name}' AS table_name",
            f"double({CONTROL_TOTAL_COLUMNS.get(name, 0)}) AS control",
        )
        for name in PRIMARY_KEYS
    ).groupBy("table_name")
    totals_after = grouped_by_table.agg(
        F.count("*").alias("rows_after"),
        F.round(F.sum("control"), 8).alias("control_total"),
    )
    counts_before = tables[loading.LOAD_REPORT].selectExpr(
        "table_name", "rows_written AS rows_before"
    )
    return counts_before.join(totals_after, "table_name", "left").fillna(0)


def run_intake_jobs(tables: Warehouse, run_date: date) -> Warehouse:
    """Run the intake jobs and return the updated warehouse."""
    job_args = tables.spark, tables.export.folder, tables.folder.path
    with join_heavy_settings(tables.spark), scratch_scope():
        if loading.LOAD_REPORT not in tables:
            loading.load_warehouse(*job_args)
        elif spellings.is_unified(tables):
            spellings.respell_feeds(*job_args, run_date)
        map_concurrently(
            tables.spark,
            lambda chain: [job(*job_args, run_date) for job in chain],
            DATED_JOB_CHAINS,
        )
        playback.serve_play_requests(*job_args)
        tables = Warehouse(*job_args)
        with tables.commit() as commit:
            # Files submitted today are not on any server yet, so events that reference them use no bandwidth.
            playback.store_reported_views(
                tables, commit, tables.export.table("film_files")
            )
        compact_tables(tables)
    return tables


def compact_tables(tables: Warehouse) -> None:
    """Merge end-time amendments into heavily amended monthly partitions, then compact every table's small folders."""
    with rewriting(tables, "viewings"):
        merge_amendments(tables, "viewings")
    for name in tables:
        with rewriting(tables, name):
            compact_small_folders(tables, name)
