"""Incrementally maintain the all-time view counts used for rebalancing, processing only new rows.

``delivery_counts`` holds the counts, ``pending_deliveries`` holds rows already read whose arrival time is past the
cut-off, and ``unconnected_views`` holds views with no matching connection. All three are committed atomically with a
checkpoint of the processed files and folders, so an interrupted or repeated run never double-counts. If a processed
source has been modified or deleted, for example by a data erasure, the counts are fully recomputed.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks.functions.calendar import week_bounds
from reelworks.operators import deliveries
from reelworks.operators.changes import matching_rows, exclude_existing_keys
from reelworks.operators.relational import union_all
from reelworks.plans import inputs
from reelworks.policy import RUN_DATE
from reelworks.sources.schemas import CONNECTION_KEY, VIEW_KEY, ddl
from reelworks.sources.scratch import materialize, scratch_scope
from reelworks.sources.warehouse import Warehouse

COUNTS = "delivery_counts"
PENDING = "pending_deliveries"
UNCONNECTED = "unconnected_views"
SOURCES_NOTE = f"{COUNTS}/sources"
CUT_OFF_NOTE = f"{COUNTS}/cut_off"
HISTORY_TABLES = ("viewings", "connections")

CutOff = datetime | date | str | None


def maintain_delivery_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    cut_offs: Sequence[CutOff] = (),
) -> DataFrame:
    """Update the view counts by server, file and country, and return their values before and after the last batch.

    Each entry in ``cut_offs`` runs one batch that adds the rows that arrived before it; None means no upper bound. By
    default, the first batch ends at the start of the run date's week and the second adds the remaining rows.
    """
    tables = Warehouse(spark, input_dir, output_dir)
    for cut_off in cut_offs or (week_bounds(run_date)[0], None):
        update_counts(tables, cut_off)
    counts = (
        tables[COUNTS].fillna("unknown", "country").groupBy(deliveries.DELIVERY_KEY)
    )
    return counts.agg(
        F.sum("n_before").alias("n_before"), F.sum("n_views").alias("n_after")
    )


def update_counts(tables: Warehouse, cut_off: CutOff = None) -> DataFrame:
    """Add rows that arrived before the cut-off and return ``n_views`` per delivery key. The cut-off never decreases."""
    cut_off_ts = (
        datetime.max if cut_off is None else datetime.fromisoformat(str(cut_off))
    )
    sources = {name: tables.sources(name) for name in (*HISTORY_TABLES, "countries")}
    checkpoint = {
        SOURCES_NOTE: " ".join(
            sorted(
                source_id for source_ids in sources.values() for source_id in source_ids
            )
        ),
        CUT_OFF_NOTE: max(cut_off_ts.isoformat(), tables.progress(CUT_OFF_NOTE) or ""),
    }
    if any(tables.progress(key) != value for key, value in checkpoint.items()):
        processed_sources = set((tables.progress(SOURCES_NOTE) or "").split())
        is_incremental = COUNTS in tables and sources[
            "countries"
        ].keys() <= processed_sources <= set(checkpoint[SOURCES_NOTE].split())
        is_due = F.col("due_at") < F.lit(checkpoint[CUT_OFF_NOTE]).cast("timestamp_ntz")
        with scratch_scope(), tables.commit(checkpoint) as commit:
            views = materialize(
                _get_new_views(tables, sources, processed_sources)
                if is_incremental
                else _all_views(tables)
            )
            ledger = union_all(
                [
                    deliveries.entries(views).withColumn("n_before", F.lit(0)),
                    *_carried(tables, is_incremental),
                ]
            )
            compacted = materialize(deliveries.compact_ledger(ledger, is_due))
            commit.replace(COUNTS, compacted.filter("due_at IS NULL").drop("due_at"))
            commit.replace(PENDING, compacted.filter("due_at IS NOT NULL"))
            commit.replace(
                UNCONNECTED,
                views.filter("connected_at IS NULL").select(
                    deliveries.PENDING_VIEW_COLUMNS
                ),
            )
    return tables[COUNTS].filter("n_views > 0").drop("n_before")


@contextmanager
def rewriting(tables: Warehouse, name: str) -> Iterator[None]:
    """Wrap a single-commit rewrite of a table to new folders, updating the checkpoint to avoid recounting its rows."""
    is_tracked = COUNTS in tables and name in HISTORY_TABLES
    if is_tracked:
        update_counts(tables, tables.progress(CUT_OFF_NOTE))
    previous_folders = tables.folders(name)
    previous_version = tables.version
    yield
    processed_sources = set((tables.progress(SOURCES_NOTE) or "").split())
    if (
        is_tracked
        and tables.version == previous_version + 1
        and processed_sources.issuperset(previous_folders)
    ):
        tables.note(
            {
                SOURCES_NOTE: " ".join(
                    sorted(
                        processed_sources.difference(previous_folders).union(
                            tables.folders(name)
                        )
                    )
                )
            }
        )


def _all_views(tables: Warehouse) -> DataFrame:
    views = _select_delivered_views(
        inputs.views(tables, "server_id", "file_id", "logged_at")
    )
    connections = inputs.once(
        tables, "connections", tables["connections"], "lon", "lat", "conn_end"
    )
    return deliveries.with_connection(views, connections, tables["countries"])


def _get_new_views(
    tables: Warehouse, sources: dict[str, dict[str, str]], processed_sources: set[str]
) -> DataFrame:
    """Join new views to connections from any source, and previously unmatched views to new connections only."""

    def read_sources(name: str, is_processed: bool) -> DataFrame:
        paths = (
            path
            for source_id, path in sources[name].items()
            if (source_id in processed_sources) == is_processed
        )
        return tables.spark.read.schema(ddl(name)).parquet(*paths)

    new_views = inputs.once(
        tables,
        "viewings",
        read_sources("viewings", is_processed=False),
        "server_id",
        "file_id",
        "logged_at",
    )
    if (
        tables.rests_on_export("viewings")
        and tables.export.sources("viewings").keys() - processed_sources
    ):
        # Unlike warehouse folders, export files may contain duplicates of already processed rows.
        new_views = exclude_existing_keys(
            read_sources("viewings", is_processed=True), new_views, VIEW_KEY
        )
    new_views = materialize(_select_delivered_views(new_views))
    unmatched_views = tables[UNCONNECTED].withColumn("is_new", F.lit(False))
    join_inputs = [
        (new_views, tables.around("connections", new_views)),
        (unmatched_views, read_sources("connections", is_processed=False)),
    ]
    return union_all(
        deliveries.with_connection(
            views,
            matching_rows(connections, views, CONNECTION_KEY),
            tables["countries"],
        )
        for views, connections in join_inputs
    )


def _select_delivered_views(views: DataFrame) -> DataFrame:
    return views.filter("server_id IS NOT NULL").select(
        *deliveries.PENDING_VIEW_COLUMNS, F.lit(True).alias("is_new")
    )


def _carried(tables: Warehouse, is_incremental: bool) -> list[DataFrame]:
    """Return the previous batch's ledger state. A full recompute keeps the old counts only for comparison."""
    if COUNTS not in tables:
        return []
    counts = tables[COUNTS].withColumn("n_before", F.col("n_views"))
    return (
        [counts, tables[PENDING]]
        if is_incremental
        else [counts.withColumn("n_views", F.lit(0))]
    )
