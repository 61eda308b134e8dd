"""Partitioning schemes for large tables and dated reports, so that updates rewrite only the affected partitions."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelworks.functions.calendar import day_of, week_bounds, week_start

MONTH, DAY = len("2024-03"), len("2024-03-30")


def period_of(folder: str) -> str:
    """Return a folder's partition value (a period or hash bucket)."""
    return folder.rpartition("=")[2]


def find_overlapping_folders(folders: list[str], other_folders: list[str]) -> list[str]:
    """Return the folders that may share a period with ``other_folders``. An unpartitioned folder matches any period."""
    if not all("=" in folder for folder in other_folders):
        return folders
    periods = set(map(period_of, other_folders))
    return [
        folder
        for folder in folders
        if "=" not in folder or period_of(folder) in periods
    ]


@dataclass(frozen=True)
class TimePartitioning:
    """Partitioning by a combination of date or timestamp columns, each truncated to ``length`` characters.

    If ``weekly`` is set, each date maps to the Sunday that starts its week.
    """

    columns: tuple[str, ...]
    length: int
    weekly: bool = False

    def of_row(self) -> Column:
        """Return an expression for each row's partition value."""
        days = map(week_start if self.weekly else day_of, self.columns)
        return F.concat_ws(
            "_", *(F.substring(day.cast("string"), 1, self.length) for day in days)
        )

    def value_of(self, folder: str, column: str) -> str:
        """Return the component of a folder's partition value that corresponds to ``column``."""
        return period_of(folder).split("_")[self.columns.index(column)]

    def may_hold(
        self, folder: str, column: str, start_date: date, end_date: date
    ) -> bool:
        """Return whether a partition may contain rows with ``column`` in the inclusive date range."""
        start_date = week_bounds(start_date)[0] if self.weekly else start_date
        return (
            str(start_date)[: self.length]
            <= self.value_of(folder, column)
            <= str(end_date)[: self.length]
        )


@dataclass(frozen=True)
class HashPartitioning:
    """Partitioning into ``count`` buckets by a hash of ``columns``, for tables without a time column."""

    columns: tuple[str, ...]
    count: int

    def of_row(self) -> Column:
        """Return an expression for each row's hash bucket."""
        return F.pmod(F.xxhash64(*self.columns), F.lit(self.count)).cast("string")


TIME_PARTITIONING = {
    "payments": TimePartitioning(("paid_on",), MONTH),
    "connections": TimePartitioning(("conn_ts",), MONTH),
    # Load is computed by view time and charts by connection time. The two months rarely differ.
    "viewings": TimePartitioning(("view_ts", "conn_ts"), MONTH),
    "view_ends": TimePartitioning(("view_ts", "conn_ts"), MONTH),
    "assembled_views": TimePartitioning(("view_ts",), DAY, weekly=True),
    # Streaming deduplication state, partitioned by a timestamp that all duplicates of a row share.
    "seen_by_ledger": TimePartitioning(("view_ts",), DAY, weekly=True),
    "seen_by_assembly": TimePartitioning(("view_ts",), DAY, weekly=True),
    "seen_by_charts": TimePartitioning(("view_ts",), DAY, weekly=True),
    "seen_by_trends": TimePartitioning(("view_ts",), DAY, weekly=True),
    "seen_by_sittings": TimePartitioning(("view_ts",), DAY, weekly=True),
    # Hash the full key so that a heavily reviewed film does not skew one bucket.
    "seen_by_ratings": HashPartitioning(("film_id", "user_id"), 32),
    "sittings": TimePartitioning(("ended_at",), DAY, weekly=True),
    "weekly_view_counts": TimePartitioning(("week_start",), DAY),
    "weekly_charts": TimePartitioning(("week_start",), DAY),
    "start_counts": TimePartitioning(("period_start",), DAY),
    "trending_films": TimePartitioning(("period_start",), DAY),
    "review_sums": HashPartitioning(("film_id",), 32),
    "live_ratings": HashPartitioning(("film_id",), 32),
    "chart_history": TimePartitioning(("week_start",), DAY),
    "rebalance_plans": TimePartitioning(("week_start",), DAY),
    "prefetch_orders": TimePartitioning(("run_date",), DAY),
    "audience_reports": TimePartitioning(("run_date",), DAY),
    "audit_summaries": TimePartitioning(("run_date",), DAY),
    "warehouse_violations": TimePartitioning(("run_date",), DAY),
    "erasures": TimePartitioning(("cut_off",), DAY),
}

# In a loaded warehouse, these tables are bucketed by connection key within each partition to join without a shuffle.
BUCKETED_TABLES = ("connections", "viewings")
# Target size range of exported views per bucket, used to choose the bucket count at load time.
MIN_BUCKET_BYTES = 1 << 20
MAX_BUCKET_BYTES = 256 << 20

# Late-arriving view end times are rare but touch nearly every monthly partition, so they are staged in a separate
# table until compaction. That table uses the same partitioning as the table it amends.
AMENDMENT_TABLES = {"viewings": "view_ends"}
