"""All-time view counts by server, file and country, maintained incrementally as a ledger of timestamped deltas.

A view is counted under a null country when it is logged. Once its connection has also arrived, a pair of offsetting
deltas moves it to that connection's country. The counts at any cutoff are the sums of the earlier deltas, regardless
of how the input rows were ordered or batched.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.operators.history import with_country
from reelworks.operators.relational import join_skew_aware
from reelworks.sources.schemas import CONNECTION_KEY

DELIVERY_KEY = ["server_id", "file_id", "country"]
# Columns retained for a view until its connection arrives.
PENDING_VIEW_COLUMNS = [*CONNECTION_KEY, "server_id", "file_id", "logged_at"]


def with_connection(
    views: DataFrame, connections: DataFrame, countries: DataFrame
) -> DataFrame:
    """Add each view's ``country`` and ``connected_at``, the arrival time of its connection (null if unmatched).

    A connection is reported at its end time, or at its start time if still open. ``connections`` must be deduplicated.
    """
    arrivals = connections.selectExpr(
        *CONNECTION_KEY, "lon", "lat", "greatest(conn_ts, conn_end) AS connected_at"
    )
    return with_country(
        join_skew_aware(views, arrivals, CONNECTION_KEY), countries
    ).drop("lon", "lat")


def entries(views: DataFrame) -> DataFrame:
    """Convert views to ``n_views`` deltas effective at ``due_at``. Only ``is_new`` views emit the initial increment."""
    deltas_sql = """stack(3, string(NULL), logged_at, 1L, is_new,
                          string(NULL), located_at, -1L, country IS NOT NULL,
                          country, located_at, 1L, country IS NOT NULL) AS (country, due_at, n_views, applies)"""
    timestamped_views = views.withColumn(
        "located_at", F.greatest("logged_at", "connected_at")
    )
    return (
        timestamped_views.selectExpr("server_id", "file_id", deltas_sql)
        .filter("applies")
        .drop("applies")
    )


def compact_ledger(ledger: DataFrame, is_due: Column) -> DataFrame:
    """Merge due deltas into the totals (rows with a null ``due_at``). Pending deltas keep their timestamp."""
    return (
        ledger.groupBy(*DELIVERY_KEY, F.when(~is_due, F.col("due_at")).alias("due_at"))
        .agg(F.sum("n_before").alias("n_before"), F.sum("n_views").alias("n_views"))
        .filter("n_before <> 0 OR n_views <> 0")
    )
