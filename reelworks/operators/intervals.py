"""Interval operations on views: per-device sessionization and detection of accounts used in two countries at once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelworks.functions.calendar import month_start, seconds_between
from reelworks.operators.relational import (
    join_skew_aware,
    with_running_aggregate,
    union_all,
    semi_join,
)
from reelworks.sources.scratch import materialize

SESSION_GAP_SECONDS = 30 * 60


def to_sessions(views: DataFrame) -> DataFrame:
    """Convert each view to a single-view session. A view that is open or ends before it starts has zero duration."""
    return views.selectExpr(
        "device_id",
        "view_ts AS started_at",
        "greatest(view_ts, view_end) AS ended_at",
        "bigint(1) AS n_views",
    )


def merge_sessions(
    sessions: DataFrame, max_gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge each device's sessions that overlap or are at most ``max_gap_seconds`` apart."""
    agg_exprs = [F.max("ended_at").alias("ended_at"), F.sum("n_views").alias("n_views")]
    window_args = (["device_id"], ["started_at"], month_start("started_at"))

    starts = materialize(sessions.groupBy("device_id", "started_at").agg(*agg_exprs))
    gap = seconds_between("busy_until", "started_at")
    with_boundaries = materialize(
        with_running_aggregate(
            starts, *window_args, F.max, busy_until=F.col("ended_at")
        ).withColumn(
            "opens", F.when(gap.isNull() | (gap > max_gap_seconds), F.col("started_at"))
        )
    )
    sessionized = with_running_aggregate(
        with_boundaries, *window_args, F.max, opened=F.col("opens")
    )
    return sessionized.groupBy(
        "device_id", F.coalesce("opens", "opened").alias("started_at")
    ).agg(*agg_exprs)


def find_shared_accounts(facts: DataFrame, countries: DataFrame) -> DataFrame:
    """Return ``n_views``, ``n_clashing`` and ``first_clash_at`` per user with concurrent views in different countries.

    A sweep line over each user's start and end times avoids pairwise comparisons. It finds the timestamps at which
    views are active in multiple countries, and a view counts in ``n_clashing`` if it contains one of those timestamps.
    """
    country_codes = countries.select(
        "country", F.row_number().over(Window.orderBy("country")).alias("code")
    )
    views = materialize(
        facts.filter("view_end > view_ts")
        .join(country_codes, "country")
        .drop("country")
    )
    users = views.groupBy("user_id").agg(
        F.count("*").alias("n_views"), (F.min("code") < F.max("code")).alias("travels")
    )
    overlaps = materialize(
        _find_multi_country_overlaps(
            join_skew_aware(views, users.filter("travels"), ["user_id"], "left_semi")
        )
    )

    candidate_views = semi_join(views, overlaps, ["user_id"]).withColumnRenamed(
        "view_ts", "at"
    )
    timestamps = union_all(
        [
            candidate_views.select("user_id", "at"),
            overlaps.withColumn("clash", F.col("at")),
        ]
    )
    timeline = materialize(
        timestamps.groupBy("user_id", "at").agg(F.max("clash").alias("clash"))
    )
    latest_month_first = -F.unix_date(month_start("at"))
    backfilled = with_running_aggregate(
        timeline,
        ["user_id"],
        [F.desc("at")],
        latest_month_first,
        F.min,
        later=F.col("clash"),
    )
    next_overlap_ts = F.coalesce("clash", "later")
    overlap_stats = (
        join_skew_aware(candidate_views, backfilled, ["user_id", "at"], "inner")
        .filter(next_overlap_ts < F.col("view_end"))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_clashing"),
            F.min(next_overlap_ts).alias("first_clash_at"),
        )
    )
    return users.drop("travels").join(overlap_stats, "user_id")


def _find_multi_country_overlaps(views: DataFrame) -> DataFrame:
    """Find the view start and end times (``at``) right after which a user has active views in multiple countries.

    The country codes of the active views are all equal if and only if their variance is zero. This is tested with
    three running sums: the number of views, the sum of their codes and the sum of their squared codes.
    """
    moments = {"n": "sign", "codes": "sign * code", "squares": "sign * code * code"}
    deltas = materialize(
        views.selectExpr(
            "user_id", "code", "stack(2, view_ts, 1, view_end, -1) AS (at, sign)"
        )
        .groupBy("user_id", "at")
        .agg(*(F.expr(f"sum({term}) AS {name}") for name, term in moments.items()))
    )
    prefix_sum_columns = {f"earlier_{name}": F.col(name) for name in moments}
    return (
        with_running_aggregate(
            deltas, ["user_id"], ["at"], month_start("at"), F.sum, **prefix_sum_columns
        )
        .selectExpr(
            "user_id",
            "at",
            *(f"{name} + zeroifnull(earlier_{name}) AS {name}" for name in moments),
        )
        .filter(
            "CASE WHEN n > 1 THEN codes % n > 0 OR squares > codes div n * codes END"
        )
        .select("user_id", "at")
    )
