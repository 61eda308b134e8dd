"""Audience metrics: viewing activity, reach and retention. Input views must already be deduplicated."""

from datetime import date
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.functions.calendar import in_season, minutes_watched, week_start
from reelworks.operators.relational import (
    repartition_by_input_size,
    top_per_group,
    union_all,
)
from reelworks.policy import FULL_RETENTION, RETENTION_LIST_LENGTH
from reelworks.sources.scratch import materialize

# 2 ** 14 registers give distinct counts a standard error below 1%.
SKETCH_BITS = 14
# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def activity_extremes(
    viewings: DataFrame, run_date: date, wrap: bool = False
) -> DataFrame:
    """Return the busiest and quietest hour, weekday and month of the season as ``metric, bucket, n_views``.

    Sunday is weekday 1. Buckets without views are excluded, and ties are broken by the lowest bucket number.
    """
    season_views = viewings.filter(in_season("view_ts", run_date, wrap))
    view_counts = season_views.groupBy(
        F.hour("view_ts").alias("hour"),
        F.dayofweek("view_ts").alias("weekday"),
        F.month("view_ts").alias("month"),
    ).count()
    by_bucket = view_counts.unpivot("count", None, "unit", "bucket").groupBy(
        "unit", "bucket"
    )
    extremes = (
        by_bucket.agg(F.sum("count").alias("n_views"))
        .groupBy("unit")
        .agg(
            F.expr(
                "min_by(struct(bucket, n_views), struct(-n_views, bucket)) AS busiest"
            ),
            F.expr(
                "min_by(struct(bucket, n_views), struct(n_views, bucket)) AS quietest"
            ),
        )
    )
    metric = F.concat_ws("_", "extreme", "unit").alias("metric")
    return extremes.unpivot("unit", None, "extreme", "found").select(metric, "found.*")


def compute_film_retention(
    viewings: DataFrame, files: DataFrame, films: DataFrame
) -> DataFrame:
    """Compute ``n_views``, ``n_measured`` and ``avg_retention`` (mean share watched) for each viewed film."""
    totals = (
        _select_minutes_watched(viewings)
        .groupBy("file_id")
        .agg(
            F.count("*").alias("n_views"),
            F.count("minutes").alias("n_closed"),
            F.sum("minutes").alias("minutes"),
        )
        .join(files, "file_id")
        .groupBy("film_id")
        .agg(*(F.sum(name).alias(name) for name in ("n_views", "n_closed", "minutes")))
    )
    n_measured = F.when(F.col("duration") > 0, F.col("n_closed")).otherwise(0)
    avg_retention = F.try_divide(
        F.col("minutes") * FULL_RETENTION, n_measured * F.col("duration")
    )
    return totals.join(films.select("film_id", "duration"), "film_id").select(
        "film_id",
        "n_views",
        n_measured.alias("n_measured"),
        avg_retention.alias("avg_retention"),
    )


def get_retention_extremes(
    retention: DataFrame, k: int = RETENTION_LIST_LENGTH
) -> DataFrame:
    """Return the top and bottom ``k`` films by retention as ``metric, pos, film_id, avg_retention``.

    Films without measured views rank lowest. Averages that are equal to six decimal places are treated as ties.
    """
    sort_key = F.coalesce(F.round("avg_retention", 6), F.lit(float("-inf")))
    stacked = retention.selectExpr(
        "*",
        "stack(2, 'highest_retention', -1, 'lowest_retention', 1) AS (metric, sign)",
    )
    ranked = top_per_group(
        stacked, ["metric"], [sort_key * F.col("sign"), "film_id"], k
    )
    return ranked.select("metric", "pos", "film_id", "avg_retention")


def build_audience_report(activity: DataFrame, retention: DataFrame) -> DataFrame:
    """Union the activity and retention extremes into one table of ``metric, pos, item, value``."""
    return union_all(
        [
            activity.selectExpr(
                "metric",
                "1 AS pos",
                "string(bucket) AS item",
                "double(n_views) AS value",
            ),
            retention.selectExpr(
                "metric", "pos", "film_id AS item", "avg_retention AS value"
            ),
        ]
    )


def estimate_retention_quantiles(
    viewings: DataFrame, files: DataFrame, films: DataFrame
) -> DataFrame:
    """Return ``n_measured`` and the approximate p10, p50 and p90 retention for each film with measured views."""
    quantiles = F.percentile_approx("minutes", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    by_film = (
        _select_minutes_watched(viewings)
        .filter(F.col("minutes").isNotNull())
        .join(files, "file_id")
        .groupBy("film_id")
        .agg(F.count("*").alias("n_measured"), quantiles.alias("minutes"))
        .join(
            films.filter(F.col("duration") > 0).select("film_id", "duration"), "film_id"
        )
    )
    retention_cols = [
        (F.col("minutes")[i] * FULL_RETENTION / F.col("duration")).alias(name)
        for i, name in enumerate(["p10", "p50", "p90"])
    ]
    return by_film.select("film_id", "n_measured", *retention_cols)


def build_audience_cube(facts: DataFrame) -> DataFrame:
    """Count views and exact distinct viewers by country, month, weekday and hour, with all subtotals.

    The first three dimensions are cubed per user, with each cell's active hours stored as a 24-bit mask. Views are
    pre-aggregated to cells, which bounds the rows per user by the cardinality of those dimensions. Subtotals are then
    computed within each user's partition, without a further shuffle.
    """
    dimensions = ["country", "month_no", "weekday"]
    views = materialize(
        facts.select(
            F.coalesce("country", F.lit("unknown")).alias("country"),
            F.month("view_ts").alias("month_no"),
            F.dayofweek("view_ts").alias("weekday"),
            F.hour("view_ts").alias("hour_no"),
            "user_id",
        )
    )
    view_counts = (
        views.groupBy(*dimensions, "hour_no")
        .count()
        .cube(*dimensions, "hour_no")
        .agg(F.sum("count").alias("n_views"))
    )

    by_day = repartition_by_input_size(
        views, ["user_id", *dimensions], growth=2
    ).groupBy("user_id", *dimensions)
    by_day = by_day.agg(F.expr("bit_or(shiftleft(1, hour_no)) AS hours"))
    grouping_sets = [
        F.struct(
            *(
                F.when(F.lit(name in subset), F.col(name)).alias(name)
                for name in dimensions
            )
        )
        for size in range(4)
        for subset in combinations(dimensions, size)
    ]
    user_hours = (
        repartition_by_input_size(by_day, ["user_id"], growth=len(grouping_sets))
        .select("user_id", "hours", F.inline(F.array(*grouping_sets)))
        .groupBy("user_id", *dimensions)
        .agg(F.bit_or("hours").alias("hours"))
    )
    hourly_exprs = [
        f"named_struct('hour_no', {hour}, 'n_viewers', sum(getbit(hours, {hour})))"
        for hour in range(24)
    ]
    all_hours_expr = "named_struct('hour_no', int(NULL), 'n_viewers', count(*))"
    viewer_counts = (
        user_hours.groupBy(dimensions)
        .agg(F.expr(f"array({', '.join(hourly_exprs)}, {all_hours_expr}) AS cells"))
        .select(*dimensions, F.inline("cells"))
        .filter(F.col("n_viewers") > 0)
    )
    by_cell = union_all([view_counts, viewer_counts]).groupBy(*dimensions, "hour_no")
    return by_cell.agg(
        F.sum("n_views").alias("n_views"), F.sum("n_viewers").alias("n_viewers")
    )


def estimate_weekly_reach(facts: DataFrame) -> DataFrame:
    """Count views and estimate distinct viewers per film and week, with totals over films, weeks and both.

    One HyperLogLog sketch is built per film and week. Totals merge these sketches instead of rescanning the views.
    """
    sketches = facts.groupBy("film_id", week_start("conn_ts").alias("week_start")).agg(
        F.count("*").alias("n_views"),
        F.hll_sketch_agg(F.xxhash64("user_id"), SKETCH_BITS).alias("viewers"),
    )
    return sketches.cube("film_id", "week_start").agg(
        F.sum("n_views").alias("n_views"),
        F.hll_sketch_estimate(F.hll_union_agg("viewers")).alias("n_viewers"),
    )


def _select_minutes_watched(viewings: DataFrame) -> DataFrame:
    return viewings.select("file_id", minutes_watched().alias("minutes"))
