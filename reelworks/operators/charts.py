"""Leaderboards. View-based charts expect one week of view facts for known films and break ties by lowest id."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelworks.functions.calendar import week_start
from reelworks.operators.relational import (
    join_skew_aware,
    top_per_group,
    with_exclusive_prefix_sum,
    union_all,
)
from reelworks.policy import CHART_LENGTH

# Chart name -> (segment expression, metric column).
CHARTS = {
    "rating": ("'all'", "rating"),
    "country": ("country", "n_views"),
    "origin": ("origin_country", "n_views"),
    "plan": ("plan_name", "n_views"),
    "container": ("container_id", "n_views"),
}


def rank_by_rating(films: DataFrame) -> DataFrame:
    """Rank all films by rating. Ties share a rank and leave a gap after it, as in SQL ``RANK``."""
    rating_counts = films.groupBy("rating").agg(F.count("*").alias("n_films"))
    ranked_ratings = with_exclusive_prefix_sum(
        rating_counts, [], [F.desc("rating")], n_better=F.col("n_films")
    )
    pos = (F.col("n_better") + 1).cast("int")
    return join_skew_aware(films, ranked_ratings, ["rating"], "inner").select(
        "film_id", pos.alias("pos"), "rating"
    )


def rank_by_country(facts: DataFrame, k: int = CHART_LENGTH) -> DataFrame:
    """Return the ``k`` most viewed films per viewer country."""
    return _rank_by_views(
        _count_views(facts, "country", "film_id"), "country", "film_id", k
    )


def rank_by_origin(
    facts: DataFrame, films: DataFrame, k: int = CHART_LENGTH
) -> DataFrame:
    """Return the ``k`` most viewed films per production country, counting only views from a known country."""
    counts = _count_views(facts.filter(F.col("country").isNotNull()), "film_id")
    return _rank_by_views(counts.join(films, "film_id"), "origin_country", "film_id", k)


def rank_by_plan(
    facts: DataFrame, plans: DataFrame, k: int = CHART_LENGTH
) -> DataFrame:
    """Return the ``k`` most viewed films per plan. A view counts once for each of its user's rows in ``plans``."""
    facts_with_plan = join_skew_aware(
        facts, plans.select("user_id", "plan_name"), ["user_id"], "inner"
    )
    return _rank_by_views(
        _count_views(facts_with_plan, "plan_name", "film_id"), "plan_name", "film_id", k
    )


def rank_containers_by_film(facts: DataFrame, k: int = CHART_LENGTH) -> DataFrame:
    """Return the ``k`` most viewed containers per film, excluding unknown containers."""
    counts = _count_views(
        facts.filter(F.col("video_codec").isNotNull()), "film_id", "container_id"
    )
    return _rank_by_views(counts, "film_id", "container_id", k)


def union_charts(charts: dict[str, DataFrame]) -> DataFrame:
    """Union the five charts into one table with columns ``chart, segment, film_id, pos, metric``."""
    return union_all(
        charts[name].selectExpr(
            f"'{name}' AS chart",
            f"{segment} AS segment",
            "film_id",
            "pos",
            f"double({metric}) AS metric",
        )
        for name, (segment, metric) in CHARTS.items()
    )


def count_weekly_views(facts: DataFrame) -> DataFrame:
    """Count views by connection week, viewer country and film."""
    geolocated = facts.filter(F.col("country").isNotNull())
    return _count_views(
        geolocated, week_start("conn_ts").alias("week_start"), "country", "film_id"
    )


def build_weekly_charts(counts: DataFrame, k: int = CHART_LENGTH) -> DataFrame:
    """Return the ``k`` most viewed films for each week and country in ``counts``."""
    top_films = top_per_group(
        counts, ["week_start", "country"], [F.desc("n_views"), "film_id"], k
    )
    return top_films.select("week_start", "country", "film_id", "pos", "n_views")


def with_chart_history(charts: DataFrame) -> DataFrame:
    """Add each film's previous-week position and cumulative number of weeks in the chart."""
    history_window = Window.partitionBy("country", "film_id").orderBy("week_start")
    charted_last_week = (
        F.datediff("week_start", F.lag("week_start").over(history_window)) == 7
    )
    return charts.withColumns(
        {
            "previous_pos": F.when(
                charted_last_week, F.lag("pos").over(history_window)
            ),
            "weeks_in_chart": F.row_number().over(history_window),
        }
    )


def _count_views(facts: DataFrame, *group_by: Column | str) -> DataFrame:
    return facts.groupBy(*group_by).agg(F.count("*").alias("n_views"))


def _rank_by_views(
    counts: DataFrame, group_column: str, item_column: str, k: int
) -> DataFrame:
    top_items = top_per_group(
        counts.filter(F.col(group_column).isNotNull()),
        [group_column],
        [F.desc("n_views"), item_column],
        k,
    )
    return top_items.select(group_column, item_column, "pos", "n_views")
