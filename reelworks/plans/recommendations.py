"""Jobs that generate, store, explain and backtest personalised recommendations."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks.functions.calendar import day_of, day_start
from reelworks.operators import recommend, tastes
from reelworks.operators.history import filter_known_subscribers
from reelworks.operators.relational import union_all, semi_join
from reelworks.operators.tastes import USER_FILM_KEY
from reelworks.plans import inputs
from reelworks.policy import RUN_DATE
from reelworks.session import join_heavy_settings
from reelworks.sources.scratch import (
    map_concurrently,
    materialize,
    materialize_all,
    run_concurrently,
)
from reelworks.sources.warehouse import Commit, Warehouse

# Progress key for the watermark: the latest log date of the views used to build the stored recommendations.
WATERMARK_KEY = "recommendations/logged_until"


def refresh_recommendations(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite each subscriber's recommendations with their top five unwatched films. Returns the updated table."""
    tables = Warehouse(spark, input_dir, output_dir)
    with join_heavy_settings(spark), tables.commit() as commit:
        store_recommendations(tables, commit)
    return tables["recommendations"]


def store_recommendations(tables: Warehouse, commit: Commit) -> None:
    """Rebuild the recommendations table and update its watermark."""
    watched, film_profiles, commit.progress[WATERMARK_KEY] = run_concurrently(
        tables.spark,
        lambda: _get_watched_films(inputs.read_view_facts(tables, *USER_FILM_KEY)),
        lambda: materialize(_get_film_profiles(tables)),
        lambda: _get_last_logged_date(tables.unamended()["viewings"], date.min),
    )
    commit.replace(
        "recommendations",
        _build_recommendations(tables["subscribers"], watched, film_profiles),
    )


def stored_recommendations(tables: Warehouse) -> DataFrame:
    """Return the recommendations table, building it first if it does not exist."""
    if "recommendations" not in tables:
        with join_heavy_settings(tables.spark), tables.commit() as commit:
            store_recommendations(tables, commit)
    return tables["recommendations"]


def show_recommendations(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the stored recommendations for users with play requests, flagging empty lists and unknown users."""
    tables = Warehouse(spark, input_dir, output_dir)
    return recommend.get_user_recommendations(
        stored_recommendations(tables), tables["subscribers"], tables["play_requests"]
    )


def incremental_recommendations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Refresh recommendations only for users with newly logged views. Returns the changes.

    A view is new if it was logged on or after the watermark or the day before the run date, whichever is earlier. If
    the recommendations table does not exist, it is first bootstrapped from the views logged before that date.
    """
    tables = Warehouse(spark, input_dir, output_dir)
    start_date = run_date - timedelta(days=1)
    if "recommendations" in tables:
        start_date = min(
            start_date,
            date.fromisoformat(tables.progress(WATERMARK_KEY) or str(start_date)),
        )
    new_views = tables.unamended()["viewings"].filter(
        F.col("logged_at") >= day_start(start_date)
    )

    def get_baseline_watched() -> DataFrame | None:
        if "recommendations" in tables:
            return None
        return _get_watched_films(
            inputs.read_view_facts(tables, *USER_FILM_KEY, "logged_at").filter(
                F.col("logged_at") < day_start(start_date)
            )
        )

    def store_baseline_recs() -> None:
        if baseline_watched is not None:
            with tables.commit({WATERMARK_KEY: str(start_date)}) as commit:
                commit.replace(
                    "recommendations",
                    _build_recommendations(
                        tables["subscribers"], baseline_watched, film_profiles
                    ),
                )

    def build_new_recs() -> tuple[DataFrame, DataFrame]:
        new_facts = inputs.read_facts_for_views(tables, new_views, "user_id")
        users = materialize(
            semi_join(tables["subscribers"].select("user_id"), new_facts, ["user_id"])
        )
        return users, materialize(
            _build_recommendations(
                users,
                _get_watched_films(
                    inputs.read_facts_for_users(tables, users, *USER_FILM_KEY)
                ),
                film_profiles,
            )
        )

    with join_heavy_settings(spark):
        baseline_watched, film_profiles = run_concurrently(
            spark, get_baseline_watched, lambda: materialize(_get_film_profiles(tables))
        )
        _, (users, new_recs) = run_concurrently(
            spark, store_baseline_recs, build_new_recs
        )
        old_recs = filter_known_subscribers(tables["recommendations"], users)
        with tables.commit(
            {WATERMARK_KEY: _get_last_logged_date(new_views, start_date)}
        ) as commit:
            commit.replace_keys("recommendations", new_recs, users)
    return recommend.diff_recommendations(old_recs, new_recs)


def user_tastes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each subscriber's top three genres, top five actors and top three directors."""
    tables = Warehouse(spark, input_dir, output_dir)
    watched = materialize(
        tastes.get_watched_films(inputs.read_view_facts(tables, *USER_FILM_KEY))
    )
    return filter_known_subscribers(
        tastes.compute_favourites(watched, _get_film_profiles(tables)),
        tables["subscribers"],
    ).drop("trait", "points")


def score_requested_films(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the recommendation score and its components for each film a subscriber requested but has not watched."""
    tables = Warehouse(spark, input_dir, output_dir)
    pairs = filter_known_subscribers(
        tables["play_requests"].select(USER_FILM_KEY).distinct(), tables["subscribers"]
    )
    facts = semi_join(
        inputs.read_view_facts(tables, *USER_FILM_KEY),
        tables["play_requests"],
        ["user_id"],
    )
    watched, film_profiles = materialize_all(
        tastes.get_watched_films(facts), _get_film_profiles(tables)
    )
    return tastes.score_pairs(
        tastes.unseen(pairs, watched),
        tastes.compute_favourites(watched, film_profiles),
        film_profiles,
    )


def recommendation_backtest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Compute hit rates for this month's viewers, using recommendations built from views before the month started.

    Compares the personalised ``taste`` method with a ``rating``-only baseline.
    """
    tables = Warehouse(spark, input_dir, output_dir)
    is_holdout = F.col("view_ts") >= day_start(run_date.replace(day=1))
    training, holdout = tastes.split_watched(
        inputs.read_view_facts(tables, *USER_FILM_KEY, "view_ts"), is_holdout
    )
    active_users = materialize(
        semi_join(tables["subscribers"].select("user_id"), holdout, ["user_id"])
    )
    watched, film_profiles = materialize_all(
        filter_known_subscribers(training, active_users), _get_film_profiles(tables)
    )
    favourites = tastes.compute_favourites(watched, film_profiles)
    favourites_by_method = {"taste": favourites, "rating": favourites.limit(0)}

    def recommend_with_method(method: str) -> DataFrame:
        return recommend.recommend(
            active_users, watched, favourites_by_method[method], film_profiles
        ).withColumn("method", F.lit(method))

    return recommend.compute_hit_rates(
        union_all(map_concurrently(spark, recommend_with_method, favourites_by_method)),
        holdout,
    )


def _get_last_logged_date(viewings: DataFrame, default: date) -> str:
    return str(viewings.agg(F.max(day_of("logged_at"))).first()[0] or default)


def _build_recommendations(
    users: DataFrame, watched: DataFrame, film_profiles: DataFrame
) -> DataFrame:
    return recommend.recommend(
        users, watched, tastes.compute_favourites(watched, film_profiles), film_profiles
    )


def _get_watched_films(facts: DataFrame) -> DataFrame:
    return materialize(tastes.get_watched_films(facts))


def _get_film_profiles(tables: Warehouse) -> DataFrame:
    return tastes.film_profiles(tables["films"])
