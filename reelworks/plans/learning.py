"""Machine learning jobs trained on historical data. Each holds out the latest data for evaluation."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks.functions.calendar import day_start, week_bounds
from reelworks.models import (
    load_forecast,
    peers,
    renewal,
    review_scores,
    segments,
    weights,
)
from reelworks.operators import inbox, tastes
from reelworks.operators.balancing import CACHE_ENTRY_KEY
from reelworks.operators.history import filter_known_films, filter_known_subscribers
from reelworks.plans import inputs
from reelworks.policy import LAPSE_DAYS, RUN_DATE
from reelworks.sources.scratch import materialize
from reelworks.sources.warehouse import Warehouse


def learned_recommendations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Recommend five films per subscriber, based on what similar viewers watched before the run date's month."""
    tables = Warehouse(spark, input_dir, output_dir)
    training_views = inputs.read_view_facts(
        tables, *tastes.USER_FILM_KEY, "view_ts"
    ).filter(F.col("view_ts") < day_start(run_date.replace(day=1)))
    watched_films = filter_known_films(
        filter_known_subscribers(
            tastes.get_watched_films(training_views), tables["subscribers"]
        ),
        tables["films"],
    )
    return peers.recommend_from_peers(watched_films, tables["films"]).select(
        "user_id", "pos", "film_id", "score"
    )


def tune_recommendation_weights(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    draws_per_view: int = weights.SAMPLES_PER_VIEW,
) -> DataFrame:
    """Fit the genre, actor, director and rating weights that best predict what subscribers watched this month."""
    tables = Warehouse(spark, input_dir, output_dir)
    facts = filter_known_subscribers(
        inputs.read_view_facts(tables, *tastes.USER_FILM_KEY, "view_ts"),
        tables["subscribers"],
    )
    prior_watched, holdout_watched = tastes.split_watched(
        facts, F.col("view_ts") >= day_start(run_date.replace(day=1))
    )
    return weights.tune_weights(
        prior_watched, holdout_watched, tables["films"], draws_per_view
    )


def taste_segments(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster subscribers into eight segments by genre preference."""
    tables = Warehouse(spark, input_dir, output_dir)
    watched_films = tastes.get_watched_films(
        inputs.read_view_facts(tables, *tastes.USER_FILM_KEY)
    )
    return segments.segment_users_by_taste(
        filter_known_subscribers(watched_films, tables["subscribers"]), tables["films"]
    )


def predict_review_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Return the ``actual`` and ``predicted`` score of each valid inbox review, training on the stored reviews."""
    tables = Warehouse(spark, input_dir, output_dir)
    valid_reviews = inbox.get_accepted_records(
        materialize(
            inbox.validate_messages_of_kinds(tables["inbox"], run_date, "review")
        ),
        "review",
    )
    actual_scores = valid_reviews.selectExpr(
        "msg_id", "film_id", "user_id", "score AS actual"
    )
    return review_scores.predict_scores(
        actual_scores, tables["reviews"], tables["films"]
    )


def predict_renewal(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Predict the renewal probability of each payment for the last full month with known outcomes.

    The model trains on payments whose outcome was known before the last day of the preceding month.
    """
    tables = Warehouse(spark, input_dir, output_dir)
    last_day = (run_date - timedelta(days=LAPSE_DAYS)).replace(day=1) - timedelta(
        days=1
    )
    first_day = last_day.replace(day=1)
    training_cutoff = first_day - timedelta(days=LAPSE_DAYS + 2)
    return renewal.predict_renewal(
        tables["payments"], tables["connections"], training_cutoff, first_day, last_day
    )


def forecast_server_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    weeks_ahead: int = -1,
) -> DataFrame:
    """Return each server's forecast and actual daily load for the week offset by ``weeks_ahead`` from the run date.

    The default backtests the forecast on the last full week. Use ``weeks_ahead=1`` to forecast next week.
    """
    tables = Warehouse(spark, input_dir, output_dir)
    daily_load = load_forecast.compute_daily_load(
        inputs.views(tables, *CACHE_ENTRY_KEY), tables["film_files"], tables["servers"]
    )
    return load_forecast.forecast_week(
        daily_load,
        tables["servers"],
        week_bounds(run_date)[0] + timedelta(weeks=weeks_ahead),
    )
