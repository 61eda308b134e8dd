"""Streaming jobs for inbox messages and reviews."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks.functions.calendar import hour_start
from reelworks.operators import ratings
from reelworks.operators.relational import union_all, semi_join
from reelworks.plans.loading import QUARANTINE, RECORD_TABLES, store_messages
from reelworks.policy import RUN_DATE
from reelworks.sources.scratch import materialize
from reelworks.sources.warehouse import Commit, Warehouse
from reelworks.streaming.runner import (
    TriggerConfig,
    run_update_stream,
    read_affected_groups,
)


def stream_validated_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Write valid messages to their typed tables and quarantine the rest, processing each message exactly once.

    Returns the message counts in those tables by arrival hour, kind and status.
    """
    tables = Warehouse(spark, input_dir, output_dir)
    messages = tables.export.read_stream("inbox", pace.files_per_batch)
    run_update_stream(
        tables,
        "inbox",
        messages,
        lambda batch, commit: store_messages(tables, commit, batch, run_date),
        pace,
    )

    valid_dfs = [
        tables[table].selectExpr("received_at", f"'{kind}' AS kind", "'ok' AS status")
        for kind, table in RECORD_TABLES.items()
    ]
    return (
        union_all(
            [*valid_dfs, tables[QUARANTINE].select("received_at", "kind", "status")]
        )
        .groupBy(hour_start("received_at").alias("hour_start"), "kind", "status")
        .agg(F.count("*").alias("n_messages"))
    )


def stream_film_ratings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally update each reviewed film's rating in ``live_ratings``, instead of once a day.

    New reviews are added to their film's exact running totals in the ``review_sums`` table. Totals are also kept for
    films not yet in the catalogue, and take effect with the first review after the film is added.
    """
    tables = Warehouse(spark, input_dir, output_dir)

    def process_batch(reviews: DataFrame, commit: Commit) -> None:
        existing_sums = read_affected_groups(
            tables, "review_sums", reviews, ["film_id"]
        )
        sums = materialize(ratings.aggregate_review_sums(reviews, *existing_sums))
        films = semi_join(tables["films"], sums, ["film_id"])
        rated_films = ratings.rate_films(
            films,
            ratings.compute_review_totals(sums),
            ratings.compute_award_bonus(tables["award_wins"]),
        )
        updated_ratings = rated_films.select(
            "film_id", "n_reviews", "total_weight", "rating"
        )
        commit.upsert("review_sums", sums, ["film_id"])
        commit.replace_keys("live_ratings", updated_ratings, sums.select("film_id"))

    reviews = tables.export.read_stream("reviews", pace.files_per_batch)
    run_update_stream(
        tables,
        "review_sums",
        ratings.weight_valid_reviews(reviews),
        process_batch,
        pace,
        log="seen_by_ratings",
    )
    return tables["live_ratings"]
