"""Jobs for full and incremental refreshes of film ratings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks.operators import catalogue, inbox, ratings
from reelworks.operators.changes import update_by_key, validate_inserts
from reelworks.operators.history import filter_known_films
from reelworks.operators.relational import union_all
from reelworks.plans import inputs
from reelworks.policy import RUN_DATE
from reelworks.sources.schemas import PRIMARY_KEYS
from reelworks.sources.scratch import materialize, materialize_all
from reelworks.sources.warehouse import Commit, Warehouse


def refresh_film_ratings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    single_award: bool = False,
) -> DataFrame:
    """Recompute and store all film ratings from reviews and awards. Returns the ratings and their components."""
    tables = Warehouse(spark, input_dir, output_dir)
    with tables.commit() as commit:
        return store_ratings(tables, commit, single_award)


def store_ratings(
    tables: Warehouse, commit: Commit, single_award: bool = False
) -> DataFrame:
    """Update the films table with recomputed ratings and return those ratings."""
    films = tables["films"]
    film_ratings = materialize(
        ratings.compute_film_ratings(
            films, tables["reviews"], tables["award_wins"], single_award
        )
    )
    commit.replace(
        "films",
        update_by_key(films, film_ratings.select("film_id", "rating"), ["film_id"]),
    )
    return film_ratings


def incremental_ratings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Ingest new reviews and award wins from the inbox and recompute only the affected ratings. Returns the changes.

    ``rating_log`` records whether each valid message was appended or, if not, the rejection reason.
    """
    tables = Warehouse(spark, input_dir, output_dir)
    films = tables["films"]
    reviews = tables["reviews"]
    wins = tables["award_wins"]
    messages = inputs.read_unprocessed_rows(tables, tables["inbox"], "rating_log")
    validated_messages = materialize(
        inbox.validate_messages_of_kinds(messages, run_date, "review", "win")
    )

    def validate_records(kind: str, table: str) -> DataFrame:
        incoming = inbox.get_accepted_records(validated_messages, kind)
        orphans = incoming.join(films, "film_id", "left_anti").withColumn(
            "status", F.lit("unknown_film")
        )
        inserts = validate_inserts(
            tables[table],
            filter_known_films(incoming, films),
            PRIMARY_KEYS[table],
            "msg_id",
        )
        return inserts.unionByName(orphans)

    validated_records = materialize_all(
        validate_records("review", "reviews"), validate_records("win", "award_wins")
    )
    new_reviews = (
        validated_records[0].filter("status = 'appended'").select(reviews.columns)
    )
    new_wins = validated_records[1].filter("status = 'appended'").select(wins.columns)
    changes = materialize(
        ratings.compute_rating_changes(films, reviews, wins, new_reviews, new_wins)
    )
    new_ratings = changes.selectExpr("film_id", "rating_after AS rating")
    with tables.commit() as commit:
        commit.append("reviews", new_reviews)
        commit.append("award_wins", new_wins)
        commit.replace(
            "films",
            update_by_key(
                catalogue.append_wins(films, new_wins), new_ratings, ["film_id"]
            ),
        )
        commit.append(
            "rating_log",
            union_all(validated_records).select("msg_id", "film_id", "status"),
        )
    return changes


def review_weights(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the weight of each review in its film's rating."""
    return ratings.weight_distinct_reviews(
        Warehouse(spark, input_dir, output_dir)["reviews"]
    )
