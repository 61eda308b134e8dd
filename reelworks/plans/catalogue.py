"""Jobs that ingest film submissions from the inbox into the catalogue."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelworks.operators import catalogue, inbox
from reelworks.plans import inputs
from reelworks.policy import RUN_DATE
from reelworks.sources.export import explode_nested_table
from reelworks.sources.scratch import materialize, materialize_all
from reelworks.sources.warehouse import Warehouse


def ingest_films(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Ingest submitted films with their genres, cast, award wins and files, and clear earlier films' preview flags.

    Returns each submission's status and insert counts. Rejected messages, wins and files are stored with the reason.
    """
    tables = Warehouse(spark, input_dir, output_dir)
    films = tables["films"]
    files = tables["film_files"]
    wins = tables["award_wins"]
    validated, accepted = _validate_submissions(
        inputs.read_unprocessed_rows(tables, tables["inbox"], "film_log"),
        films,
        run_date,
    )
    new_actors, validated_wins, validated_files = materialize_all(
        catalogue.get_new_actors(accepted, tables["actors"]),
        catalogue.validate_wins(accepted, wins),
        catalogue.validate_files(accepted, files),
    )
    new_wins = validated_wins.filter("status = 'appended'")
    new_files = validated_files.filter("status = 'appended'")
    report = materialize(
        catalogue.build_submission_report(
            validated, accepted, new_actors, new_wins, new_files
        )
    )
    rejected = validated.join(accepted, "msg_id", "left_anti").replace(
        "ok", "duplicate", "status"
    )

    with tables.commit() as commit:
        commit.replace(
            "films",
            catalogue.append_new_films(
                films, catalogue.to_film_rows(accepted, new_wins)
            )[films.columns],
        )
        commit.append("film_genres", explode_nested_table("film_genres", accepted))
        commit.append("film_cast", explode_nested_table("film_cast", accepted))
        commit.append("actors", new_actors.drop("msg_id"))
        commit.append("award_wins", new_wins[wins.columns])
        commit.append("film_files", catalogue.to_file_rows(new_files, files))
        commit.append("refused_films", inbox.get_rejected_messages(rejected))
        commit.append(
            "refused_wins", validated_wins.filter("status <> 'appended'").drop("turn")
        )
        commit.append(
            "refused_files", validated_files.filter("status <> 'appended'").drop("turn")
        )
        commit.append("film_log", report)
    return inputs.read_logged_decisions(tables, tables["inbox"], "film_log")


def insert_new_actors(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Insert and return the new actors from accepted submissions. Existing actors are never updated."""
    tables = Warehouse(spark, input_dir, output_dir)
    _, accepted = _validate_submissions(tables["inbox"], tables["films"], run_date)
    new_actors = materialize(catalogue.get_new_actors(accepted, tables["actors"]))
    with tables.commit() as commit:
        commit.append("actors", new_actors.drop("msg_id"))
    return new_actors


def reset_previews(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Return each film's preview flag before and after adding the accepted submissions."""
    tables = Warehouse(spark, input_dir, output_dir)
    _, accepted = _validate_submissions(tables["inbox"], tables["films"], run_date)
    return catalogue.append_new_films(tables["films"], accepted).select(
        "film_id", "is_new", "was_preview", "is_preview"
    )


def _validate_submissions(
    messages: DataFrame, films: DataFrame, run_date: date
) -> tuple[DataFrame, DataFrame]:
    """Return the film messages with their validation status, and the films accepted into the catalogue."""
    validated = materialize(
        inbox.validate_messages_of_kinds(messages, run_date, "film")
    )
    return validated, materialize(catalogue.get_accepted_films(validated, films))
