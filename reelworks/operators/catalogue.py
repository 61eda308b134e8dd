"""Ingest film submissions into the catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.operators import rules
from reelworks.operators.changes import get_rows_to_insert, validate_inserts
from reelworks.operators.inbox import get_accepted_records
from reelworks.operators.relational import first_per_group, join_skew_aware, union_all

# File attributes that are determined by the container.
FORMAT_COLUMNS = [
    "video_codec",
    "video_quality",
    "resolution",
    "audio_codec",
    "audio_quality",
]
WIN_FIELDS = ["win_id", "won_on", "award", "category"]


def get_accepted_films(validated_messages: DataFrame, films: DataFrame) -> DataFrame:
    """Return the first valid submission for each film id that is not already in the catalogue."""
    return get_rows_to_insert(
        films, get_accepted_records(validated_messages, "film"), ["film_id"], ["msg_id"]
    )


def get_new_actors(accepted_films: DataFrame, actors: DataFrame) -> DataFrame:
    """Return the first occurrence of each new actor in the accepted films, with its ``msg_id``."""
    return get_rows_to_insert(
        actors, _explode_entries(accepted_films, "actors"), ["actor_id"], ["turn"]
    ).select(*actors.columns, "msg_id")


def validate_wins(accepted_films: DataFrame, wins: DataFrame) -> DataFrame:
    """Return the submitted award wins with their insert ``status``. An id conflict rejects the win, not the film."""
    return validate_inserts(
        wins, _explode_entries(accepted_films, "wins"), ["win_id"], "turn"
    )


def validate_files(accepted_films: DataFrame, files: DataFrame) -> DataFrame:
    """Return the submitted files with their insert ``status``. An id conflict rejects the file, not the film."""
    return validate_inserts(
        files, _explode_entries(accepted_films, "files"), ["file_id"], "turn"
    )


def to_film_rows(accepted_films: DataFrame, new_wins: DataFrame) -> DataFrame:
    """Return the accepted films with their ``wins`` arrays limited to the accepted wins."""
    win = F.struct(*WIN_FIELDS).alias("win")
    sorted_entries = F.sort_array(F.collect_list(F.struct("turn", win)))
    wins_by_message = new_wins.groupBy("msg_id").agg(
        sorted_entries["win"].alias("accepted_wins")
    )
    return accepted_films.join(wins_by_message, "msg_id", "left").withColumn(
        "wins", F.coalesce("accepted_wins", F.array())
    )


def append_wins(films: DataFrame, new_wins: DataFrame) -> DataFrame:
    """Append the new wins to each film's ``wins`` array."""
    wins_by_film = new_wins.groupBy("film_id").agg(
        F.sort_array(F.collect_list(F.struct(*WIN_FIELDS))).alias("added")
    )
    combined_wins = F.coalesce(F.concat("wins", "added"), "wins")
    return (
        films.join(wins_by_film, "film_id", "left")
        .withColumn("wins", combined_wins)
        .drop("added")
    )


def to_file_rows(new_files: DataFrame, files: DataFrame) -> DataFrame:
    """Conform new files to the ``files`` schema, adding their container's format columns and empty language arrays.

    Out-of-range quality values are set to null.
    """
    cleaned_qualities = {
        name: F.expr(f"if({rules.out_of_range(name, name)}, NULL, {name})")
        for name in ("video_quality", "audio_quality")
    }
    container_formats = (
        files.filter(F.col("video_codec").isNotNull())
        .select("container_id", *FORMAT_COLUMNS)
        .distinct()
    )
    empty_languages = F.array().cast("array<string>")
    return (
        join_skew_aware(
            new_files,
            first_per_group(container_formats, ["container_id"], FORMAT_COLUMNS),
            ["container_id"],
        )
        .withColumns(
            cleaned_qualities
            | {
                "audio_languages": empty_languages,
                "subtitle_languages": empty_languages,
            }
        )
        .select(files.columns)
    )


def append_new_films(films: DataFrame, accepted_films: DataFrame) -> DataFrame:
    """Append the accepted films to the catalogue, adding ``is_new`` and ``was_preview``.

    Each new film clears ``is_preview`` on all earlier films, so only the latest keeps its flag. If there are no new
    films, all flags are unchanged.
    """
    latest_msg_id = accepted_films.agg(F.max("msg_id")).scalar()
    return union_all(
        [films, accepted_films.select(*films.columns, "msg_id")]
    ).withColumns(
        {
            "is_new": F.col("msg_id").isNotNull(),
            "was_preview": F.col("is_preview"),
            "is_preview": F.col("is_preview")
            & F.col("msg_id").eqNullSafe(latest_msg_id),
        }
    )


def build_submission_report(
    validated_messages: DataFrame,
    accepted_films: DataFrame,
    actors: DataFrame,
    wins: DataFrame,
    files: DataFrame,
) -> DataFrame:
    """Report each submission's ``status`` (``ok``, ``duplicate`` or ``invalid``) and insert counts by entity type."""
    count_columns = ["n_genres", "n_cast", "n_new_actors", "n_wins", "n_files"]
    insert_counts = union_all(
        [
            accepted_films.selectExpr(
                "msg_id",
                "size(array_distinct(genres)) AS n_genres",
                "size(array_distinct(actors.actor_id)) AS n_cast",
            ),
            actors.selectExpr("msg_id", "1 AS n_new_actors"),
            wins.selectExpr("msg_id", "1 AS n_wins"),
            files.selectExpr("msg_id", "1 AS n_files"),
        ]
    )
    totals = insert_counts.groupBy("msg_id").agg(
        *(F.sum(name).cast("int").alias(name) for name in count_columns)
    )
    is_valid = F.col("status") == "ok"
    status = (
        F.when(~is_valid, "invalid")
        .when(F.col("n_genres").isNull(), "duplicate")
        .otherwise("ok")
    )
    film_id = F.when(is_valid, F.col("film.film_id"))
    return (
        validated_messages.join(totals, "msg_id", "left")
        .select(
            "msg_id", film_id.alias("film_id"), status.alias("status"), *count_columns
        )
        .fillna(0, count_columns)
    )


def _explode_entries(accepted_films: DataFrame, array_column: str) -> DataFrame:
    """Explode an array column of the submissions. ``turn`` is a sort key of message id and array position."""
    entries = accepted_films.select(
        "msg_id", "film_id", F.posexplode(array_column).alias("place", "entry")
    )
    return entries.select(
        "msg_id", "film_id", F.struct("msg_id", "place").alias("turn"), "entry.*"
    )
