"""Process playback start and end events, and track the server bandwidth that views reserve and release."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.functions.calendar import seconds_between
from reelworks.functions.values import bitrate
from reelworks.operators.changes import matching_rows
from reelworks.operators.relational import first_per_group
from reelworks.sources.schemas import VIEW_KEY


def is_start() -> Column:
    """Return a predicate that matches view start events."""
    return F.expr("kind = 'start'")


def is_valid_end() -> Column:
    """Return a predicate that matches end events timestamped at or after the view's start."""
    return F.expr("kind = 'end' AND event_ts >= view_ts")


def is_end_before_start() -> Column:
    """Return a predicate that matches end events timestamped before the view's start."""
    return F.expr("kind = 'end' AND event_ts < view_ts")


def get_latest_reported_ends(events: DataFrame) -> DataFrame:
    """Return the ``reported_end`` per view key, taken from the valid end event with the highest ``event_id``."""
    return (
        events.filter(is_valid_end())
        .groupBy(VIEW_KEY)
        .agg(F.max_by("event_ts", "event_id").alias("reported_end"))
    )


def compute_view_changes(viewings: DataFrame, events: DataFrame) -> DataFrame:
    """Return the rows to upsert: new views, and existing views whose end time the events change.

    ``change`` is ``inserted`` or ``updated``, and ``previous_end`` is the previously stored end time.
    """
    existing_views = matching_rows(viewings, events, VIEW_KEY).withColumn(
        "change", F.lit("updated")
    )
    incoming_views = events.filter(is_start()).selectExpr(
        *VIEW_KEY,
        "file_id",
        "server_id",
        "received_at AS logged_at",
        "event_id",
        "'inserted' AS change"
    )
    # Existing views take precedence because their event_id is null and nulls sort first.
    views = first_per_group(
        existing_views.unionByName(incoming_views, allowMissingColumns=True),
        VIEW_KEY,
        ["event_id"],
    )
    return (
        views.join(get_latest_reported_ends(events), VIEW_KEY, "left")
        .withColumns(
            {
                "previous_end": F.col("view_end"),
                "view_end": F.coalesce("reported_end", "view_end"),
            }
        )
        .filter("change = 'inserted' OR view_end IS DISTINCT FROM previous_end")
        .select(*viewings.columns, "previous_end", "change")
    )


def filter_ended_views(changes: DataFrame, on_correction: bool = False) -> DataFrame:
    """Return the updates that release bandwidth.

    By default these close an open view. With ``on_correction``, they correct a stored end time instead.
    """
    return changes.filter(
        (F.col("change") == "updated")
        & (F.col("previous_end").isNotNull() == on_correction)
    )


def with_bitrate(df: DataFrame, files: DataFrame) -> DataFrame:
    """Add the ``bitrate`` of each row's file, defaulting to 0 if the file is unknown."""
    return df.join(
        files.select("file_id", bitrate().alias("bitrate")), "file_id", "left"
    ).fillna(0, "bitrate")


def reserve_bandwidth(servers: DataFrame, opened_views: DataFrame) -> DataFrame:
    """Return each server's ``n_opened`` views, ``reserved`` bitrate and new ``free_bandwidth`` (may be negative)."""
    return _compute_server_usage(servers, opened_views).selectExpr(
        "server_id",
        "n_views AS n_opened",
        "bitrate AS reserved",
        "free_bandwidth - bitrate AS free_bandwidth",
    )


def release_bandwidth(servers: DataFrame, ended_views: DataFrame) -> DataFrame:
    """Return each server's ``n_closed`` views, ``released`` bitrate and new ``free_bandwidth``."""
    return _compute_server_usage(servers, ended_views).selectExpr(
        "server_id",
        "n_views AS n_closed",
        "bitrate AS released",
        "free_bandwidth + bitrate AS free_bandwidth",
    )


def apply_bandwidth_changes(servers: DataFrame, changes: DataFrame) -> DataFrame:
    """Update each server's ``free_bandwidth``: new views reserve their ``bitrate`` and newly ended views release it."""
    sign = F.expr(
        "int(change = 'inserted') - int(previous_end IS NULL AND view_end IS NOT NULL)"
    )
    return reserve_bandwidth(
        servers, changes.withColumn("bitrate", sign * F.col("bitrate"))
    )


def reconcile_bandwidth(servers: DataFrame, open_views: DataFrame) -> DataFrame:
    """Recompute each server's ``in_use`` and ``free_bandwidth`` from open views, with the stored value's ``drift``."""
    return _compute_server_usage(
        servers, open_views, F.min("view_ts").alias("oldest_open")
    ).selectExpr(
        "server_id",
        "n_views AS n_open",
        "bitrate AS in_use",
        "oldest_open",
        "total_bandwidth - bitrate AS free_bandwidth",
        "free_bandwidth - (total_bandwidth - bitrate) AS drift",
    )


def assemble_views(events: DataFrame) -> DataFrame:
    """Pair start and end events, in any order, into views whose ``state`` is ``closed``, ``open`` or ``end_only``.

    Duplicate events do not affect the aggregates, so this can run on a stream without deduplicating it first.
    """
    first_event = F.min_by(F.struct("file_id", "server_id"), "event_id")
    view_end = F.max_by("event_ts", F.when(is_valid_end(), F.col("event_id")))
    state = (
        F.when(~F.col("started"), "end_only")
        .when(F.col("view_end").isNull(), "open")
        .otherwise("closed")
    )
    return (
        events.filter(is_start() | is_valid_end())
        .groupBy(VIEW_KEY)
        .agg(
            F.bool_or(is_start()).alias("started"),
            first_event.alias("report"),
            view_end.alias("view_end"),
        )
        .select(*VIEW_KEY, state.alias("state"), "report.*", "view_end")
        .withColumn("seconds", seconds_between("view_ts", "view_end"))
    )


def _compute_server_usage(
    servers: DataFrame, views: DataFrame, *extra_aggs: Column
) -> DataFrame:
    totals = views.groupBy("server_id").agg(
        F.count("*").alias("n_views"), F.sum("bitrate").alias("bitrate"), *extra_aggs
    )
    return servers.join(totals, "server_id", "left").fillna(0, ["n_views", "bitrate"])
