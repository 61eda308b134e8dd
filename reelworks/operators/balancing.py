"""Measure server load and plan file moves away from the most heavily loaded servers.

Input views must already be deduplicated.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelworks.functions.calendar import day_of
from reelworks.functions.values import bitrate
from reelworks.operators.changes import matching_rows
from reelworks.operators.history import with_country, filter_known_servers
from reelworks.operators.relational import (
    first_per_group,
    join_skew_aware,
    with_running_aggregate,
    top_per_group,
    union_all,
)
from reelworks.policy import HOT_FILES_PER_SERVER, SOURCE_SERVERS
from reelworks.sources.schemas import CONNECTION_KEY
from reelworks.sources.scratch import materialize

CACHE_ENTRY_KEY = ["server_id", "file_id"]
MOVE_KEY = ["source_id", "file_id", "destination_id"]


def get_delivered_views(
    viewings: DataFrame, files: DataFrame, servers: DataFrame
) -> DataFrame:
    """Return views of known files from known servers, with their ``bitrate``."""
    return filter_known_servers(viewings, servers).join(
        files.select("file_id", bitrate().alias("bitrate")), "file_id"
    )


def compute_hourly_load(
    viewings: DataFrame, files: DataFrame, servers: DataFrame
) -> DataFrame:
    """Aggregate ``n_views`` and ``bandwidth`` by server and by the weekday and hour each view started."""
    return (
        get_delivered_views(viewings, files, servers)
        .groupBy(
            "server_id",
            F.dayofweek("view_ts").alias("weekday"),
            F.hour("view_ts").alias("hour_no"),
        )
        .agg(F.count("*").alias("n_views"), F.sum("bitrate").alias("bandwidth"))
    )


def assign_server_roles(
    hourly_load: DataFrame, servers: DataFrame, n_sources: int = SOURCE_SERVERS
) -> DataFrame:
    """Rank servers by mean load in active hours. The top ``n_sources`` are sources unless idle, the rest destinations."""
    avg_loads = hourly_load.groupBy("server_id").agg(
        (F.sum("bandwidth") / F.count("*")).alias("avg_load")
    )
    is_source = (F.col("pos") <= n_sources) & (F.col("avg_load") > 0)
    return (
        servers.select("server_id")
        .join(avg_loads, "server_id", "left")
        .fillna(0.0, "avg_load")
        .withColumn(
            "pos", F.row_number().over(Window.orderBy(F.desc("avg_load"), "server_id"))
        )
        .withColumn("role", F.when(is_source, "source").otherwise("destination"))
    )


def get_hot_files(
    viewings: DataFrame, roles: DataFrame, k: int = HOT_FILES_PER_SERVER
) -> DataFrame:
    """Return the ``k`` most viewed files for each source server."""
    return get_hot_files_from_counts(viewings.withColumn("n_views", F.lit(1)), roles, k)


def get_hot_files_from_counts(
    view_counts: DataFrame, roles: DataFrame, k: int = HOT_FILES_PER_SERVER
) -> DataFrame:
    """Return the ``k`` most viewed files for each source server from pre-aggregated ``n_views``."""
    file_counts = (
        filter_known_servers(view_counts, _filter_source_servers(roles))
        .groupBy(CACHE_ENTRY_KEY)
        .agg(F.sum("n_views").alias("n_views"))
    )
    return top_per_group(
        file_counts, ["server_id"], [F.desc("n_views"), "file_id"], k
    ).select(*CACHE_ENTRY_KEY, "pos", "n_views")


def find_heavy_hitter_files(
    viewings: DataFrame, servers: DataFrame, min_percent: int = 1
) -> DataFrame:
    """Return files that account for at least ``min_percent`` of a server's views, with ``n_views`` and ``server_views``.

    Counts are exact: this takes one row per server and delivered file, which is small relative to the number of views.
    """
    file_counts = materialize(_count_views_per_server_file(viewings, servers))
    server_totals = file_counts.groupBy("server_id").agg(
        F.sum("n_views").alias("server_views")
    )
    return join_skew_aware(file_counts, server_totals, ["server_id"], "inner").filter(
        F.col("n_views") * 100 >= F.col("server_views") * min_percent
    )


def plan_demand_moves(
    hot_files: DataFrame,
    viewings: DataFrame,
    connections: DataFrame,
    countries: DataFrame,
    nearest_servers: DataFrame,
    roles: DataFrame,
) -> DataFrame:
    """Plan a move of each hot file to the server nearest to most of its viewers, if that server is a destination."""
    views = materialize(
        viewings.join(hot_files, CACHE_ENTRY_KEY, "left_semi").select(
            *CONNECTION_KEY, *CACHE_ENTRY_KEY
        )
    )
    coordinates = matching_rows(
        connections.select(*CONNECTION_KEY, "lon", "lat"), views, CONNECTION_KEY
    )
    views_with_country = join_skew_aware(
        views, with_country(coordinates, countries), CONNECTION_KEY, "inner"
    )
    return plan_demand_moves_from_counts(
        views_with_country.groupBy(*CACHE_ENTRY_KEY, "country").agg(
            F.count("*").alias("n_views")
        ),
        nearest_servers,
        roles,
    )


def plan_demand_moves_from_counts(
    view_counts: DataFrame, nearest_servers: DataFrame, roles: DataFrame
) -> DataFrame:
    """Plan the same moves as ``plan_demand_moves`` from the hot files' ``n_views`` pre-aggregated by ``country``."""
    demand = (
        view_counts.join(
            nearest_servers.select(
                "country", F.col("server_id").alias("destination_id")
            ),
            "country",
        )
        .groupBy(F.col("server_id").alias("source_id"), "file_id", "destination_id")
        .agg(F.sum("n_views").alias("n_votes"))
    )
    top_moves = first_per_group(
        demand, ["source_id", "file_id"], [F.desc("n_votes"), "destination_id"]
    )
    destinations = roles.filter(F.col("role") == "destination").select(
        F.col("server_id").alias("destination_id")
    )
    return top_moves.join(destinations, "destination_id", "left_semi").select(
        *MOVE_KEY, "n_votes"
    )


def plan_chart_moves(
    cache: DataFrame,
    files: DataFrame,
    chart: DataFrame,
    nearest_servers: DataFrame,
    roles: DataFrame,
) -> DataFrame:
    """Plan moves of each file cached on a source to the nearest server of every country whose chart lists its film."""
    destinations = nearest_servers.filter("is_first").select(
        "country", F.col("server_id").alias("destination_id")
    )
    return (
        files.select("file_id", "film_id")
        .join(chart.join(destinations, "country"), "film_id")
        .join(
            filter_known_servers(
                cache, _filter_source_servers(roles)
            ).withColumnRenamed("server_id", "source_id"),
            "file_id",
        )
        .filter("source_id <> destination_id")
        .groupBy(MOVE_KEY)
        .agg(F.count("*").cast("int").alias("n_countries"))
    )


def combine_moves(demand_moves: DataFrame, chart_moves: DataFrame) -> DataFrame:
    """Union and deduplicate the demand and chart moves, flagging which rules proposed each one."""
    by_move = union_all([demand_moves, chart_moves]).groupBy(MOVE_KEY)
    return by_move.agg(
        (F.count("n_votes") > 0).alias("by_demand"),
        (F.count("n_countries") > 0).alias("by_chart"),
    )


def compute_peak_bandwidth(
    viewings: DataFrame, files: DataFrame, servers: DataFrame
) -> DataFrame:
    """Compute each server's daily peak bandwidth, measured at view starts, with its timestamp and an overload flag."""
    views = get_delivered_views(viewings.filter("view_end > view_ts"), files, servers)
    deltas = materialize(
        views.selectExpr(
            "*",
            "stack(2, view_ts, bitrate, true, view_end, -bitrate, false) AS (at, step, start)",
        )
        .groupBy("server_id", "at")
        .agg(F.sum("step").alias("step"), F.bool_or("start").alias("start"))
    )
    running_totals = with_running_aggregate(
        deltas, ["server_id"], ["at"], day_of("at"), F.sum, before=F.col("step")
    )
    bandwidth = F.zeroifnull("before") + F.col("step")
    peaks = (
        running_totals.filter("start")
        .groupBy("server_id", day_of("at").alias("view_date"))
        .agg(
            F.max(bandwidth).alias("peak_bandwidth"),
            F.min_by("at", F.struct(-bandwidth, "at")).alias("peak_at"),
        )
    )
    return peaks.join(servers, "server_id").selectExpr(
        *peaks.columns, "peak_bandwidth > total_bandwidth AS overloaded"
    )


def _filter_source_servers(roles: DataFrame) -> DataFrame:
    return roles.filter(F.col("role") == "source")


def _count_views_per_server_file(viewings: DataFrame, servers: DataFrame) -> DataFrame:
    return (
        filter_known_servers(viewings, servers)
        .groupBy(CACHE_ENTRY_KEY)
        .agg(F.count("*").alias("n_views"))
    )
