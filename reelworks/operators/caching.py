"""Plan which files to prefetch to each server and find cold cache entries."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelworks.functions.calendar import day_start
from reelworks.operators.balancing import CACHE_ENTRY_KEY
from reelworks.operators.history import (
    with_country,
    filter_known_subscribers,
    filter_known_servers,
)
from reelworks.operators.relational import first_per_group
from reelworks.operators.routing import DEMAND_KEY, Network, get_playable_files
from reelworks.policy import COLD_AFTER_DAYS
from reelworks.sources.schemas import CONNECTION_KEY


def infer_home_countries(
    connections: DataFrame,
    countries: DataFrame,
    subscribers: DataFrame,
    month: int,
    least_used: bool = False,
    dedupe: bool = True,
) -> DataFrame:
    """Return each subscriber's most (or least) frequent connection country in a calendar month, across all years.

    ``dedupe`` requires a shuffle and can be disabled if the connections are known to have no duplicates.
    """
    geolocated = with_country(
        connections.filter(F.month("conn_ts") == month), countries
    ).filter(F.col("country").isNotNull())
    if dedupe:
        geolocated = geolocated.select(*CONNECTION_KEY, "user_id", "country").distinct()
    counts = geolocated.groupBy("user_id", "country").agg(
        F.count("*").alias("n_connections")
    )
    count_order = F.asc("n_connections") if least_used else F.desc("n_connections")
    return filter_known_subscribers(
        first_per_group(counts, ["user_id"], [count_order, "country"]), subscribers
    )


def compute_file_demand(
    recommendations: DataFrame,
    home_countries: DataFrame,
    plans: DataFrame,
    network: Network,
) -> DataFrame:
    """Count the users (``n_users``) per home country and file who can play the file and were recommended its film."""
    viewers = home_countries.select("user_id", "country").join(
        plans.select("user_id", "resolution"), "user_id"
    )
    demand = (
        recommendations.join(viewers, "user_id")
        .groupBy(DEMAND_KEY)
        .agg(F.count("*").alias("n_users"))
    )
    return get_playable_files(demand, network).select(
        "country", "file_id", "bitrate", "n_users"
    )


def build_prefetch_plan(
    file_demand: DataFrame,
    nearest_servers: DataFrame,
    network: Network,
    hosts_only: bool = False,
) -> DataFrame:
    """Return ``server_id, file_id, n_users`` for files in demand that are not cached on the country's nearest server.

    With ``hosts_only``, countries that do not host a server are excluded.
    """
    target_servers = nearest_servers.filter("is_first").select("country", "server_id")
    if hosts_only:
        target_servers = target_servers.join(
            network.servers.select("country"), "country", "left_semi"
        )
    server_demand = (
        file_demand.join(target_servers, "country")
        .groupBy(CACHE_ENTRY_KEY)
        .agg(F.sum("n_users").alias("n_users"))
    )
    return server_demand.join(network.cache, CACHE_ENTRY_KEY, "left_anti")


def find_cold_cache_entries(
    viewings: DataFrame, network: Network, run_date: date, days: int = COLD_AFTER_DAYS
) -> DataFrame:
    """Return the cache entries that have not been served in the last ``days`` days, including the run date."""
    last_views = viewings.groupBy(CACHE_ENTRY_KEY).agg(
        F.max("view_ts").alias("last_view_ts")
    )
    is_only_copy = F.count("*").over(Window.partitionBy("file_id")) == 1
    last_view_ts = F.col("last_view_ts")
    return (
        filter_known_servers(network.cache, network.servers)
        .withColumn("is_only_copy", is_only_copy)
        .join(network.files.select("file_id", "size_mb"), "file_id")
        .join(last_views, CACHE_ENTRY_KEY, "left")
        .filter(
            last_view_ts.isNull()
            | (last_view_ts < day_start(run_date - timedelta(days=days - 1)))
        )
        .select(*CACHE_ENTRY_KEY, "last_view_ts", "size_mb", "is_only_copy")
    )
