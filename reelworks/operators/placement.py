"""Allocate next week's forecast demand to the nearest servers with available bandwidth.

Loads are stored as integer thousandths of a bandwidth unit so that sums are exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.operators.geography import rank_sites_by_distance
from reelworks.operators.history import filter_known_servers
from reelworks.operators.relational import (
    join_skew_aware,
    with_exclusive_prefix_sum,
    union_all,
)
from reelworks.operators.routing import Network
from reelworks.sources.scratch import materialize_all, materialize_with_metrics

LOAD_SCALE = 1000

# Fraction of recommended files that are expected to be played within a week.
UPTAKE = 0.1

LOAD_KEY = ["country", "file_id"]


def forecast_loads(
    week_facts: DataFrame, recommendations: DataFrame, uptake: float = UPTAKE
) -> DataFrame:
    """Forecast next week's peak-hour ``load`` per country and file.

    Assumes this week's volume and peak-hour share repeat, and adds the ``uptake`` fraction of the recommended views.
    """
    by_hour = week_facts.groupBy(F.dayofweek("view_ts"), F.hour("view_ts")).agg(
        F.sum("bitrate").alias("volume")
    )
    peak_share = by_hour.agg(
        F.coalesce(F.try_divide(F.max("volume"), F.sum("volume")), F.lit(1 / (7 * 24)))
    )
    volumes = union_all(
        [
            week_facts.filter("country IS NOT NULL").select(
                *LOAD_KEY, F.col("bitrate").alias("viewed")
            ),
            recommendations.select(
                *LOAD_KEY, (F.col("bitrate") * F.col("n_users")).alias("recommended")
            ),
        ]
    )
    volume = F.zeroifnull(F.sum("viewed")) + uptake * F.zeroifnull(F.sum("recommended"))
    load = F.ceil(F.col("volume") * peak_share.scalar() * LOAD_SCALE)
    return (
        volumes.groupBy(LOAD_KEY)
        .agg(volume.alias("volume"))
        .select(*LOAD_KEY, load.alias("load"))
    )


def place_loads(loads: DataFrame, network: Network) -> DataFrame:
    """Distribute each load across servers, nearest first, without exceeding any server's total bandwidth.

    Each pass assigns every pending load to the nearest server with remaining capacity. A server accepts loads until it
    is full, prioritizing cached files and then nearby viewers, and the rest are deferred to the next pass. A pass that
    defers any load has therefore filled a server, so the number of passes is bounded by the number of servers.

    ``action`` is ``keep`` if the server already caches the file, ``copy`` if the file must be copied to it, and
    ``unplaced`` for load that exceeds the capacity of the whole network.
    """
    replicas = filter_known_servers(network.cache, network.servers)
    servers_by_file = replicas.groupBy("file_id").agg(
        F.collect_set("server_id").alias("holders")
    )
    pending, distances = materialize_all(
        join_skew_aware(loads, servers_by_file, ["file_id"]),
        rank_sites_by_distance(network.countries, network.servers)
        .select("country", F.inline("sites"))
        .join(network.servers.selectExpr("country AS site", "server_id"), "site"),
    )
    capacity = network.servers.select(
        "server_id",
        (F.col("total_bandwidth").cast("bigint") * LOAD_SCALE).alias("room"),
    )

    placements = []
    while True:
        capacity_deltas = [
            placement.selectExpr("server_id", "-load AS room")
            for placement in placements
        ]
        remaining_capacity = (
            union_all([capacity, *capacity_deltas])
            .groupBy("server_id")
            .agg(F.sum("room").alias("room"))
        )
        candidates = _with_nearest_available_server(
            pending, distances.join(remaining_capacity.filter("room > 0"), "server_id")
        )
        allocations, metrics = materialize_with_metrics(
            _allocate_capacity(candidates),
            turned_away=F.count_if(F.expr("room > 0 AND taken < load")),
        )
        accepted = allocations.filter(
            "server_id IS NOT NULL AND (taken > 0 OR load = 0)"
        )
        placements.append(
            accepted.withColumns(
                {"load": F.col("taken"), "pass_no": F.lit(len(placements) + 1)}
            )
        )
        overflow = allocations.filter("server_id IS NULL OR taken < load")
        pending = overflow.selectExpr(*LOAD_KEY, "holders", "load - taken AS load")
        if not metrics["turned_away"]:
            break

    action = (
        F.when(F.col("server_id").isNull(), "unplaced")
        .when(F.col("needs_copy"), "copy")
        .otherwise("keep")
    )
    return union_all([*placements, pending]).select(
        *LOAD_KEY,
        "server_id",
        action.alias("action"),
        "km",
        (F.col("load") / LOAD_SCALE).alias("expected_load"),
        "pass_no"
    )


def _with_nearest_available_server(
    pending: DataFrame, available_servers: DataFrame
) -> DataFrame:
    """Add the nearest available server. Ties prefer a server that caches the file, then the most remaining capacity."""
    servers_by_country = available_servers.groupBy("country").agg(
        F.collect_list(F.struct("km", "room", "server_id")).alias("choices")
    )
    best_server = F.expr("""array_min(transform(choices, choice -> struct(
        choice.km, array_contains(holders, choice.server_id) IS NOT TRUE AS needs_copy,
        -choice.room AS fullness, choice.server_id, choice.room)))""")
    return (
        join_skew_aware(pending, servers_by_country, ["country"])
        .withColumn("best", best_server)
        .select(*pending.columns, "best.*")
    )


def _allocate_capacity(candidates: DataFrame) -> DataFrame:
    """Allocate each server's capacity in priority order, adding the allocated portion of each load as ``taken``."""
    queued = with_exclusive_prefix_sum(
        candidates,
        ["server_id"],
        ["needs_copy", "km", F.desc("load"), *LOAD_KEY],
        ahead=F.col("load"),
    )
    return queued.withColumn(
        "taken", F.expr("greatest(0, least(load, zeroifnull(room) - ahead))")
    )
