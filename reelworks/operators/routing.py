"""Route playback requests to a server and a file.

Requests with the same country, film and plan resolution (the *demand key*) get the same result, so routing is computed
once per key and joined back to the requests. The search cost therefore does not grow with a film's request volume.
"""

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.functions.geo import point, rounded_distance_km
from reelworks.functions.values import bitrate, resolution_level
from reelworks.operators.changes import get_rows_to_insert, matching_rows
from reelworks.operators.history import with_country
from reelworks.operators.relational import (
    first_per_group,
    join_skew_aware,
    repartition_evenly,
    union_all,
)
from reelworks.sources.schemas import CONNECTION_KEY, VIEW_KEY
from reelworks.sources.scratch import materialize, materialize_with_metrics

DEMAND_KEY = ["country", "film_id", "resolution"]
DECISION_COLUMNS = ["request_id", "status", "server_id", "file_id"]

# Routing policies as (server filter, load expression) pairs. The load is divided by the squared distance.
PREFER_BUSY = ("free_bandwidth > 0", "1 - total_bandwidth / free_bandwidth")
PREFER_IDLE = (
    "free_bandwidth > 0 AND total_bandwidth > 0",
    "-free_bandwidth / total_bandwidth",
)

# Reasons a request cannot be served, in the order the checks are applied to the film's files.
UNSERVED_REASONS = (
    "no_file",
    "no_resolution",
    "no_audio",
    "blocked",
    "not_cached",
    "no_bandwidth",
)


@dataclass(frozen=True)
class Network:
    """The delivery network: viewer and server locations, the file catalogue and the files cached on each server."""

    countries: DataFrame
    servers: DataFrame
    files: DataFrame
    cache: DataFrame


def with_demand(
    requests: DataFrame, countries: DataFrame, plans: DataFrame
) -> DataFrame:
    """Deduplicate requests and add the ``country`` of their location and the user's plan ``resolution``, if any."""
    return join_skew_aware(
        with_country(requests.distinct(), countries),
        plans.select("user_id", "resolution"),
        ["user_id"],
    )


def get_playable_files(
    demand: DataFrame, network: Network, allow_lower: bool = False
) -> DataFrame:
    """Join each ``demand`` row to its playable files, adding ``file_id``, ``file_resolution`` and ``bitrate``.

    A file must have audio in the country's language, a container allowed in that country and exactly the plan's
    resolution. With ``allow_lower``, lower resolutions are also accepted.
    """
    resolution_matches = F.col("file_resolution") == F.col("resolution")
    if allow_lower:
        resolution_matches |= resolution_level("file_resolution") <= resolution_level(
            "resolution"
        )
    playable = _join_film_files(demand, network).filter(
        resolution_matches & _has_audio() & ~_is_blocked()
    )
    return playable.select(
        *demand.columns,
        "file_id",
        "file_resolution",
        bitrate("file_resolution").alias("bitrate"),
    )


def get_eligible_files(requests: DataFrame, network: Network) -> DataFrame:
    """Return the eligible files for each request."""
    playable = get_playable_files(requests.select(DEMAND_KEY).distinct(), network)
    return requests.join(playable, DEMAND_KEY).select(
        "request_id", "file_id", "country", "bitrate"
    )


def get_delivery_options(
    demand: DataFrame, network: Network, allow_lower: bool = False
) -> DataFrame:
    """Return all cached copies of playable files per distinct ``demand`` row, with the server and distance (``km``)."""
    servers = network.servers.select(
        "server_id", "total_bandwidth", "free_bandwidth", point().alias("site")
    )
    return (
        get_playable_files(repartition_evenly(demand.distinct()), network, allow_lower)
        .withColumn("level", resolution_level("file_resolution"))
        .join(network.countries.select("country", point().alias("viewer")), "country")
        .join(network.cache, "file_id")
        .join(servers, "server_id")
        .withColumn(
            "km",
            F.greatest(rounded_distance_km(F.col("viewer"), F.col("site")), F.lit(1)),
        )
        .drop("viewer", "site")
    )


def score_options(options: DataFrame, prefer_idle: bool = False) -> DataFrame:
    """Keep the options whose server has free bandwidth and add the routing score ``idx`` (lower is better).

    At equal distance, the default policy favours the busier server and ``prefer_idle`` favours the less loaded one.
    """
    server_filter, load_expr = PREFER_IDLE if prefer_idle else PREFER_BUSY
    return options.filter(server_filter).selectExpr(
        "*", f"({load_expr}) / (km * km) AS idx"
    )


def score_servers(requests: DataFrame, network: Network) -> DataFrame:
    """Return the candidate servers for each request, with their distance (``km``) and score (``idx``)."""
    options = score_options(get_delivery_options(requests.select(DEMAND_KEY), network))
    servers = options.select(*DEMAND_KEY, "server_id", "km", "idx").distinct()
    return requests.join(servers, DEMAND_KEY).select(
        "request_id", "server_id", "km", "idx"
    )


def select_best_options(
    options: DataFrame, key: list[str], prefer_idle: bool = False
) -> DataFrame:
    """Select the lowest-scoring server per ``key``, then its highest-resolution file. Break ties by lowest id."""
    order_by = ["idx", "server_id", F.desc("level"), "file_id"]
    return first_per_group(score_options(options, prefer_idle), key, order_by)


def find_connection_conflicts(requests: DataFrame, connections: DataFrame) -> DataFrame:
    """Return requests made over another user's connection, with the connection's ``owner_id`` and ``is_stored`` flag."""
    conflicts = _with_owner(requests, connections).filter(_in_conflict())
    return conflicts.select("request_id", "user_id", "owner_id", "is_stored").distinct()


def with_owners(requests: DataFrame, connections: DataFrame) -> DataFrame:
    """Add connection owners to the requests, so callers can reuse the lookup when routing over several networks."""
    return _with_owner(requests, connections)


def route_requests(
    requests: DataFrame,
    connections: DataFrame | None,
    network: Network,
    prefer_idle: bool = False,
    allow_lower: bool = False,
    among_requests: bool = True,
) -> DataFrame:
    """Route all requests against one free-bandwidth snapshot, adding ``status`` and, if ``ok``, the selected option.

    ``connections`` can be ``None`` if the requests come from ``with_owners``.
    """
    options = get_delivery_options(requests.select(DEMAND_KEY), network, allow_lower)
    best_options = select_best_options(options, DEMAND_KEY, prefer_idle)
    requests_with_owner = (
        requests
        if connections is None
        else _with_owner(requests, connections, among_requests)
    )
    return _apply_routing_decisions(requests_with_owner, best_options, DEMAND_KEY)


def route_hourly(
    requests: DataFrame, connections: DataFrame, network: Network
) -> DataFrame:
    """Route requests in hourly batches (``round_no``), each against the bandwidth remaining after earlier batches.

    Delivery options are computed once. The only state carried between hours is each server's free bandwidth.
    """
    key = ["round_no", *DEMAND_KEY]
    requests, metrics = materialize_with_metrics(
        _with_owner(requests, connections).withColumn("round_no", F.hour("view_ts")),
        hours=F.collect_set("round_no"),
    )
    demand = (
        requests.filter(~_in_conflict())
        .groupBy(key)
        .agg(F.count("*").alias("n_requests"))
    )
    options = materialize(get_delivery_options(demand, network).drop("free_bandwidth"))

    hours = sorted(metrics["hours"]) or [0]
    bandwidth = network.servers.selectExpr(
        "server_id", "bigint(free_bandwidth) AS free_bandwidth"
    )
    hourly_bandwidth = [bandwidth.withColumn("round_no", F.lit(hours[0]))]
    for hour, next_hour in pairwise(hours):
        best_options = select_best_options(
            options.filter(f"round_no = {hour}").join(bandwidth, "server_id"),
            DEMAND_KEY,
        )
        bandwidth_with_deltas = bandwidth.union(
            best_options.selectExpr("server_id", "-n_requests * bitrate")
        )
        bandwidth = materialize(
            bandwidth_with_deltas.groupBy("server_id").agg(
                F.sum("free_bandwidth").alias("free_bandwidth")
            )
        )
        hourly_bandwidth.append(bandwidth.withColumn("round_no", F.lit(next_hour)))
    return _apply_routing_decisions(
        requests,
        select_best_options(
            options.join(union_all(hourly_bandwidth), ["round_no", "server_id"]), key
        ),
        key,
    )


def count_unserved_demand(
    requests: DataFrame, connections: DataFrame, network: Network
) -> DataFrame:
    """Count the requests that no server can deliver, by country and by the check that their best candidate file fails."""
    has_bandwidth = F.bool_or(F.col("free_bandwidth") > 0).alias("has_bandwidth")
    cached_files = (
        network.cache.join(network.servers, "server_id")
        .groupBy("file_id")
        .agg(has_bandwidth)
    )
    first_failed_check = (
        F.when(
            ~F.col("file_resolution").eqNullSafe(F.col("resolution")),
            UNSERVED_REASONS.index("no_resolution"),
        )
        .when(~_has_audio(), UNSERVED_REASONS.index("no_audio"))
        .when(_is_blocked(), UNSERVED_REASONS.index("blocked"))
        .when(F.col("has_bandwidth").isNull(), UNSERVED_REASONS.index("not_cached"))
        .when(~F.col("has_bandwidth"), UNSERVED_REASONS.index("no_bandwidth"))
        .otherwise(len(UNSERVED_REASONS))
    )
    files = join_skew_aware(
        _join_film_files(requests.select(DEMAND_KEY).distinct(), network),
        cached_files,
        ["file_id"],
    )
    last_check_reached = files.groupBy(DEMAND_KEY).agg(
        F.max(first_failed_check).alias("stopped_at")
    )
    reason = (
        F.when(F.col("country").isNull(), "no_country")
        .when(F.col("resolution").isNull(), "no_plan")
        .otherwise(
            F.get(F.lit(list(UNSERVED_REASONS)), F.coalesce("stopped_at", F.lit(0)))
        )
    )
    return (
        join_skew_aware(
            _with_owner(requests, connections).filter(~_in_conflict()),
            last_check_reached,
            DEMAND_KEY,
        )
        .filter(reason.isNotNull())
        .groupBy(
            F.coalesce("country", F.lit("unknown")).alias("country"),
            reason.alias("reason"),
        )
        .agg(
            F.count("*").alias("n_requests"),
            F.count_distinct("user_id").alias("n_users"),
            F.count_distinct("film_id").alias("n_films"),
        )
    )


def open_sessions(routed_requests: DataFrame, viewings: DataFrame) -> DataFrame:
    """Return the served requests that start a new view: the first for each view key not already in ``viewings``.

    ``new_connection`` flags the first such request on each connection that is not yet stored.
    """
    new_views = materialize(
        get_rows_to_insert(
            viewings,
            routed_requests.filter(F.col("status") == "ok"),
            VIEW_KEY,
            ["request_id"],
        )
    )
    first_requests = (
        new_views.filter("NOT is_stored")
        .groupBy(CONNECTION_KEY)
        .agg(F.min("request_id").alias("request_id"))
    )
    flags = first_requests.select("request_id", F.lit(True).alias("new_connection"))
    return new_views.join(flags, "request_id", "left").fillna(False, "new_connection")


def summarize_service_by_country(routed_requests: DataFrame) -> DataFrame:
    """Aggregate request count (``n_requests``), served count (``ok``) and total distance (``km``) per known country."""
    return (
        routed_requests.filter(F.col("country").isNotNull())
        .groupBy("country")
        .agg(
            F.count("*").alias("n_requests"),
            F.count("server_id").alias("ok"),
            F.zeroifnull(F.sum("km")).alias("km"),
        )
    )


def _join_film_files(demand: DataFrame, network: Network) -> DataFrame:
    files = network.files.selectExpr(
        "film_id",
        "file_id",
        "resolution AS file_resolution",
        "container_id",
        "audio_languages",
    )
    country_rules = network.countries.select(
        "country", "first_language", "blocked_containers"
    )
    return demand.join(country_rules, "country").join(files, "film_id")


def _has_audio() -> Column:
    return F.array_contains("audio_languages", F.col("first_language"))


def _is_blocked() -> Column:
    return F.array_contains("blocked_containers", F.col("container_id"))


def _with_owner(
    requests: DataFrame, connections: DataFrame, among_requests: bool = True
) -> DataFrame:
    """Add the connection's ``owner_id``: the stored user, falling back to the first requester if ``among_requests``."""
    stored_owners = matching_rows(
        connections.select(*CONNECTION_KEY, "user_id"), requests, CONNECTION_KEY
    )
    candidate_owners = requests.filter(
        F.col("user_id").isNotNull() & among_requests
    ).select(*stored_owners.columns, "request_id")
    # Stored connections take precedence because their request id is null and nulls sort first.
    first_owner = F.min(F.struct("request_id", "user_id"))
    owners = (
        union_all([stored_owners, candidate_owners])
        .groupBy(CONNECTION_KEY)
        .agg(
            first_owner["user_id"].alias("owner_id"),
            first_owner["request_id"].isNull().alias("is_stored"),
        )
    )
    return join_skew_aware(requests, owners, CONNECTION_KEY)


def _in_conflict() -> Column:
    return F.expr("(user_id <> owner_id) IS TRUE")


def _apply_routing_decisions(
    requests: DataFrame, best_options: DataFrame, key: list[str]
) -> DataFrame:
    status = (
        F.when(_in_conflict(), "connection_conflict")
        .when(F.col("option").isNull(), "unavailable")
        .otherwise("ok")
    )
    option_structs = best_options.select(
        *key, F.struct(*best_options.drop(*key).columns).alias("option")
    )
    return (
        join_skew_aware(requests, option_structs, key)
        .withColumns(
            {"status": status, "option": F.when(~_in_conflict(), F.col("option"))}
        )
        .select(*requests.columns, "status", "option.*")
    )
