"""Route requests in parallel, using fixed-point iteration to match the results of sequential processing.

A request depends on earlier ones only through the servers' free bandwidth and any connection or view they have
claimed. Requests are therefore split into blocks that are simulated in parallel, each from an estimated initial state.
Prefix sums over the blocks' usage give the next estimates. Once the estimates converge, every block starts from the
final state of the previous block, and the results are identical to those of a sequential loop.

Each pass corrects the earliest incorrect result, so the iteration always terminates. The number of passes is typically
logarithmic in the number of blocks, since a small error in free bandwidth rarely changes which server is selected.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.operators.changes import matching_rows
from reelworks.operators.relational import (
    join_skew_aware,
    with_running_aggregate,
    get_shuffle_partitions,
    semi_join,
)
from reelworks.operators.routing import DEMAND_KEY, Network, get_delivery_options
from reelworks.sources.schemas import CONNECTION_KEY, VIEW_KEY
from reelworks.sources.scratch import (
    materialize,
    materialize_all,
    materialize_with_metrics,
    release,
)

# Fewer blocks need fewer passes, and a block of this size still fits in a row of a few megabytes.
REQUESTS_PER_BLOCK = 16_384
# Spark copies the whole accumulator at every fold step, so a block is processed in pages that start with empty picks.
REQUESTS_PER_PAGE = 128
# Each block stores every server's free bandwidth. Server count does not grow with traffic, so more is a data error.
MAX_SERVERS = 10_000


class RoutingResult(NamedTuple):
    """The ``requests`` with their routing decisions, and the number of passes needed to converge."""

    requests: DataFrame
    n_passes: int


def route_in_order(
    requests: DataFrame,
    connections: DataFrame,
    viewings: DataFrame,
    network: Network,
    block_size: int = REQUESTS_PER_BLOCK,
) -> RoutingResult:
    """Route the output of ``with_demand`` in ``request_id`` order. ``block_size`` does not affect routing decisions.

    ``status`` is the first match among ``connection_conflict``, ``unavailable``, ``view_exists`` and ``ok``. Only
    an ``ok`` request claims its connection and view and reserves bandwidth. It gets ``server_id``, ``file_id``,
    ``bitrate``, the server's ``free_before``, and a ``new_connection`` flag.
    """
    servers = network.servers.orderBy("server_id").take(MAX_SERVERS + 1)
    if len(servers) > MAX_SERVERS:
        raise ValueError(f"over {MAX_SERVERS} servers")
    server_ids = F.lit([server.server_id for server in servers]).cast("array<string>")
    initial_bandwidth = F.lit(
        [max(server.free_bandwidth, 0) for server in servers]
    ).cast("array<bigint>")

    enriched = materialize(
        _with_options(
            _with_history(requests, connections, viewings), network, server_ids
        )
    )
    block_number = F.expr(f"monotonically_increasing_id() DIV {block_size}")
    eligible = materialize(
        enriched.filter(
            "options IS NOT NULL AND view_stored IS NULL AND (user_id = owner_id) IS NOT FALSE"
        )
        .select("request_id", *VIEW_KEY, "user_id", "bitrate", "options")
        .repartitionByRange("request_id")
        .sortWithinPartitions("request_id")
        .withColumn(
            "block",
            F.struct(
                F.spark_partition_id().alias("part"), block_number.alias("number")
            ),
        )
    )
    simulated, n_passes = _iterate_to_fixed_point(eligible, initial_bandwidth)
    assignments = (
        _extract_assignments(simulated)
        .filter("NOT is_blocked")
        .select("request_id", "pick")
    )
    return RoutingResult(
        _resolve_statuses(enriched, assignments).select(
            *requests.columns, "status", "answer.*"
        ),
        n_passes,
    )


def _with_history(
    requests: DataFrame, connections: DataFrame, viewings: DataFrame
) -> DataFrame:
    owners = matching_rows(
        connections.selectExpr(*CONNECTION_KEY, "user_id AS owner_id"),
        requests,
        CONNECTION_KEY,
    )
    views = matching_rows(viewings.select(VIEW_KEY), requests, VIEW_KEY).withColumn(
        "view_stored", F.lit(True)
    )
    return join_skew_aware(
        join_skew_aware(requests, owners, CONNECTION_KEY), views, VIEW_KEY
    )


def _with_options(
    requests: DataFrame, network: Network, server_ids: Column
) -> DataFrame:
    """Add the servers initially able to serve each request, each with its ``site`` index into the bandwidth array."""
    server_index = (
        (F.array_position(server_ids, F.col("server_id")) - 1).cast("int").alias("site")
    )
    options = (
        get_delivery_options(requests.select(DEMAND_KEY), network)
        .filter("free_bandwidth > 0")
        .groupBy(*DEMAND_KEY, "bitrate", "server_id", "total_bandwidth", "km")
        .agg(F.min("file_id").alias("file_id"))
        .groupBy(*DEMAND_KEY, "bitrate")
        .agg(
            F.collect_list(
                F.struct(server_index, "total_bandwidth", "km", "server_id", "file_id")
            ).alias("options")
        )
    )
    return join_skew_aware(requests, options, DEMAND_KEY)


def _iterate_to_fixed_point(
    requests: DataFrame, initial_bandwidth: Column
) -> tuple[DataFrame, int]:
    """Simulate each block from its ``start`` bandwidth and ``blocked`` requests until both converge.

    While iterating, assignments are recorded only for conflicting requests, since no others can block a request. A
    final simulation records all assignments.
    """
    conflicts = materialize(_find_conflicting_requests(requests))
    flagged = requests.join(
        conflicts.selectExpr("request_id", "true AS is_rival"), "request_id", "left"
    )
    pruned_options = F.transform(
        "options", lambda option: option.dropFields("server_id", "file_id")
    )
    flagged = flagged.fillna(False, "is_rival").withColumn("options", pruned_options)
    sorted_requests = F.sort_array(
        F.collect_list(F.struct("request_id", "bitrate", "is_rival", "options"))
    )
    by_block = flagged.repartition(get_shuffle_partitions(flagged), "block").groupBy(
        "block"
    )
    blocks = materialize(by_block.agg(sorted_requests.alias("requests")))

    state_columns = ["block", "start", "blocked"]
    end_state = _simulate_block("request.is_rival").alias("end")
    initial_estimates = blocks.withColumns(
        {"start": initial_bandwidth, "blocked": F.array().cast("array<bigint>")}
    )
    simulated = materialize(initial_estimates.select(*state_columns, end_state))
    n_passes = 1
    while True:
        estimates, metrics = materialize_with_metrics(
            simulated.selectExpr("block", "end", "(start, blocked) AS former")
            .join(_compute_start_balances(simulated, initial_bandwidth), "block")
            .join(_find_blocked_requests(conflicts, simulated), "block", "left")
            .withColumn("blocked", F.coalesce("blocked", F.array()))
            .selectExpr(*state_columns, "end", "(start, blocked) <> former AS changed"),
            n_changed=F.count_if("changed"),
        )
        release(simulated)
        if not metrics["n_changed"]:
            return (
                materialize(
                    blocks.join(estimates, "block").select(
                        _simulate_block("true").alias("end")
                    )
                ),
                n_passes,
            )
        recomputed = blocks.join(estimates.filter("changed"), "block").select(
            *state_columns, end_state
        )
        simulated = materialize(
            recomputed.union(
                estimates.filter("NOT changed").select(*state_columns, "end")
            )
        )
        release(estimates)
        n_passes += 1


def _simulate_block(record_condition: str) -> Column:
    """Route a block's requests sequentially, returning the remaining ``free`` bandwidth and the recorded ``picks``.

    ``record_condition`` is a SQL predicate on ``request`` that selects which assignments to record. The ``blocked``
    array is sorted, so only its next entry needs to be checked.
    """
    free_bandwidth = "state.free[option.site]"
    is_blocked = "get(blocked, state.n_blocked) <=> request.request_id"
    scored_option = f"""if({free_bandwidth} > 0, named_struct(
        'idx', (1 - option.total_bandwidth / {free_bandwidth}) / (option.km * option.km),
        'site', option.site, 'free_before', {free_bandwidth}), NULL)"""
    updated_bandwidth = """concat(slice(state.free, 1, pick.site), array(pick.free_before - request.bitrate),
        slice(state.free, pick.site + 2, size(state.free)))"""
    assignment = f"array(named_struct('request_id', request.request_id, 'pick', pick, 'is_blocked', {is_blocked}))"
    next_state = f"""named_struct(
        'free', if(pick IS NULL OR {is_blocked}, state.free, {updated_bandwidth}),
        'n_blocked', if({is_blocked}, state.n_blocked + 1, state.n_blocked),
        'picks', if(pick IS NOT NULL AND {record_condition}, concat(state.picks, {assignment}), state.picks))"""
    # Bind ``pick`` through ``transform`` so it is evaluated once but can be referenced several times.
    route_request = f"transform(array(array_min(transform(request.options, option -> {scored_option}))), pick -> {next_state})[0]"
    empty_assignments = """cast(array() AS array<struct<
        request_id bigint, pick struct<idx double, site int, free_before bigint>, is_blocked boolean>>)"""
    simulate_page = f"""aggregate(
        slice(requests, place, {REQUESTS_PER_PAGE}),
        named_struct('free', done.free, 'n_blocked', done.n_blocked, 'picks', {empty_assignments}),
        (state, request) -> {route_request},
        page -> named_struct('free', page.free, 'n_blocked', page.n_blocked, 'picks', done.picks || page.picks))"""
    initial_state = (
        f"named_struct('free', start, 'n_blocked', 0, 'picks', {empty_assignments})"
    )
    return F.expr(
        f"aggregate(sequence(1, size(requests), {REQUESTS_PER_PAGE}), {initial_state}, (done, place) -> {simulate_page})"
    )


def _extract_assignments(simulated: DataFrame) -> DataFrame:
    """Return one row per recorded server assignment, with its ``pick`` and ``is_blocked`` flag."""
    return simulated.select(F.inline("end.picks"))


def _compute_start_balances(
    simulated: DataFrame, initial_bandwidth: Column
) -> DataFrame:
    """Compute each block's starting free bandwidth from the simulated usage of earlier blocks, clamped at 0."""
    usage = simulated.selectExpr(
        "block",
        "posexplode(zip_with(start, end.free, (a, b) -> a - b)) AS (site, used)",
    )
    prior_usage = with_running_aggregate(
        usage, ["site"], ["block"], F.col("block.part"), F.sum, before=F.col("used")
    )
    remaining = F.greatest(
        initial_bandwidth[F.col("site")] - F.zeroifnull("before"), F.lit(0)
    ).alias("left")
    return prior_usage.groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("site", remaining)))["left"].alias("start")
    )


def _find_conflicting_requests(requests: DataFrame) -> DataFrame:
    """Find the requests on connections that have multiple users or multiple requests for the same view."""
    has_conflict = F.expr(
        "min(user_id) <> max(user_id) OR count(DISTINCT view_ts) < count(*) AS clashes"
    )
    conflicting_keys = (
        requests.groupBy(CONNECTION_KEY).agg(has_conflict).filter("clashes")
    )
    return semi_join(requests.drop("options"), conflicting_keys, CONNECTION_KEY)


def _find_blocked_requests(conflicts: DataFrame, simulated: DataFrame) -> DataFrame:
    """Find each block's requests whose connection or view an earlier request claims under the current assignments."""
    assigned = conflicts.join(
        _extract_assignments(simulated), "request_id", "left_semi"
    )
    first_requests = assigned.groupBy(*VIEW_KEY, "user_id").agg(
        F.min("request_id").alias("first_id")
    )
    owners = first_requests.groupBy(CONNECTION_KEY).agg(
        F.min(F.struct("first_id", "user_id")).alias("owner")
    )
    return (
        join_skew_aware(
            join_skew_aware(conflicts, owners, CONNECTION_KEY),
            first_requests,
            [*VIEW_KEY, "user_id"],
        )
        .filter(
            "request_id > first_id OR (request_id > owner.first_id AND user_id <> owner.user_id)"
        )
        .groupBy("block")
        .agg(F.sort_array(F.collect_list("request_id")).alias("blocked"))
    )


def _resolve_statuses(requests: DataFrame, assignments: DataFrame) -> DataFrame:
    """Add each request's ``status`` and ``answer``, deriving rejection reasons from the final assignments."""
    joined = materialize(requests.join(assignments, "request_id", "left"))
    accepted = joined.filter("pick IS NOT NULL")
    claims = accepted.groupBy(CONNECTION_KEY).agg(
        F.min(F.struct("request_id", "user_id")).alias("claim")
    )
    # At most one request exhausts each server, so the map keys are unique.
    last_request_by_server = F.map_from_entries(
        F.collect_list(F.struct("pick.site", "request_id"))
    )
    exhausted_after = (
        accepted.filter("pick.free_before <= bitrate")
        .agg(last_request_by_server)
        .scalar()
    )
    status_sql = """CASE
        WHEN pick IS NOT NULL THEN 'ok'
        WHEN user_id <> owner_id OR (user_id <> claim.user_id AND request_id > claim.request_id)
            THEN 'connection_conflict'
        WHEN exists(options.site, site -> (request_id > dry_after[site]) IS NOT TRUE) THEN 'view_exists'
        ELSE 'unavailable' END"""
    result_sql = """if(pick IS NULL, NULL, struct(option.server_id, option.file_id, bitrate, pick.free_before,
        owner_id IS NULL AND request_id = claim.request_id AS new_connection))"""
    return (
        join_skew_aware(joined, claims, CONNECTION_KEY)
        .withColumns(
            {
                "dry_after": exhausted_after,
                "option": F.expr("get(filter(options, o -> o.site = pick.site), 0)"),
            }
        )
        .withColumns({"status": F.expr(status_sql), "answer": F.expr(result_sql)})
    )
