"""Jobs that route playback requests and track the resulting views until they end."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks.functions.values import bitrate
from reelworks.operators import playback, routing
from reelworks.operators.changes import update_by_key
from reelworks.operators.ordered_routing import route_in_order
from reelworks.operators.relational import semi_join
from reelworks.operators.subscriptions import current_plans
from reelworks.plans import inputs
from reelworks.policy import RUN_DATE
from reelworks.sources.schemas import COLUMNS, VIEW_KEY
from reelworks.sources.scratch import materialize, scratch_scope
from reelworks.sources.warehouse import Commit, Warehouse

OPENED_VIEW_COLUMNS = [
    *VIEW_KEY,
    "request_id",
    "user_id",
    "file_id",
    "server_id",
    "new_connection",
]

# The decision log for ordered routing, and the metadata key for the number of passes in its last run.
ORDERED_LOG = "ordered_request_log"
PASSES_NOTE = "ordered_routing/passes"


def serve_play_requests(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route unprocessed requests, store their sessions and reserve their bandwidth.

    Return the routing decision for every request in the feed.
    """
    tables = Warehouse(spark, input_dir, output_dir)
    _serve_pending_requests(tables)
    return inputs.read_logged_decisions(tables, tables["play_requests"], "request_log")


def open_sessions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serve unprocessed requests as ``serve_play_requests`` does, and return the views opened by the feed.

    Whichever of the two jobs processes a request first stores its view and reserves bandwidth on its server.
    """
    tables = Warehouse(spark, input_dir, output_dir)
    _serve_pending_requests(tables)
    return inputs.read_logged_decisions(
        tables, tables["play_requests"], "opened_views"
    ).select(OPENED_VIEW_COLUMNS)


def route_in_request_order(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serve requests in id order, each against the bandwidth, connections and views as updated by earlier requests.

    Sessions, bandwidth and decisions are committed together, and requests already processed by this job are skipped.
    Return the decision for every request in the feed, with its server's free bandwidth before the request.
    """
    tables = Warehouse(spark, input_dir, output_dir)
    pending = inputs.read_unprocessed_rows(tables, tables["play_requests"], ORDERED_LOG)
    with scratch_scope():
        requests, connections, network = prepare_routing_inputs(tables, pending)
        routed, n_passes = route_in_order(
            requests, connections, _read_views_near_requests(tables, requests), network
        )
        routed = materialize(routed)
        with tables.commit({PASSES_NOTE: n_passes}) as commit:
            _store_sessions(tables, commit, routed.filter("status = 'ok'"))
            commit.append(
                ORDERED_LOG, routed.select(*routing.DECISION_COLUMNS, "free_before")
            )
    return inputs.read_logged_decisions(tables, tables["play_requests"], ORDERED_LOG)


def reserve_bandwidth(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the bandwidth that the requests would reserve on each server, without committing it."""
    tables = Warehouse(spark, input_dir, output_dir)
    _, opened = _route_and_open_sessions(tables, tables["play_requests"])
    return playback.reserve_bandwidth(tables["servers"], opened)


def close_views(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    on_correction: bool = False,
) -> DataFrame:
    """Apply reported end times to existing views and release their bandwidth. Return the amount released per server."""
    tables = Warehouse(spark, input_dir, output_dir)
    events = tables["playback_events"]
    changes = materialize(
        playback.compute_view_changes(
            tables.around("viewings", events), events.filter(playback.is_valid_end())
        )
    )
    ended_views = playback.with_bitrate(
        playback.filter_ended_views(changes, on_correction), tables["film_files"]
    )
    released_bandwidth = materialize(
        playback.release_bandwidth(tables["servers"], ended_views)
    )
    early_ends = inputs.read_unprocessed_rows(
        tables, events.filter(playback.is_end_before_start()), "early_ends"
    )
    with tables.commit() as commit:
        commit.amend("viewings", changes.select(*VIEW_KEY, "view_end"))
        commit.append("early_ends", early_ends.distinct())
        _store_bandwidth(tables, commit, released_bandwidth)
    return released_bandwidth


def merge_playback_events(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert playback events, inserting new views and updating end times. Return every view with its ``change``.

    In the same commit, reserve bandwidth for new views and release it for views that receive their first end time.
    """
    tables = Warehouse(spark, input_dir, output_dir)
    with tables.commit() as commit:
        changes = store_reported_views(tables, commit, tables["film_files"])
    merged = tables.unique("viewings").join(
        changes.select(*VIEW_KEY, "change"), VIEW_KEY, "left"
    )
    return merged.fillna("unchanged", "change").select(
        *VIEW_KEY, "file_id", "server_id", "view_end", "change"
    )


def store_reported_views(
    tables: Warehouse, commit: Commit, files: DataFrame
) -> DataFrame:
    """Upsert views from playback events and adjust free bandwidth using the bitrates of ``files``."""
    events = tables["playback_events"]
    changes = materialize(
        playback.compute_view_changes(tables.around("viewings", events), events)
    )
    commit.append("viewings", changes.filter("change = 'inserted'"))
    commit.amend(
        "viewings", changes.filter("change = 'updated'").select(*VIEW_KEY, "view_end")
    )
    updated_bandwidth = playback.apply_bandwidth_changes(
        tables["servers"], playback.with_bitrate(changes, files)
    )
    _store_bandwidth(tables, commit, updated_bandwidth)
    return changes


def reconcile_bandwidth(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Recompute each server's free bandwidth from its open views, then correct and log any counter drift."""
    tables = Warehouse(spark, input_dir, output_dir)
    open_views = inputs.once(
        tables,
        "viewings",
        tables.lacking("viewings", "view_end"),
        "server_id",
        "file_id",
    )
    open_view_bitrates = playback.with_bitrate(open_views, tables["film_files"])
    report = materialize(
        playback.reconcile_bandwidth(tables["servers"], open_view_bitrates)
    )
    corrections = report.filter("drift <> 0").selectExpr(
        "server_id",
        "free_bandwidth + drift AS old_value",
        "free_bandwidth AS new_value",
    )
    with tables.commit() as commit:
        _store_bandwidth(tables, commit, report)
        commit.append(
            "bandwidth_corrections", corrections.withColumn("run_date", F.lit(run_date))
        )
    return report


def file_bitrates(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each file's bitrate, the bandwidth used by a single view."""
    files = Warehouse(spark, input_dir, output_dir)["film_files"]
    return files.select(
        "file_id", "film_id", "container_id", "resolution", bitrate().alias("bitrate")
    )


def eligible_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the eligible files for each request, based on language, plan resolution and blocked containers."""
    tables = Warehouse(spark, input_dir, output_dir)
    return routing.get_eligible_files(
        _with_demand(tables, tables["play_requests"]), inputs.network(tables)
    )


def score_servers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each request's candidate servers by load and distance."""
    tables = Warehouse(spark, input_dir, output_dir)
    return routing.score_servers(
        _with_demand(tables, tables["play_requests"]), inputs.network(tables)
    )


def connection_conflicts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find requests made over a connection that belongs to another user."""
    tables = Warehouse(spark, input_dir, output_dir)
    requests = tables["play_requests"]
    return routing.find_connection_conflicts(
        requests, tables.around("connections", requests)
    )


def route_to_idle_servers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route requests, preferring idle servers and allowing resolutions below the plan's."""
    tables = Warehouse(spark, input_dir, output_dir)
    requests, connections, network = prepare_routing_inputs(
        tables, tables["play_requests"]
    )
    routed = routing.route_requests(
        requests, connections, network, prefer_idle=True, allow_lower=True
    )
    return routed.select(
        *routing.DECISION_COLUMNS, F.col("file_resolution").alias("resolution")
    )


def route_in_rounds(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route requests in hourly batches, so that bandwidth reserved in one hour affects routing in the next."""
    tables = Warehouse(spark, input_dir, output_dir)
    routed = routing.route_hourly(
        *prepare_routing_inputs(tables, tables["play_requests"])
    )
    free_before = F.col("free_bandwidth").alias("free_before")
    return routed.select(
        "request_id", "round_no", "status", "server_id", "file_id", free_before
    )


def unserved_demand(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count unserved requests by country and reason, to show what to encode, dub or cache."""
    tables = Warehouse(spark, input_dir, output_dir)
    return routing.count_unserved_demand(
        *prepare_routing_inputs(tables, tables["play_requests"])
    )


def prepare_routing_inputs(
    tables: Warehouse, requests: DataFrame, plans: DataFrame | None = None
) -> tuple[DataFrame, DataFrame, routing.Network]:
    """Return the requests with their demand columns, the stored connections that may match them, and the network.

    When routing many batches, pass the users' current ``plans`` to avoid looking them up for each batch.
    """
    return (
        _with_demand(tables, requests, plans),
        tables.around("connections", requests),
        inputs.network(tables),
    )


def _with_demand(
    tables: Warehouse, requests: DataFrame, plans: DataFrame | None = None
) -> DataFrame:
    if plans is None:
        plans = current_plans(semi_join(tables["payments"], requests, ["user_id"]))
    return materialize(routing.with_demand(requests, tables["countries"], plans))


def _route_and_open_sessions(
    tables: Warehouse, pending: DataFrame
) -> tuple[DataFrame, DataFrame]:
    requests, connections, network = prepare_routing_inputs(tables, pending)
    routed = materialize(routing.route_requests(requests, connections, network))
    return routed, routing.open_sessions(
        routed, _read_views_near_requests(tables, requests)
    )


def _read_views_near_requests(tables: Warehouse, requests: DataFrame) -> DataFrame:
    return tables.unamended().around("viewings", requests)


def _serve_pending_requests(tables: Warehouse) -> None:
    routed, opened = _route_and_open_sessions(
        tables,
        inputs.read_unprocessed_rows(tables, tables["play_requests"], "request_log"),
    )
    key_conflicts = routed.filter("status = 'ok'").join(
        opened, "request_id", "left_anti"
    )
    with tables.commit() as commit:
        _store_sessions(tables, commit, opened)
        commit.append("opened_views", opened.select(OPENED_VIEW_COLUMNS))
        commit.append(
            "taken_view_keys", key_conflicts.select(*COLUMNS["play_requests"])
        )
        commit.append("request_log", routed.select(routing.DECISION_COLUMNS))


def _store_sessions(tables: Warehouse, commit: Commit, opened: DataFrame) -> None:
    """Store views, new connections and bandwidth in one commit, so no view is stored without its reservation."""
    views = opened.withColumns(
        {"view_end": F.lit(None).cast("timestamp_ntz"), "logged_at": F.col("view_ts")}
    )
    commit.append("viewings", views.select(*COLUMNS["viewings"]))
    commit.append(
        "connections", opened.filter("new_connection").select(*COLUMNS["connections"])
    )
    _store_bandwidth(
        tables, commit, playback.reserve_bandwidth(tables["servers"], opened)
    )


def _store_bandwidth(
    tables: Warehouse, commit: Commit, server_bandwidth: DataFrame
) -> None:
    changes = server_bandwidth.select("server_id", "free_bandwidth")
    commit.replace("servers", update_by_key(tables["servers"], changes, ["server_id"]))
