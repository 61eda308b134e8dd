"""Streaming jobs for play requests and playback events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks.operators import playback, routing
from reelworks.operators.changes import exclude_existing_keys
from reelworks.operators.relational import union_all
from reelworks.operators.subscriptions import current_plans
from reelworks.plans import inputs
from reelworks.plans.playback import prepare_routing_inputs
from reelworks.sources.schemas import VIEW_KEY
from reelworks.sources.scratch import materialize
from reelworks.sources.warehouse import Commit, Warehouse
from reelworks.streaming.runner import (
    TriggerConfig,
    run_update_stream,
    read_log_for_keys,
)


def stream_route_requests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Route each request once to a server and file, or reject it, and append the result to ``route_decisions``.

    Conflicts are checked only against stored connections, so the decision does not depend on arrival order.
    Subscription plans are snapshotted at the start of the run.
    """
    tables = Warehouse(spark, input_dir, output_dir)
    plans = materialize(current_plans(tables["payments"]))

    def process_batch(requests: DataFrame, commit: Commit) -> None:
        pending = inputs.read_unprocessed_rows(tables, requests, "route_decisions")
        routed = routing.route_requests(
            *prepare_routing_inputs(tables, pending, plans), among_requests=False
        )
        commit.append("route_decisions", routed.select(routing.DECISION_COLUMNS))

    requests = tables.export.read_stream("play_requests", pace.files_per_batch)
    run_update_stream(tables, "route_decisions", requests, process_batch, pace)
    return tables["route_decisions"]


def stream_bandwidth_ledger(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain each server's reserved, released and free bandwidth in ``bandwidth_ledger``.

    Start events reserve bandwidth and end events release it. Duplicate events count once. End events for views
    stored as ended are skipped because they are already accounted for.
    """
    tables = Warehouse(spark, input_dir, output_dir)

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        events_with_bitrate = playback.with_bitrate(batch, tables["film_files"])
        ended_views = tables.around("viewings", batch).filter("view_end IS NOT NULL")
        end_events = exclude_existing_keys(
            ended_views, events_with_bitrate.filter("kind = 'end'"), VIEW_KEY
        )
        entries = [
            events_with_bitrate.filter("kind = 'start'").selectExpr(
                "server_id", "bitrate AS reserved"
            ),
            end_events.selectExpr("server_id", "bitrate AS released"),
            *([tables["bandwidth_ledger"]] if "bandwidth_ledger" in tables else []),
        ]
        sum_exprs = [F.sum(column).alias(column) for column in ("reserved", "released")]
        totals = union_all(entries).groupBy("server_id").agg(*sum_exprs)
        ledger = tables["servers"].join(totals, "server_id", "left").fillna(0)
        balance_expr = "free_bandwidth - reserved + released AS free_bandwidth"
        commit.replace(
            "bandwidth_ledger",
            ledger.selectExpr("server_id", "reserved", "released", balance_expr),
        )

    events = tables.export.read_stream("playback_events", pace.files_per_batch)
    valid_events = events.filter(playback.is_start() | playback.is_valid_end()).select(
        *VIEW_KEY, "server_id", "file_id", "kind"
    )
    run_update_stream(
        tables,
        "bandwidth_ledger",
        valid_events,
        process_batch,
        pace,
        log="seen_by_ledger",
    )
    return tables["bandwidth_ledger"]


def stream_view_assembly(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert one row per view into ``assembled_views``. End events that precede their start go to ``early_ends``."""
    tables = Warehouse(spark, input_dir, output_dir)
    log = "seen_by_assembly"

    def process_batch(events: DataFrame, commit: Commit) -> None:
        views = materialize(
            playback.assemble_views(
                events.union(read_log_for_keys(tables, log, events))
            )
        )
        commit.upsert("assembled_views", views, VIEW_KEY)
        commit.append(
            "early_ends",
            inputs.read_unprocessed_rows(
                tables, events.filter(playback.is_end_before_start()), "early_ends"
            ),
        )

    events = tables.export.read_stream("playback_events", pace.files_per_batch)
    run_update_stream(tables, "assembled_views", events, process_batch, pace, log)
    return tables["assembled_views"]
