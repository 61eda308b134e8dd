"""Streaming jobs for weekly charts, trending films and viewing sessions."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks.functions.calendar import day_of
from reelworks.operators import charts, history, intervals, playback
from reelworks.operators.bloom import narrowed_to
from reelworks.operators.relational import top_per_group, union_all
from reelworks.plans import inputs
from reelworks.policy import CHART_LENGTH
from reelworks.sources.schemas import VIEW_KEY
from reelworks.sources.scratch import materialize
from reelworks.sources.warehouse import Commit, Warehouse
from reelworks.streaming.runner import (
    TriggerConfig,
    run_update_stream,
    read_affected_groups,
)

TRENDING_PERIOD = "60 minutes"
TRENDING_STEP = "15 minutes"


def stream_weekly_chart(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the top ten films per week and country in ``weekly_charts``. Late views update their original week."""
    tables = Warehouse(spark, input_dir, output_dir)
    chart_key = ["week_start", "country"]

    def process_batch(views: DataFrame, commit: Commit) -> None:
        facts = inputs.read_facts_for_views(
            tables, views, "conn_ts", "country", "film_id"
        )
        new_counts = materialize(
            history.filter_known_films(
                charts.count_weekly_views(facts), tables["films"]
            )
        )
        combined = union_all(
            [
                new_counts,
                *read_affected_groups(
                    tables, "weekly_view_counts", new_counts, chart_key
                ),
            ]
        )
        counts = combined.groupBy(*chart_key, "film_id").agg(
            F.sum("n_views").alias("n_views")
        )
        commit.replace_keys("weekly_view_counts", counts, new_counts.select(chart_key))
        commit.replace_keys(
            "weekly_charts",
            charts.build_weekly_charts(counts),
            new_counts.select(chart_key),
        )

    viewings = tables.export.read_stream("viewings", pace.files_per_batch)
    run_update_stream(
        tables,
        "weekly_charts",
        viewings.select(*VIEW_KEY, "file_id"),
        process_batch,
        pace,
        log="seen_by_charts",
    )
    return tables["weekly_charts"]


def stream_trending_films(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the top ten films by starts in ``trending_films``, per one-hour window sliding every 15 minutes."""
    tables = Warehouse(spark, input_dir, output_dir)

    def process_batch(starts: DataFrame, commit: Commit) -> None:
        new_counts = materialize(
            starts.groupBy(
                F.window("view_ts", TRENDING_PERIOD, TRENDING_STEP), "file_id"
            )
            .count()
            .selectExpr("window.start AS period_start", "file_id", "count AS n_starts")
        )
        combined = union_all(
            [
                new_counts,
                *read_affected_groups(
                    tables, "start_counts", new_counts, ["period_start"]
                ),
            ]
        )
        counts = combined.groupBy("period_start", "file_id").agg(
            F.sum("n_starts").alias("n_starts")
        )
        film_counts = (
            counts.join(
                history.filter_known_films(tables["film_files"], tables["films"]),
                "file_id",
            )
            .groupBy("period_start", "film_id")
            .agg(F.sum("n_starts").alias("n_starts"))
        )
        top_films = top_per_group(
            film_counts, ["period_start"], [F.desc("n_starts"), "film_id"], CHART_LENGTH
        )
        windows = new_counts.select("period_start")
        commit.replace_keys("start_counts", counts, windows)
        commit.replace_keys(
            "trending_films",
            top_films.select("period_start", "film_id", "pos", "n_starts"),
            windows,
        )

    starts = tables.export.read_stream("playback_events", pace.files_per_batch).filter(
        playback.is_start()
    )
    run_update_stream(
        tables,
        "trending_films",
        starts.select(*VIEW_KEY, "file_id"),
        process_batch,
        pace,
        log="seen_by_trends",
    )
    return tables["trending_films"]


def stream_viewing_sessions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Sessionize each device's views into ``sittings``. A late view may extend an existing session or merge two."""
    tables = Warehouse(spark, input_dir, output_dir)

    def process_batch(views: DataFrame, commit: Commit) -> None:
        new_sessions = intervals.to_sessions(views)
        if "sittings" not in tables:
            commit.replace("sittings", intervals.merge_sessions(new_sessions))
        elif first_day := views.agg(F.min(day_of("view_ts"))).first()[0]:
            candidates = tables.between(
                "sittings", "ended_at", first_day - timedelta(days=1), date.max
            )
            existing = materialize(narrowed_to(candidates, new_sessions, ["device_id"]))
            commit.replace_keys(
                "sittings",
                intervals.merge_sessions(existing.unionByName(new_sessions)),
                keys=existing,
            )

    viewings = tables.export.read_stream("viewings", pace.files_per_batch)
    run_update_stream(
        tables,
        "sittings",
        viewings.select(*VIEW_KEY, "view_end"),
        process_batch,
        pace,
        log="seen_by_sittings",
    )
    return tables["sittings"]
