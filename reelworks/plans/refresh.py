"""Daily and weekly pipeline entry points for an external scheduler.

Each stage reads the output of earlier stages and commits its tables together with a completion marker for the run
date. A rerun skips stages that have already completed.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelworks.plans.charts import store_charts
from reelworks.plans.delivery import (
    store_prefetches,
    store_rebalance_plan,
    read_rebalance_plan,
)
from reelworks.plans.ratings import store_ratings
from reelworks.plans.recommendations import store_recommendations
from reelworks.policy import RUN_DATE
from reelworks.session import join_heavy_settings
from reelworks.sources.warehouse import Warehouse


def daily_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Refresh ratings, then recommendations. Returns the recommendations with each film's updated rating."""
    tables = Warehouse(spark, input_dir, output_dir)
    _run_daily_stages(tables, run_date)
    recs_with_ratings = tables["recommendations"].join(tables["films"], "film_id")
    return recs_with_ratings.select("user_id", "film_id", "pos", "score", "rating")


def weekly_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Run the daily stages, then rebuild the charts and plan server rebalancing and cache prefetches.

    Returns the actions for the delivery network: each ``move`` between servers and each ``prefetch`` from the origin.
    """
    tables = Warehouse(spark, input_dir, output_dir)
    _run_daily_stages(tables, run_date)
    _run_once(tables, run_date, "charts", store_charts, run_date)
    _run_once(
        tables,
        run_date,
        "rebalancing",
        store_rebalance_plan,
        run_date,
        tables["chart_country"],
    )
    _run_once(tables, run_date, "cache", store_prefetches, run_date)

    plan = read_rebalance_plan(tables, run_date)
    moves = plan.selectExpr(
        "'move' AS action", "source_id", "file_id", "destination_id"
    )
    prefetches = tables.on_day("prefetch_orders", run_date).selectExpr(
        "'prefetch' AS action",
        "'origin' AS source_id",
        "file_id",
        "server_id AS destination_id",
    )
    return moves.unionByName(prefetches)


def _run_daily_stages(tables: Warehouse, run_date: date) -> None:
    with join_heavy_settings(tables.spark):
        _run_once(tables, run_date, "ratings", store_ratings)
        _run_once(tables, run_date, "recommendations", store_recommendations)


def _run_once(
    tables: Warehouse, run_date: date, stage: str, stage_fn: Callable, *args
) -> None:
    progress_key = f"{run_date}/{stage}"
    if tables.progress(progress_key) is None:
        with tables.commit({progress_key: "finished"}) as commit:
            stage_fn(tables, commit, *args)
