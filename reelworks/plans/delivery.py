"""Delivery network planning jobs: server load, file rebalancing, caching and new server sites.

``week`` is either a date within the week or a week number matched across all years.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks.functions.calendar import in_week, week_bounds
from reelworks.operators import (
    balancing,
    caching,
    charts,
    geography,
    placement,
    routing,
)
from reelworks.operators.subscriptions import current_plans
from reelworks.plans import inputs
from reelworks.plans.delivery_counts import update_counts
from reelworks.plans.playback import prepare_routing_inputs
from reelworks.plans.recommendations import stored_recommendations
from reelworks.policy import RUN_DATE
from reelworks.session import join_heavy_settings
from reelworks.sources.scratch import materialize, materialize_all, run_concurrently
from reelworks.sources.warehouse import Commit, Warehouse


def rebalance_plan(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Write the plan for moving files off the most loaded servers in the run date's week. No files are moved.

    The underlying all-time view counts are also persisted, so the next run only reads new views.
    """
    tables = Warehouse(spark, input_dir, output_dir)

    def build_roles_and_chart() -> tuple[DataFrame, DataFrame]:
        views = materialize(
            inputs.read_week_views(tables, run_date, *balancing.CACHE_ENTRY_KEY)
        )
        load = balancing.compute_hourly_load(
            views.filter(in_week("view_ts", run_date)),
            tables["film_files"],
            tables["servers"],
        )
        country_chart = charts.rank_by_country(
            inputs.week_facts(tables, run_date, "country", views=views)
        )
        return balancing.assign_server_roles(load, tables["servers"]), country_chart

    with tables.commit() as commit:
        _store_rebalance_moves(tables, commit, run_date, build_roles_and_chart)
    return read_rebalance_plan(tables, run_date)


def store_rebalance_plan(
    tables: Warehouse, commit: Commit, run_date: date, country_chart: DataFrame
) -> None:
    """Overwrite the rebalance plan for the run date's week, using a precomputed country chart."""
    _store_rebalance_moves(
        tables,
        commit,
        run_date,
        lambda: (_assign_server_roles(tables, run_date), country_chart),
    )


def read_rebalance_plan(tables: Warehouse, run_date: date) -> DataFrame:
    """Read the stored rebalance plan for the run date's week."""
    return tables.on_day("rebalance_plans", week_bounds(run_date)[0])


def refresh_cache(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    hosts_only: bool = False,
) -> DataFrame:
    """Cache playable files of each subscriber's recommended films on their nearest server. Return the new entries."""
    tables = Warehouse(spark, input_dir, output_dir)
    with join_heavy_settings(spark), tables.commit() as commit:
        return store_prefetches(tables, commit, run_date, hosts_only)


def store_prefetches(
    tables: Warehouse, commit: Commit, run_date: date, hosts_only: bool = False
) -> DataFrame:
    """Append the planned prefetches to the server cache, log them as orders for the run date, and return them."""
    prefetches = materialize(_plan_prefetches(tables, run_date, hosts_only))
    commit.append("server_cache", prefetches.select(balancing.CACHE_ENTRY_KEY))
    commit.append(
        "prefetch_orders", prefetches.select(F.lit(run_date).alias("run_date"), "*")
    )
    return prefetches


def prefetch_gain(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Compare served request counts and total delivery distance per country before and after a cache refresh."""
    tables = Warehouse(spark, input_dir, output_dir)
    network = inputs.network(tables)

    def compute_service_metrics(
        requests: DataFrame, cache: DataFrame, suffix: str
    ) -> DataFrame:
        metrics = routing.summarize_service_by_country(
            routing.route_requests(requests, None, replace(network, cache=cache))
        )
        return materialize(
            metrics.withColumnsRenamed({"ok": f"ok_{suffix}", "km": f"km_{suffix}"})
        )

    def compute_baseline() -> tuple[DataFrame, DataFrame]:
        requests, connections, _ = prepare_routing_inputs(
            tables, tables["play_requests"]
        )
        requests_with_owners = materialize(
            routing.with_owners(requests, connections).select(
                "user_id", "owner_id", *routing.DEMAND_KEY
            )
        )
        return requests_with_owners, compute_service_metrics(
            requests_with_owners, network.cache, "before"
        )

    with join_heavy_settings(spark):
        (requests_with_owners, baseline), prefetches = run_concurrently(
            spark,
            compute_baseline,
            lambda: materialize(
                _plan_prefetches(tables, run_date).select(balancing.CACHE_ENTRY_KEY)
            ),
        )
        comparison = baseline.join(
            compute_service_metrics(
                requests_with_owners, network.cache.unionByName(prefetches), "after"
            ).drop("n_requests"),
            "country",
        )
    return comparison.select(
        "country", "n_requests", "ok_before", "ok_after", "km_before", "km_after"
    )


def capacity_aware_placement(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Write next week's server assignments by file and country, keeping each server within its bandwidth limit."""
    tables = Warehouse(spark, input_dir, output_dir)
    with join_heavy_settings(spark):
        facts, prefetch_candidates = run_concurrently(
            spark,
            lambda: materialize(
                inputs.week_facts(
                    tables, run_date, "view_ts", "country", "file_id", "bitrate"
                )
            ),
            lambda: _get_prefetch_candidates(tables, run_date),
        )
        loads = placement.forecast_loads(facts, prefetch_candidates)
        with tables.commit() as commit:
            commit.replace(
                "placement", placement.place_loads(loads, inputs.network(tables))
            )
    return tables["placement"]


def nearest_servers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the servers nearest to each country."""
    return _get_nearest_servers(Warehouse(spark, input_dir, output_dir))


def new_server_sites(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, n_sites: int = 5
) -> DataFrame:
    """Greedily select the countries where a new server would reduce delivery distance the most."""
    tables = Warehouse(spark, input_dir, output_dir)
    facts = inputs.read_view_facts(tables, "country", "bitrate")
    return geography.select_new_server_sites(
        tables["countries"], tables["servers"], facts, n_sites
    )


def server_hourly_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    week: date | int = RUN_DATE,
) -> DataFrame:
    """Return each server's load by weekday and hour for the given week."""
    return _compute_hourly_load(Warehouse(spark, input_dir, output_dir), week)


def server_roles(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    week: date | int = RUN_DATE,
) -> DataFrame:
    """Rank servers by the week's mean hourly load and label each as a rebalancing source or destination."""
    return _assign_server_roles(Warehouse(spark, input_dir, output_dir), week)


def server_peak_bandwidth(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each server's daily peak concurrent bandwidth and whether it exceeded the server's capacity."""
    tables = Warehouse(spark, input_dir, output_dir)
    views = inputs.views(tables, *balancing.CACHE_ENTRY_KEY, "view_end")
    return balancing.compute_peak_bandwidth(
        views, tables["film_files"], tables["servers"]
    )


def hot_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    week: date | int = RUN_DATE,
) -> DataFrame:
    """Return the top three files by all-time view count for each of the week's most loaded servers."""
    tables = Warehouse(spark, input_dir, output_dir)
    return balancing.get_hot_files(
        _read_deliveries(tables), materialize(_assign_server_roles(tables, week))
    )


def approx_heavy_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the heavy hitters: files that account for at least 1% of a server's views and should stay cached there."""
    tables = Warehouse(spark, input_dir, output_dir)
    return balancing.find_heavy_hitter_files(
        _read_deliveries(tables), tables["servers"]
    ).withColumnRenamed("n_views", "est_views")


def demand_moves(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    week: date | int = RUN_DATE,
) -> DataFrame:
    """Propose moving hot files from the most loaded servers to the server nearest to most of their viewers."""
    tables = Warehouse(spark, input_dir, output_dir)
    return _plan_demand_moves(
        tables,
        materialize(_assign_server_roles(tables, week)),
        _get_nearest_servers(tables),
    )


def chart_moves(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    week: date | int = RUN_DATE,
) -> DataFrame:
    """Propose moving the files of each country's top films from the most loaded servers to its nearest server."""
    tables = Warehouse(spark, input_dir, output_dir)
    return balancing.plan_chart_moves(
        tables["server_cache"],
        tables["film_files"],
        _build_country_chart(tables, week),
        _get_nearest_servers(tables),
        _assign_server_roles(tables, week),
    )


def home_country(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    least_used: bool = False,
) -> DataFrame:
    """Return each subscriber's most (or least) frequent connection country in the run date's calendar month."""
    return _get_home_countries(
        Warehouse(spark, input_dir, output_dir), run_date, least_used
    )


def cold_cache_entries(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Return cache entries that have not been served for 90 days. A cache refresh never evicts them."""
    tables = Warehouse(spark, input_dir, output_dir)
    return caching.find_cold_cache_entries(
        tables.unamended()["viewings"], inputs.network(tables), run_date
    )


def _store_rebalance_moves(
    tables: Warehouse,
    commit: Commit,
    run_date: date,
    build_roles_and_chart: Callable[[], tuple],
) -> None:
    """Write the week's moves, building the server roles and country chart concurrently with the view count update."""
    (roles, country_chart, nearest), delivery_counts = run_concurrently(
        tables.spark,
        lambda: materialize_all(*build_roles_and_chart(), _get_nearest_servers(tables)),
        lambda: update_counts(tables),
    )
    chart_based_moves = balancing.plan_chart_moves(
        tables["server_cache"], tables["film_files"], country_chart, nearest, roles
    )
    hot_file_counts = delivery_counts.join(
        balancing.get_hot_files_from_counts(delivery_counts, roles),
        balancing.CACHE_ENTRY_KEY,
        "left_semi",
    )
    plan = balancing.combine_moves(
        balancing.plan_demand_moves_from_counts(hot_file_counts, nearest, roles),
        chart_based_moves,
    )
    commit.replace_day("rebalance_plans", plan, week_bounds(run_date)[0])


def _read_deliveries(tables: Warehouse) -> DataFrame:
    return inputs.views(tables, *balancing.CACHE_ENTRY_KEY)


def _get_nearest_servers(tables: Warehouse) -> DataFrame:
    return geography.find_nearest_servers(tables["countries"], tables["servers"])


def _compute_hourly_load(tables: Warehouse, week: date | int) -> DataFrame:
    raw_viewings = inputs.read_week_rows(
        tables.unamended(), "viewings", "view_ts", week
    )
    viewings = inputs.once(tables, "viewings", raw_viewings, *balancing.CACHE_ENTRY_KEY)
    return balancing.compute_hourly_load(
        viewings, tables["film_files"], tables["servers"]
    )


def _assign_server_roles(tables: Warehouse, week: date | int) -> DataFrame:
    return balancing.assign_server_roles(
        _compute_hourly_load(tables, week), tables["servers"]
    )


def _build_country_chart(tables: Warehouse, week: date | int) -> DataFrame:
    return charts.rank_by_country(inputs.week_facts(tables, week, "country"))


def _plan_demand_moves(
    tables: Warehouse, roles: DataFrame, nearest: DataFrame
) -> DataFrame:
    # Materialize the hot files so Spark knows the table is small and filters the views before any shuffle. This costs
    # a second scan but avoids materializing the source servers' full view history.
    hot_files_df = materialize(balancing.get_hot_files(_read_deliveries(tables), roles))
    return balancing.plan_demand_moves(
        hot_files_df,
        _read_deliveries(tables),
        tables["connections"],
        tables["countries"],
        nearest,
        roles,
    )


def _get_home_countries(
    tables: Warehouse, run_date: date, least_used: bool = False
) -> DataFrame:
    month = run_date.month
    may_have_duplicates = tables.rests_on_export("connections")
    connections = tables.in_months("connections", "conn_ts", [month])
    return caching.infer_home_countries(
        connections,
        tables["countries"],
        tables["subscribers"],
        month,
        least_used,
        may_have_duplicates,
    )


def _get_prefetch_candidates(tables: Warehouse, run_date: date) -> DataFrame:
    # Home countries and plans do not depend on the recommendations, so compute them concurrently.
    recommendations, (home_countries, plans) = run_concurrently(
        tables.spark,
        lambda: stored_recommendations(tables),
        lambda: materialize_all(
            _get_home_countries(tables, run_date).select("user_id", "country"),
            current_plans(tables["payments"]).select("user_id", "resolution"),
        ),
    )
    return caching.compute_file_demand(
        recommendations, home_countries, plans, inputs.network(tables)
    )


def _plan_prefetches(
    tables: Warehouse, run_date: date, hosts_only: bool = False
) -> DataFrame:
    return caching.build_prefetch_plan(
        _get_prefetch_candidates(tables, run_date),
        _get_nearest_servers(tables),
        inputs.network(tables),
        hosts_only,
    )
