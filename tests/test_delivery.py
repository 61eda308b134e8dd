from collections import Counter
from datetime import date, datetime
from threading import Barrier

import pytest
from py4j.protocol import Py4JJavaError

from reelworks.operators import caching, geography, routing
from reelworks.operators.placement import place_loads
from reelworks.operators.routing import Network
from reelworks.plans import audience_sql, delivery, delivery_sql, inputs, playback_sql
from reelworks.sources.export import explode_nested_table
from reelworks.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql, query, rows
from tests.samples import create_df, server, table


@pytest.fixture
def network(spark) -> Network:
    """Build a network of three countries along the equator, with servers only in West and East."""
    countries_df = table(
        "countries",
        {
            "country": "West",
            "lon": 0.0,
            "lat": 0.0,
            "servers": [server("w1", total=2), server("w2", total=3)],
        },
        {"country": "Middle", "lon": 10.0, "lat": 0.0},
        {
            "country": "East",
            "lon": 50.0,
            "lat": 0.0,
            "servers": [server("e1", total=10), server("e0", total=0)],
        },
    )
    files_df = table(
        "film_files",
        {"file_id": "held", "cached_on": ["w1", "gone"]},
        {"file_id": "new"},
    )
    return Network(
        countries_df,
        explode_nested_table("servers", countries_df),
        files_df,
        explode_nested_table("server_cache", files_df),
    )


def test_rebalance_plan_overwrites_existing_plan_for_same_week(spark, data, output):
    delivery.rebalance_plan(spark, data, output, date(2024, 3, 25))
    plan_df = delivery.rebalance_plan(spark, data, output)
    assert_matches_sql(plan_df, data, delivery_sql.REBALANCE_PLAN)
    tables = Warehouse(spark, data, output)
    assert tables["rebalance_plans"].count() == plan_df.count()
    assert "server_cache" not in tables and "servers" not in tables


def test_find_nearest_servers_returns_no_rows_without_servers(network):
    assert (
        geography.find_nearest_servers(
            network.countries, network.servers.limit(0)
        ).count()
        == 0
    )


def test_collect_countries_raises_when_limit_is_exceeded(spark):
    with pytest.raises(Py4JJavaError, match="over 10000 countries"):
        spark.range(1).select(
            geography.collect_countries(spark.range(geography.MAX_COUNTRIES + 1))
        ).collect()


@pytest.mark.parametrize(
    ("least_used", "home"), [(False, ("user", "West", 2)), (True, ("user", "East", 1))]
)
def test_home_country_uses_same_calendar_month_across_years(network, least_used, home):
    visits = [
        (2023, 3, 0.0),
        (2024, 3, 0.0),
        (2022, 3, 50.0),
        (2022, 3, 50.0),
        (2024, 2, 50.0),
        (2024, 4, 50.0),
    ]
    connection_rows = [
        {"conn_ts": datetime(year, month, 1), "lon": lon, "lat": 0.0}
        for year, month, lon in visits
    ]
    connections_df = table("connections", *connection_rows)
    subscribers_df = table("subscribers", {})
    assert rows(
        caching.infer_home_countries(
            connections_df, network.countries, subscribers_df, 3, least_used
        )
    ) == [home]


@pytest.mark.parametrize(
    ("hosts_only", "added"), [(False, [("w1", "new", 4)]), (True, [])]
)
def test_prefetch_falls_back_to_nearest_server_unless_hosts_only(
    network, hosts_only, added
):
    demand_df = create_df(
        "country string, file_id string, n_users bigint",
        ("Middle", "new", 4),
        ("Middle", "held", 4),
    )
    nearest_servers_df = geography.find_nearest_servers(
        network.countries, network.servers
    )
    assert (
        rows(
            caching.build_prefetch_plan(
                demand_df, nearest_servers_df, network, hosts_only
            )
        )
        == added
    )


def test_load_overflows_to_next_server_until_capacity_is_exhausted(network):
    load_rows = [("West", "held", 12_000), ("East", "new", 4_000), ("Middle", "new", 0)]
    loads_df = create_df("country string, file_id string, load bigint", *load_rows)
    assert rows(
        place_loads(loads_df, network),
        "country",
        "pass_no",
        "server_id",
        "action",
        "expected_load",
    ) == [
        ("East", 1, "e1", "copy", 4.0),
        ("Middle", 1, "w2", "copy", 0.0),
        ("West", None, None, "unplaced", 1.0),
        ("West", 1, "w1", "keep", 2.0),
        ("West", 2, "w2", "copy", 3.0),
        ("West", 3, "e1", "copy", 6.0),
    ]


def test_expected_load_does_not_exceed_server_bandwidth(spark, data, output):
    placements = delivery.capacity_aware_placement(spark, data, output).collect()
    bandwidth_by_server = {
        row["server_id"]: row["total_bandwidth"]
        for row in query(data, playback_sql.SERVERS)
    }
    nearest_server_km = {
        row["country"]: row["km"] for row in query(data, delivery_sql.NEAREST_SERVERS)
    }
    load_by_server = Counter()
    for row in placements:
        load_by_server[row.server_id] += row.expected_load
    assert placements and all(
        load <= bandwidth_by_server[server_id] + 1e-6
        for server_id, load in load_by_server.items()
    )
    assert sum(
        row.km == nearest_server_km[row.country] for row in placements
    ) > 0.9 * len(placements)


def test_site_selection_stops_when_every_country_has_a_server(network):
    facts_df = create_df(
        "country string, bitrate int", ("Middle", 5), ("Middle", 3), (None, 15)
    )
    assert rows(
        geography.select_new_server_sites(
            network.countries, network.servers, facts_df, 2
        )
    ) == [(1, "Middle", 8, 0)]


def test_new_server_sites_match_brute_force(spark, data):
    distances_sql = f"""SELECT country, site, floor({playback_sql.KM_TO_SITE} + 0.5)::INT AS km
        FROM countries, (SELECT country AS site, lon AS site_lon, lat AS site_lat FROM countries)"""
    distance_km = {
        (row["country"], row["site"]): row["km"] for row in query(data, distances_sql)
    }
    countries = {country for country, _ in distance_km}
    demand = Counter()
    for row in query(data, audience_sql.VIEW_FACTS):
        demand[row["country"]] += row["bitrate"]
    sites = {row["site"] for row in query(data, playback_sql.SERVERS)}

    def compute_cost(candidate: str) -> int:
        return sum(
            demand[country]
            * min(distance_km[country, site] for site in sites | {candidate})
            for country in countries
        )

    expected = []
    for iteration in range(1, 6):
        cost, best_site = min(
            (compute_cost(candidate), candidate) for candidate in countries - sites
        )
        sites.add(best_site)
        expected.append((iteration, best_site, demand[best_site], cost))
    assert rows(delivery.new_server_sites(spark, data)) == expected


@pytest.fixture
def one_request(export):
    """Build an export where one subscriber requests their only recommended film, which no server has cached."""
    export.add("countries", {"servers": [server()]})
    export.add("film_files", {"cached_on": []})
    export.add("play_requests", {"request_id": 1})
    for name in ("films", "subscribers", "payments", "connections"):
        export.add(name, {})
    export.complete()
    return export


def test_prefetch_gain_looks_up_connections_once(spark, one_request, monkeypatch):
    calls = []
    original_matching_rows = routing.matching_rows
    monkeypatch.setattr(
        routing,
        "matching_rows",
        lambda *args: calls.append(args) or original_matching_rows(*args),
    )
    gain_df = delivery.prefetch_gain(spark, one_request.path)
    assert rows(gain_df.drop("country")) == [(1, 0, 1, 0, 1)]
    assert len(calls) == 1


def require_concurrent_calls(monkeypatch, *targets: tuple) -> None:
    """Patch each (module, function name) target to wait on a barrier, so they fail unless all run concurrently."""
    barrier = Barrier(len(targets), timeout=60)

    def wrap_with_barrier(func):
        def wrapper(*args):
            barrier.wait()
            return func(*args)

        return wrapper

    for module, name in targets:
        monkeypatch.setattr(module, name, wrap_with_barrier(getattr(module, name)))


def test_current_plans_and_recommendations_are_computed_concurrently(
    spark, one_request, output, monkeypatch
):
    require_concurrent_calls(
        monkeypatch, (delivery, "stored_recommendations"), (delivery, "current_plans")
    )
    assert rows(
        delivery.refresh_cache(spark, one_request.path, output), "server_id", "n_users"
    ) == [("edge", 1)]
    tables = Warehouse(spark, one_request.path, output)
    assert tables["recommendations"].count() == tables["server_cache"].count() == 1


def test_weekly_view_facts_and_recommendations_are_computed_concurrently(
    spark, one_request, monkeypatch
):
    require_concurrent_calls(
        monkeypatch, (delivery, "stored_recommendations"), (inputs, "week_facts")
    )
    assert rows(
        delivery.capacity_aware_placement(spark, one_request.path),
        "server_id",
        "action",
    ) == [("edge", "copy")]
