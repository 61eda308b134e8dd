"""Test the load and rebalancing reports against hand-computed results for a small network."""

from datetime import date, datetime

import pytest

from reelworks.plans import delivery
from tests.compare import assert_result
from tests.samples import SampleExport, minutes_after_noon, server

MOVE_SCHEMA = "source_id string, file_id string, destination_id string"
LONGITUDES = {"West": 0.0, "Near": 20.0, "East": 90.0}
LAST_YEAR_OFFSET_MINUTES = -400 * 24 * 60


@pytest.fixture(scope="module")
def network(spark, tmp_path_factory) -> str:
    """Servers a and b are busy this week, c served only a file with no bitrate, and d is idle. c and d are in East."""
    export = SampleExport(tmp_path_factory.mktemp("network"))
    servers_by_country = {"West": "a", "Near": "b", "East": "cd"}
    export.add(
        "countries",
        *(
            {
                "country": country,
                "lon": lon,
                "servers": list(map(server, servers_by_country[country])),
            }
            for country, lon in LONGITUDES.items()
        ),
    )
    export.add("films", {})
    export.add(
        "film_files",
        {"file_id": "big", "resolution": "4k", "cached_on": ["a", "c"]},
        {"file_id": "mid", "film_id": "unlisted"},
        {"file_id": "free", "film_id": "unlisted", "resolution": "SD"},
    )
    views = [
        ("a", "big", "East", 0),
        ("a", "big", "East", 59),
        ("a", "big", "West", 60),
        ("b", "mid", "West", 1),
        ("b", "mid", "West", LAST_YEAR_OFFSET_MINUTES),
        ("b", "mid", "East", LAST_YEAR_OFFSET_MINUTES + 1),
        *(
            ("b", file_id, None, LAST_YEAR_OFFSET_MINUTES + 2 + i)
            for i, file_id in enumerate(["z", "y", "x"])
        ),
        ("c", "free", "East", 2),
        ("gone", "mid", "East", 3),
    ]
    viewing_rows = [
        {
            "server_id": server_id,
            "file_id": file_id,
            "view_ts": minutes_after_noon(offset),
            "conn_ts": minutes_after_noon(offset),
        }
        for server_id, file_id, _, offset in views
    ]
    export.add("viewings", *viewing_rows, *viewing_rows[:4])
    export.add(
        "connections",
        *(
            {"conn_ts": minutes_after_noon(offset), "lon": LONGITUDES.get(country)}
            for *_, country, offset in views
        ),
    )
    return export.path


def test_hourly_load_attributes_views_to_start_hour(spark, network):
    assert_result(
        delivery.server_hourly_load(spark, network),
        "server_id string, weekday int, hour_no int, n_views bigint, bandwidth bigint",
        ("a", 7, 12, 2, 30),
        ("a", 7, 13, 1, 15),
        ("b", 7, 12, 1, 5),
        ("c", 7, 12, 1, 0),
    )


def test_idle_server_is_never_a_source(spark, network):
    assert_result(
        delivery.server_roles(spark, network),
        "server_id string, avg_load double, pos int, role string",
        ("a", 22.5, 1, "source"),
        ("b", 5.0, 2, "source"),
        ("c", 0.0, 3, "destination"),
        ("d", 0.0, 4, "destination"),
    )


def test_hot_files_use_all_time_views_and_break_ties_by_lowest_id(spark, network):
    assert_result(
        delivery.hot_files(spark, network),
        "server_id string, file_id string, pos int, n_views bigint",
        ("a", "big", 1, 3),
        ("b", "mid", 1, 3),
        ("b", "x", 2, 1),
        ("b", "y", 3, 1),
    )


def test_demand_moves_do_not_fall_back_when_top_voted_server_is_a_source(
    spark, network
):
    assert_result(
        delivery.demand_moves(spark, network),
        f"{MOVE_SCHEMA}, n_votes bigint",
        ("a", "big", "c", 2),
    )


def test_chart_moves_never_target_the_source_server(spark, network):
    assert_result(
        delivery.chart_moves(spark, network),
        f"{MOVE_SCHEMA}, n_countries int",
        ("a", "big", "c", 1),
    )


def test_rebalance_plan_deduplicates_moves_proposed_by_both_rules(spark, network):
    schema = f"{MOVE_SCHEMA}, by_demand boolean, by_chart boolean"
    assert_result(
        delivery.rebalance_plan(spark, network), schema, ("a", "big", "c", True, True)
    )


def test_heavy_files_require_at_least_one_percent_of_views(spark, export):
    export.add("countries", {"servers": [server()]})
    file_ids = ["rare"] + ["just"] * 3 + ["most"] * 296
    export.add(
        "viewings",
        *[
            {"view_ts": minutes_after_noon(i), "file_id": file_id}
            for i, file_id in enumerate(file_ids)
        ]
        * 2,
    )
    assert_result(
        delivery.approx_heavy_files(spark, export.path),
        "server_id string, file_id string, est_views bigint, server_views bigint",
        ("edge", "just", 3, 300),
        ("edge", "most", 296, 300),
    )


def test_peak_bandwidth_counts_views_across_midnight_with_exclusive_end(spark, export):
    export.add("countries", {"servers": [server(total=5)]})
    export.add("film_files", {})
    intervals = [(0, 10), (10, 730), (725, 740), (735, 750), (736, 736)]
    export.add(
        "viewings",
        *(
            {"view_ts": minutes_after_noon(start), "view_end": minutes_after_noon(end)}
            for start, end in intervals
        ),
        {"view_ts": minutes_after_noon(5)},
    )
    assert_result(
        delivery.server_peak_bandwidth(spark, export.path),
        "server_id string, view_date date, peak_bandwidth bigint, peak_at timestamp_ntz, overloaded boolean",
        ("edge", date(2024, 3, 30), 5, minutes_after_noon(0), False),
        ("edge", date(2024, 3, 31), 10, minutes_after_noon(725), True),
    )


def test_cache_entry_is_cold_after_90_days_without_views(spark, export):
    stale_ts = datetime(2023, 12, 31, 23, 59, 59)
    export.add("countries", {"servers": [server("a"), server("b")]})
    export.add(
        "film_files",
        {"cached_on": ["a", "b"]},
        {"file_id": "unseen", "cached_on": ["a", "a", "gone"]},
    )
    export.add(
        "viewings",
        {"server_id": "a", "view_ts": datetime(2024, 1, 1)},
        {"server_id": "b", "view_ts": stale_ts},
    )
    assert_result(
        delivery.cold_cache_entries(spark, export.path),
        "server_id string, file_id string, last_view_ts timestamp_ntz, size_mb int, is_only_copy boolean",
        ("a", "unseen", None, 1000, True),
        ("b", "file", stale_ts, 1000, False),
    )
