from collections import defaultdict

import pytest

from reelworks.plans import playback, playback_sql
from reelworks.plans.loading import load_warehouse
from reelworks.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql, sort_rows, query, rows
from tests.samples import minutes_after_noon, server

CHANGED_TABLES = ("viewings", "connections", "servers")


def add_network(export, *servers):
    export.add("countries", {"servers": list(servers)})
    export.add("film_files", {"cached_on": [entry["server_id"] for entry in servers]})
    export.add("payments", {})


def test_routing_selects_busier_server_unless_idle_servers_are_preferred(
    spark, export, output
):
    add_network(
        export,
        server("calm", 11000, 7500),
        server("busy", 10500, 5000),
        server("full", 100, 0),
    )
    export.add(
        "play_requests",
        {"request_id": 1},
        {"request_id": 2},
        {"request_id": 3, "user_id": "intruder"},
        {"request_id": 4, "device_id": "other", "lon": 50.0, "lat": 10.0},
        {"request_id": 5, "user_id": None},
    )
    assert rows(playback.route_to_idle_servers(spark, export.path))[0] == (
        1,
        "ok",
        "calm",
        "file",
        "1080p",
    )
    assert rows(playback.serve_play_requests(spark, export.path, output)) == [
        (1, "ok", "busy", "file"),
        (2, "ok", "busy", "file"),
        (3, "connection_conflict", None, None),
        (4, "unavailable", None, None),
        (5, "unavailable", None, None),
    ]

    warehouse = Warehouse(spark, export.path, output)
    assert rows(warehouse["viewings"], "file_id", "server_id", "view_end") == [
        ("file", "busy", None)
    ]
    assert rows(warehouse["connections"], "user_id", "lon", "lat") == [
        ("user", 10.0, 50.0)
    ]
    assert rows(warehouse["servers"], "server_id", "free_bandwidth") == [
        ("busy", 4995),
        ("calm", 7500),
        ("full", 0),
    ]
    assert rows(warehouse["taken_view_keys"], "request_id") == [(2,)]

    export.add(
        "playback_events",
        {"event_id": 1, "kind": "end", "event_ts": minutes_after_noon(90)},
    )
    assert rows(playback.close_views(spark, export.path, output))[0] == (
        "busy",
        1,
        5,
        5000,
    )


def test_serve_play_requests_is_idempotent(spark, data, output):
    assert_matches_sql(
        playback.serve_play_requests(spark, data, output),
        data,
        playback_sql.SERVE_PLAY_REQUESTS,
    )
    first_run = Warehouse(spark, data, output)
    bandwidth_sql = (
        f"SELECT server_id, free_bandwidth FROM ({playback_sql.RESERVE_BANDWIDTH})"
    )
    assert_matches_sql(
        first_run["servers"].select("server_id", "free_bandwidth"), data, bandwidth_sql
    )

    assert_matches_sql(
        playback.serve_play_requests(spark, data, output),
        data,
        playback_sql.SERVE_PLAY_REQUESTS,
    )
    second_run = Warehouse(spark, data, output)
    assert all(
        rows(second_run[name]) == rows(first_run[name]) for name in CHANGED_TABLES
    )


def test_open_sessions_appends_to_existing_tables(spark, data, output):
    opened = playback.open_sessions(spark, data, output)
    assert_matches_sql(opened, data, playback_sql.OPEN_SESSIONS)
    warehouse = Warehouse(spark, data, output)
    added_counts = {
        name: warehouse[name].count() - warehouse.export.table(name).count()
        for name in CHANGED_TABLES
    }
    assert added_counts == {
        "viewings": opened.count(),
        "connections": opened.filter("new_connection").count(),
        "servers": 0,
    }


@pytest.mark.parametrize("order", [1, -1], ids=["open first", "serve first"])
def test_open_and_serve_reserve_bandwidth_once_per_view(spark, export, output, order):
    add_network(export, server(free=500))
    export.add(
        "play_requests",
        {"request_id": 1},
        {"request_id": 2},
        {"request_id": 3, "view_ts": minutes_after_noon(1)},
    )
    for job in [playback.open_sessions, playback.serve_play_requests][::order]:
        assert rows(job(spark, export.path, output)) == rows(job(spark, export.path))
        warehouse = Warehouse(spark, export.path, output)
        assert rows(warehouse["servers"], "free_bandwidth") == [(490,)]
        assert rows(warehouse["viewings"], "view_ts") == [
            (minutes_after_noon(0),),
            (minutes_after_noon(1),),
        ]
        assert rows(warehouse["taken_view_keys"], "request_id") == [(2,)]


def test_closing_views_releases_bandwidth_once(spark, data, output):
    assert_matches_sql(
        playback.close_views(spark, data, output), data, playback_sql.CLOSE_VIEWS
    )
    assert playback.close_views(spark, data, output).filter("n_closed > 0").count() == 0

    warehouse = Warehouse(spark, data, output)
    expected_views_sql = f"SELECT * EXCLUDE (change) FROM ({playback_sql.MERGE_PLAYBACK_EVENTS}) WHERE change <> 'inserted'"
    stored_views = warehouse.unique("viewings").select(
        "view_ts", "conn_ts", "device_id", "file_id", "server_id", "view_end"
    )
    assert_matches_sql(stored_views, data, expected_views_sql)
    early_ends_sql = "SELECT DISTINCT * FROM playback_events WHERE kind = 'end' AND event_ts < view_ts"
    assert_matches_sql(warehouse["early_ends"], data, early_ends_sql)


@pytest.mark.parametrize(("on_correction", "released"), [(False, 15), (True, 3)])
def test_bandwidth_is_released_on_first_end_event_or_on_correction(
    spark, export, on_correction, released
):
    export.add("countries", {"servers": [server()]})
    export.add(
        "film_files",
        {"file_id": "large", "resolution": "4k"},
        {"file_id": "small", "resolution": "720p"},
    )
    export.add("viewings", {"device_id": "a", "file_id": "large"})
    export.add(
        "viewings",
        {"device_id": "b", "file_id": "small", "view_end": minutes_after_noon(5)},
    )
    end_events = [
        {
            "event_id": n,
            "device_id": device_id,
            "kind": "end",
            "event_ts": minutes_after_noon(60 + n),
        }
        for n, device_id in enumerate("aab")
    ]
    export.add("playback_events", *end_events)
    servers = playback.close_views(spark, export.path, on_correction=on_correction)
    assert rows(servers) == [("edge", 1, released, 500 + released)]


def test_merge_playback_events_is_idempotent(spark, data, output):
    merged = playback.merge_playback_events(spark, data, output)
    assert_matches_sql(merged, data, playback_sql.MERGE_PLAYBACK_EVENTS)
    rerun = playback.merge_playback_events(spark, data, output)
    assert rows(rerun) == [(*row, "unchanged") for row in rows(merged.drop("change"))]


@pytest.mark.parametrize("order", [1, -1], ids=["merge first", "close first"])
def test_merge_and_close_adjust_bandwidth_once_per_view(spark, export, output, order):
    export.add("countries", {"servers": [server(free=500)]})
    export.add(
        "film_files",
        *(
            {"file_id": resolution, "resolution": resolution}
            for resolution in ("720p", "1080p", "4k")
        ),
    )
    export.add("viewings", *[{"device_id": "stored", "file_id": "4k"}] * 2)
    events = [
        ("stored", "4k", "end"),
        ("open", "720p", "start"),
        ("done", "1080p", "start"),
        ("done", "1080p", "end"),
    ]
    fields = ("event_id", "device_id", "file_id", "kind")
    export.add(
        "playback_events",
        *(
            dict(zip(fields, (event_id, *event)))
            for event_id, event in enumerate(events)
        ),
    )
    for job in [playback.merge_playback_events, playback.close_views][::order] * 2:
        job(spark, export.path, output)
    assert rows(Warehouse(spark, export.path, output)["servers"], "free_bandwidth") == [
        (500 + 15 - 3,)
    ]


def test_late_end_events_do_not_rewrite_existing_files_until_compaction(
    spark, export, output
):
    def count_rows_written(job) -> int:
        files_before = set(
            Warehouse(spark, export.path, output)["viewings"].inputFiles()
        )
        job(spark, export.path, output)
        files_after = set(
            Warehouse(spark, export.path, output)["viewings"].inputFiles()
        )
        assert files_before <= files_after
        return (
            spark.read.option("recursiveFileLookup", True)
            .parquet(*files_after - files_before)
            .count()
        )

    export.add(
        "viewings", *({"view_ts": minutes_after_noon(-3000 * i)} for i in range(100))
    )
    export.complete()
    load_warehouse(spark, export.path, output)
    export.add(
        "playback_events",
        *(
            {"event_id": n, "kind": "end", "view_ts": minutes_after_noon(-60_000 * n)}
            for n in range(5)
        ),
    )
    assert count_rows_written(playback.close_views) == 5
    correction_event = {"kind": "end", "event_ts": minutes_after_noon(7)}
    start_event = {"kind": "start", "view_ts": minutes_after_noon(1)}
    export.add(
        "playback_events",
        correction_event | {"event_id": 5},
        start_event | {"event_id": 6},
    )
    assert count_rows_written(playback.merge_playback_events) == 2

    warehouse = Warehouse(spark, export.path, output)
    before_compaction = rows(warehouse["viewings"])
    assert rows(warehouse["viewings"].dropna(subset="view_end"), "view_end") == [
        *[(minutes_after_noon(0),)] * 4,
        (minutes_after_noon(7),),
    ]
    warehouse.compact("viewings")
    assert (
        "view_ends" not in warehouse
        and rows(warehouse["viewings"]) == before_compaction
    )


def test_reconcile_bandwidth_corrects_drift_once_and_logs_corrections(
    spark, data, output
):
    assert_matches_sql(
        playback.reconcile_bandwidth(spark, data, output),
        data,
        playback_sql.RECONCILE_BANDWIDTH,
    )
    assert (
        playback.reconcile_bandwidth(spark, data, output).filter("drift <> 0").count()
        == 0
    )
    corrections_sql = f"""SELECT server_id, s.free_bandwidth::BIGINT AS old_value, r.free_bandwidth AS new_value
        FROM ({playback_sql.SERVERS}) s JOIN ({playback_sql.RECONCILE_BANDWIDTH}) r USING (server_id)
        WHERE drift <> 0"""
    warehouse = Warehouse(spark, data, output)
    assert_matches_sql(
        warehouse["bandwidth_corrections"].drop("run_date"), data, corrections_sql
    )
    assert "viewings" not in warehouse


def test_server_with_exhausted_bandwidth_is_skipped_in_later_hours(spark, export):
    add_network(export, server("small", 1000, 8), server("spare", 10, 5))
    export.add(
        "play_requests",
        *(
            {"request_id": n, "view_ts": minutes_after_noon(minutes)}
            for n, minutes in enumerate([0, 1, 60, 120])
        ),
    )
    assert rows(
        playback.route_in_rounds(spark, export.path),
        "round_no",
        "server_id",
        "free_before",
    ) == [
        (12, "small", 8),
        (12, "small", 8),
        (13, "spare", 5),
        (14, None, None),
    ]


def test_hourly_routing_matches_sequential_reference(spark, data):
    options = defaultdict(list)
    for option in query(data, playback_sql.cached_options_sql()):
        options[option["request_id"]].append(option)
    conflicts = {
        row["request_id"] for row in query(data, playback_sql.CONNECTION_CONFLICTS)
    }
    free_bandwidth = {
        row["server_id"]: row["free_bandwidth"]
        for row in query(data, playback_sql.SERVERS)
    }

    def get_sort_key(option: dict) -> tuple:
        routing_score = (
            1 - option["total_bandwidth"] / free_at_hour_start[option["server_id"]]
        ) / option["km"] ** 2
        return routing_score, option["server_id"], option["file_id"], option["bitrate"]

    expected, current_hour = [], None
    for row in query(
        data,
        "SELECT DISTINCT request_id, hour(view_ts) AS hour FROM play_requests ORDER BY hour",
    ):
        request_id, hour = row.values()
        if hour != current_hour:
            current_hour, free_at_hour_start = hour, dict(free_bandwidth)
        candidates = [
            get_sort_key(option)
            for option in options[request_id]
            if free_at_hour_start[option["server_id"]] > 0
        ]
        if request_id in conflicts or not candidates:
            status = "connection_conflict" if request_id in conflicts else "unavailable"
            expected.append((request_id, hour, status, None, None, None))
        else:
            _, server_id, file_id, bitrate = min(candidates)
            free_bandwidth[server_id] -= bitrate
            expected.append(
                (
                    request_id,
                    hour,
                    "ok",
                    server_id,
                    file_id,
                    free_at_hour_start[server_id],
                )
            )

    assert rows(playback.route_in_rounds(spark, data)) == sort_rows(expected)
