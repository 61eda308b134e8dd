import random
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest

from reelworks.plans import delivery_sql
from reelworks.plans.delivery import rebalance_plan
from reelworks.plans.delivery_counts import maintain_delivery_counts, update_counts
from reelworks.plans.loading import load_warehouse
from reelworks.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql, sort_rows, rows
from tests.samples import minutes_after_noon, server, table

MINUTES_PER_WEEK = 7 * 24 * 60
DISTANT_LOCATION = {"lon": 100.0, "lat": 0.0}


def test_delivery_counts_match_sql_and_rerun_writes_nothing(
    spark, data, output, checked_writes
):
    for _ in range(2):
        assert_matches_sql(
            maintain_delivery_counts(spark, data, output),
            data,
            delivery_sql.DELIVERY_COUNTS,
        )
        assert len(list(Path(output, "_manifests").glob("*.json"))) == 2


def test_late_connection_reattributes_views_and_retry_does_not_double_count(
    spark, export, output, monkeypatch
):
    export.add("countries", {})
    export.add(
        "connections",
        {
            "conn_ts": minutes_after_noon(-2 * MINUTES_PER_WEEK),
            "conn_end": minutes_after_noon(0),
        },
    )
    early_view = {
        "conn_ts": minutes_after_noon(-2 * MINUTES_PER_WEEK),
        "logged_at": minutes_after_noon(-MINUTES_PER_WEEK),
    }
    export.add(
        "viewings",
        early_view,
        early_view,
        early_view | {"view_ts": minutes_after_noon(1), "server_id": None},
        {"file_id": "lost"},
    )
    original_publish = Warehouse._publish

    def fail_after_commit(*args):
        original_publish(*args)
        raise OSError("connection lost")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="connection lost"
    ):
        patch.setattr(Warehouse, "_publish", fail_after_commit)
        maintain_delivery_counts(spark, export.path, output)
    assert rows(maintain_delivery_counts(spark, export.path, output)) == [
        ("edge", "file", "Aland", 0, 1),
        ("edge", "file", "unknown", 1, 0),
        ("edge", "lost", "unknown", 0, 1),
    ]


def test_incremental_counts_match_full_recompute_across_batches_and_cutoffs(
    spark, export, output
):
    rng = random.Random(3)
    export.add("countries", {}, {"country": "Farland"} | DISTANT_LOCATION)
    locations = [("Aland", {}), ("Farland", DISTANT_LOCATION), (None, {"lon": None})]
    connections = [
        (
            f"d{n}",
            rng.choice([None, minutes_after_noon(rng.randrange(-9, 40))]),
            *rng.choice(locations),
        )
        for n in range(40)
    ]
    views = [
        (
            n,
            f"d{rng.randrange(45)}",
            rng.choice("ab"),
            minutes_after_noon(rng.randrange(40)),
        )
        for n in range(200)
    ]
    known_connections, known_views = {}, set()
    for cutoff in (
        minutes_after_noon(10),
        minutes_after_noon(20),
        minutes_after_noon(20),
        None,
    ):
        batch = rng.choices(connections, k=25)
        export.add(
            "connections",
            *(
                {"device_id": device_id, "conn_end": end} | coords
                for device_id, end, _, coords in batch
            ),
        )
        known_connections |= {
            device_id: (
                max(minutes_after_noon(0), end or minutes_after_noon(0)),
                country,
            )
            for device_id, end, country, _ in batch
        }
        batch = rng.choices(views, k=100)
        columns = ("view_ts", "device_id", "file_id", "logged_at")
        export.add(
            "viewings",
            *(dict(zip(columns, (minutes_after_noon(n), *view))) for n, *view in batch),
        )
        known_views.update(batch)

        upper_bound = cutoff or datetime.max
        country_by_device = {
            device_id: country
            for device_id, (arrival_ts, country) in known_connections.items()
            if arrival_ts < upper_bound
        }
        expected_counts = Counter(
            ("edge", file_id, country_by_device.get(device_id))
            for _, device_id, file_id, logged_at in known_views
            if logged_at < upper_bound
        )
        actual_df = update_counts(Warehouse(spark, export.path, output), cutoff)
        assert rows(actual_df) == sort_rows(
            (*key, n) for key, n in expected_counts.items()
        )


def test_incremental_weekly_plan_skips_old_partitions_and_matches_full_run(
    spark, export, output
):
    def make_views(
        device_id: str, file_id: str, n_views: int, start_minute: int
    ) -> list[dict]:
        connection_key = {
            "device_id": device_id,
            "conn_ts": minutes_after_noon(start_minute),
        }
        return [
            connection_key
            | {"file_id": file_id, "view_ts": minutes_after_noon(start_minute + n)}
            for n in range(n_views)
        ]

    export.add(
        "countries",
        {"servers": [server()]},
        {"country": "Farland", "servers": [server("far")]} | DISTANT_LOCATION,
    )
    export.add("film_files", {})
    export.add(
        "connections",
        {"device_id": "near", "conn_ts": minutes_after_noon(-30 * MINUTES_PER_WEEK)},
    )
    export.add(
        "viewings",
        *make_views("near", "old", 3, -30 * MINUTES_PER_WEEK),
        *make_views("late", "old", 5, -30 * MINUTES_PER_WEEK),
    )
    export.add("viewings", *make_views("last week", "file", 1, -MINUTES_PER_WEEK))
    export.complete()
    load_warehouse(spark, export.path, output)
    assert (
        rows(
            rebalance_plan(
                spark, export.path, output, minutes_after_noon(-MINUTES_PER_WEEK).date()
            )
        )
        == []
    )

    old_files = {
        file: file.read_bytes()
        for file in Path(output).glob("*/*/period=2023-*/*.parquet")
    }
    tables = Warehouse(spark, export.path, output)
    with tables.commit() as commit:
        commit.append(
            "viewings",
            table(
                "viewings",
                *make_views("now", "file", 1, 0),
                *make_views("slow", "new", 4, -9 * MINUTES_PER_WEEK),
            ),
        )
        late_connections = [
            {
                "device_id": "late",
                "conn_ts": minutes_after_noon(-30 * MINUTES_PER_WEEK),
            },
            {"device_id": "slow", "conn_ts": minutes_after_noon(-9 * MINUTES_PER_WEEK)},
        ]
        commit.append(
            "connections",
            table(
                "connections",
                *(connection | DISTANT_LOCATION for connection in late_connections),
            ),
        )
    for file in old_files:
        # Deliberately corrupt the file so the run fails if it is read.
        file.write_bytes(b"spoilt")
    expected = [
        ("edge", "new", "far", True, False),
        ("edge", "old", "far", True, False),
    ]
    assert (
        len(old_files) == 2
        and rows(rebalance_plan(spark, export.path, output)) == expected
    )

    for file, content in old_files.items():
        file.write_bytes(content)
    tables = Warehouse(spark, export.path, output)
    incremental_counts = rows(update_counts(tables))
    tables.compact("viewings")
    assert (
        rows(update_counts(tables)) == incremental_counts
        and rows(rebalance_plan(spark, export.path, output)) == expected
    )
