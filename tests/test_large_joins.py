"""Tests that joins with history tables shuffle only the required rows, even when neither side can be broadcast."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from reelworks.operators import bloom, history, relational
from reelworks.operators.changes import (
    update_by_key,
    matching_rows,
    replace_by_key,
    delete_by_key,
)
from reelworks.plans import audience, playback
from reelworks.plans.loading import load_warehouse
from reelworks.session import join_heavy_settings, overridden
from reelworks.sources import buckets
from reelworks.sources.export import deduplicate_by_key
from reelworks.sources.schemas import VIEW_KEY
from reelworks.sources.scratch import materialize
from reelworks.sources.warehouse import Warehouse
from tests.compare import rows
from tests.metrics import NO_BROADCAST_CONF, get_executed_plan, count_shuffled_rows
from tests.samples import minutes_after_noon, create_df, server, table


def make_open_views(spark, n_views: int) -> DataFrame:
    return spark.range(n_views).selectExpr(
        "timestampadd(MINUTE, id, TIMESTAMP_NTZ '2024-01-01') AS view_ts",
        "view_ts AS conn_ts",
        "'device' || id % 7 AS device_id",
        "cast(NULL AS timestamp_ntz) AS view_end",
    )


@pytest.mark.parametrize("n_views", [3_000, 30_000])
def test_merge_on_read_shuffle_scales_with_amended_rows(spark, export, output, n_views):
    tables = Warehouse(spark, export.path, output)
    with tables.commit() as commit:
        commit.replace("viewings", make_open_views(spark, n_views))
    for n_updates, end_expr in [(1000, "view_ts"), (10, "view_ts + INTERVAL 1 HOUR")]:
        with tables.commit() as commit:
            commit.amend(
                "viewings",
                make_open_views(spark, n_updates).selectExpr(
                    *VIEW_KEY, f"{end_expr} AS view_end"
                ),
            )
    expected = rows(tables["viewings"])

    with overridden(spark, NO_BROADCAST_CONF):
        views = tables["viewings"]
        open_views = tables.lacking("viewings", "view_end")
        assert (
            rows(views) == expected and views.filter("view_end > view_ts").count() == 10
        )
        assert rows(open_views) == [view for view in expected if view[-1] is None]
        assert 2000 <= count_shuffled_rows(views, "device_id") < 2400
        assert 2000 <= count_shuffled_rows(open_views, "device_id") < 2400
        assert (
            get_executed_plan(open_views)
            .toString()
            .count("PushedFilters: [IsNull(view_end)")
            == 2
        )
        assert (
            "Join" not in get_executed_plan(tables.unamended()["viewings"]).toString()
        )


@pytest.mark.parametrize(
    "max_words", [1 << 22, 50, 1], ids=["roomy filter", "crowded filter", "no filter"]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, monkeypatch, max_words):
    monkeypatch.setattr(bloom, "MAX_WORDS", max_words)
    history = materialize(spark.range(20_000).union(create_df("id long", (None,))))
    batch = create_df("id int", (None,), (-1,), *zip(range(0, 20_000, 40)), (0,))
    with overridden(spark, NO_BROADCAST_CONF):
        matched = matching_rows(history, batch, ["id"])
        assert rows(matched) == list(zip(range(0, 20_000, 40)))
        assert rows(delete_by_key(history, batch)) == [
            (None,),
            *((n,) for n in range(20_000) if n % 40),
        ]
        assert (count_shuffled_rows(matched, "id") < 4000) == (max_words > 1)


@pytest.mark.parametrize("n_stored", [5_000, 50_000])
def test_update_and_replace_shuffles_scale_with_changed_rows(spark, n_stored):
    target = materialize(
        spark.range(n_stored).selectExpr("nullif(id, 1) AS id", "id AS value")
    )
    changes = materialize(
        spark.range(-7, 3500, 7, numPartitions=1).selectExpr(
            "id", "nullif(-id, 0) AS value"
        )
    )
    expected = [
        (None, 1),
        (0, None),
        *((n, n if n % 7 or n >= 3500 else -n) for n in range(2, n_stored)),
    ]
    with overridden(spark, NO_BROADCAST_CONF):
        updated = update_by_key(target, changes, ["id"])
        replaced = replace_by_key(target, changes, changes.select("id"))
        assert rows(updated) == expected and rows(replaced) == [
            expected[0],
            (-7, 7),
            *expected[1:],
        ]
        assert (
            1000 <= count_shuffled_rows(updated, "id") < 1400
            and 1000 <= count_shuffled_rows(replaced, "id") < 1900
        )
        assert (
            "Union"
            not in get_executed_plan(update_by_key(target, target, ["id"])).toString()
        )


@pytest.fixture
def watching(export):
    """Build a skewed export: 300 connections with two views each, plus a hot key with a third of all views."""
    export.add("countries", {"servers": [server()]})
    export.add("film_files", {"cached_on": ["edge"]})
    export.add("payments", {})
    keys = [
        {"conn_ts": minutes_after_noon(-500 * n), "device_id": f"device{n % 9}"}
        for n in range(300)
    ]
    export.add("connections", *keys, {"device_id": "venue"})
    export.add(
        "viewings",
        *(key | {"view_ts": minutes_after_noon(n)} for key in keys for n in (1, 2)),
        {"device_id": "unknown"},
    )
    export.add(
        "viewings",
        *(
            {"device_id": "venue", "view_ts": minutes_after_noon(-900 * n)}
            for n in range(300)
        ),
    )
    export.complete()
    return export


def test_bucketed_views_join_connections_without_shuffle_after_updates(
    spark, watching, tmp_path
):
    bucketed_dir = str(tmp_path / "it's loaded")
    unbucketed_dir = str(tmp_path / "plain")
    load_warehouse(spark, watching.path, bucketed_dir, n_buckets=4)
    watching.add("play_requests", {"request_id": 1, "device_id": "new"})
    watching.add(
        "playback_events",
        {
            "event_id": 1,
            "device_id": "new",
            "kind": "end",
            "event_ts": minutes_after_noon(9),
        },
    )
    for warehouse_dir in (bucketed_dir, unbucketed_dir):
        playback.serve_play_requests(spark, watching.path, warehouse_dir)
        playback.close_views(spark, watching.path, warehouse_dir)
    expected = rows(audience.view_facts(spark, watching.path, unbucketed_dir))
    assert rows(audience.view_facts(spark, watching.path, bucketed_dir)) == expected

    Warehouse(spark, watching.path, bucketed_dir).compact("viewings")
    with overridden(spark, NO_BROADCAST_CONF):
        facts = audience.view_facts(spark, watching.path, bucketed_dir)
        assert facts.count() == 901 and count_shuffled_rows(facts, "device_id") == 0
    assert not spark.catalog.listTables(pattern="reelworks*")


def test_hot_key_is_excluded_from_buckets_and_uses_skew_join(
    spark, watching, output, monkeypatch
):
    monkeypatch.setattr(buckets, "MIN_HOT_ROWS", 100)
    load_warehouse(spark, watching.path, output, n_buckets=4)
    bucketed, skewed = Warehouse(spark, watching.path, output).by_bucket("viewings")
    assert bucketed.count() == 601 and rows(skewed.groupBy("device_id").count()) == [
        ("venue", 300)
    ]
    assert all(
        re.search(r"_0000[0-3]\.", Path(file).name) for file in bucketed.inputFiles()
    )

    size_settings = [
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ]
    with overridden(
        spark,
        NO_BROADCAST_CONF
        | {f"spark.sql.adaptive.{name}": "500" for name in size_settings},
    ):
        facts = audience.view_facts(spark, watching.path, output)
        assert rows(facts) == rows(audience.view_facts(spark, watching.path))
        assert count_shuffled_rows(facts, "device_id") == 301
        assert re.search(
            r"Join\(skew=true\) \[conn_ts", get_executed_plan(facts).toString()
        )


def test_deduplication_partition_size_stays_bounded_as_table_grows(spark, monkeypatch):
    def get_max_partition_rows(n_views: int) -> int:
        deduplicated = deduplicate_by_key(
            "viewings",
            materialize(
                make_open_views(spark, n_views).union(make_open_views(spark, 100))
            ),
        )
        sizes = [
            n
            for (n,) in rows(
                deduplicated.selectExpr("spark_partition_id() AS part")
                .groupBy("part")
                .count(),
                "count",
            )
        ]
        assert sum(sizes) == n_views
        return max(sizes)

    monkeypatch.setattr(relational, "MAX_TASK_BYTES", 1 << 18)
    assert get_max_partition_rows(200_000) < 1.5 * get_max_partition_rows(20_000)


@pytest.mark.parametrize(
    ("task_size", "join"), [("64m", "ShuffledHashJoin"), ("1k", "SortMergeJoin")]
)
def test_shuffled_hash_join_is_used_only_for_small_partitions(spark, task_size, join):
    ids = materialize(spark.range(20_000))
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    with overridden(spark, NO_BROADCAST_CONF | {setting: task_size}):
        with join_heavy_settings(spark):
            assert join in get_executed_plan(ids.join(ids, "id")).toString()
        assert spark.conf.get(setting) == task_size


def test_exported_views_are_shuffled_once_for_deduplication_and_join(spark):
    views = (
        make_open_views(spark, 3000)
        .union(make_open_views(spark, 100))
        .selectExpr("*", "'file' AS file_id")
    )
    connections = make_open_views(spark, 200).selectExpr(
        "conn_ts", "device_id", "'user' AS user_id"
    )
    tables = (
        materialize(views),
        materialize(connections.union(connections)),
        table("film_files", {"file_id": "file"}),
    )
    with overridden(spark, NO_BROADCAST_CONF):
        facts = history.build_view_facts(
            *tables, table("countries", {}), ["user_id", "film_id"]
        )
        assert facts.count() == 200
        assert count_shuffled_rows(facts, "device_id") <= 3100 + 400 + 200
