import re
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reelworks.plans import (
    audience,
    charts_sql,
    delivery,
    delivery_sql,
    inputs,
    loading_sql,
)
from reelworks.plans.charts import chart_country
from reelworks.plans.loading import load_warehouse
from reelworks.sources.export import Export, SchemaMismatchError
from reelworks.sources.scratch import (
    checkpoint_root,
    materialize,
    materialize_all,
    scratch_scope,
)
from reelworks.sources.warehouse import ConcurrentModificationError, Warehouse
from tests.compare import assert_matches_sql, rows
from tests.samples import create_df, table

JANUARY, FEBRUARY, MARCH = (date(2024, month, 10) for month in (1, 2, 3))


def test_reports_on_loaded_warehouse_match_sql_on_export(spark, data, output, export):
    assert_matches_sql(
        load_warehouse(spark, data, output), data, loading_sql.LOAD_WAREHOUSE
    )
    assert_matches_sql(
        chart_country(spark, export.path, output), data, charts_sql.CHART_COUNTRY
    )
    assert_matches_sql(
        delivery.server_roles(spark, export.path, output),
        data,
        delivery_sql.SERVER_ROLES,
    )


def test_reports_on_loaded_history_prune_partitions_and_skip_deduplication(
    spark, export, output, capsys
):
    timestamps = [
        datetime(year, month, 28) for year in (2023, 2024) for month in (1, 3, 7)
    ]
    export.add("countries", {})
    export.add("subscribers", {})
    export.add("connections", *({"conn_ts": ts} for ts in timestamps))
    export.add("viewings", *({"conn_ts": ts, "view_ts": ts} for ts in timestamps))
    export.complete()
    load_warehouse(spark, export.path, output)
    months_by_report = {
        delivery.home_country: {"03"},
        delivery.server_hourly_load: {"03"},
        audience.activity_extremes: {"01", "03"},
        audience.film_retention: {"01", "03", "07"},
        delivery.hot_files: {"01", "03", "07"},
    }
    for report, expected_months in months_by_report.items():
        result_df = report(spark, export.path, output)
        result_df.explain()
        assert (
            set(re.findall(r"period=\d+-(\d+)", " ".join(result_df.inputFiles())))
            == expected_months
        )
        assert not re.search(
            r"Aggregate\(keys?=\[[^\]]*device_id", capsys.readouterr().out
        )


def test_read_week_views_matches_on_view_or_connection_timestamp(spark, export, output):
    january_ts, before_week_ts, in_week_ts, april_ts = (
        datetime(2024, *month_day) for month_day in [(1, 5), (3, 23), (3, 30), (4, 1)]
    )
    timestamp_pairs = [
        (january_ts, january_ts),
        (before_week_ts, before_week_ts),
        (in_week_ts, january_ts),
        (in_week_ts, in_week_ts),
        (april_ts, in_week_ts),
        (april_ts, april_ts),
    ]
    warehouse = Warehouse(spark, export.path, output)
    with warehouse.commit() as commit:
        commit.replace(
            "viewings",
            table(
                "viewings",
                *(
                    {"view_ts": view_ts, "conn_ts": conn_ts}
                    for view_ts, conn_ts in timestamp_pairs
                )
            ),
        )
    views_df = inputs.read_week_views(warehouse, in_week_ts.date())
    assert rows(views_df, "view_ts", "conn_ts") == timestamp_pairs[2:5]
    scanned_partitions = set(
        re.findall(r"period=([\d_-]+)", " ".join(views_df.inputFiles()))
    )
    assert scanned_partitions == {
        "2024-03_2024-01",
        "2024-03_2024-03",
        "2024-04_2024-03",
    }


def test_job_started_before_reload_cannot_commit_after_it(spark, export, output):
    stale_writer, loader = (Warehouse(spark, export.path, output) for _ in range(2))
    with loader.commit() as commit:
        commit.start_afresh()
    with pytest.raises(ConcurrentModificationError), stale_writer.commit() as commit:
        commit.replace("derived", create_df("n int", (1,)))


def test_schema_mismatch_raises(spark, export):
    export.add_arrow("reviews", pa.table({"film_id": ["film"], "score": ["high"]}))
    with pytest.raises(SchemaMismatchError, match="score"):
        Export(spark, export.path).verify("reviews")


def test_failed_commit_leaves_tables_unchanged(spark, export, output):
    warehouse = Warehouse(spark, export.path, output)
    with warehouse.commit({"job": 1}) as commit:
        commit.replace("first", create_df("n int", (1,)))

    with pytest.raises(PySparkException, match="disk full"), warehouse.commit(
        {"job": 2}
    ) as commit:
        commit.replace("first", create_df("n int", (2,)))
        commit.replace(
            "second",
            spark.range(1).select(F.raise_error("disk full").cast("int").alias("n")),
        )

    reopened = Warehouse(spark, export.path, output)
    assert (
        rows(reopened["first"]),
        "second" in reopened,
        reopened.progress("job"),
    ) == ([(1,)], False, 1)


def test_first_write_starts_from_deduplicated_export(spark, export, output):
    export.add("payments", {"paid_on": JANUARY}, {"paid_on": JANUARY})
    warehouse = Warehouse(spark, export.path, output)
    with warehouse.commit() as commit:
        commit.append("payments", table("payments", {"paid_on": MARCH}))
    assert rows(warehouse["payments"], "paid_on") == [(JANUARY,), (MARCH,)]


def test_history_appends_do_not_copy_export_until_compaction(spark, export, output):
    export.add("reviews", {"user_id": "a"}, {"user_id": "a"})
    warehouse = Warehouse(spark, export.path, output)
    for user_id in "bc":
        with warehouse.commit() as commit:
            commit.append("reviews", table("reviews", {"user_id": user_id}))
    assert (
        warehouse.rests_on_export("reviews") and len(warehouse.folders("reviews")) == 2
    )

    warehouse.compact("reviews")
    assert (
        not warehouse.rests_on_export("reviews")
        and len(warehouse.folders("reviews")) == 1
    )
    assert rows(warehouse["reviews"], "user_id") == [("a",), ("b",), ("c",)]


def test_only_matching_partitions_are_read_and_rewritten(spark, export, output):
    warehouse = Warehouse(spark, export.path, output)
    with warehouse.commit() as commit:
        commit.replace(
            "payments",
            table(
                "payments", *({"paid_on": day} for day in (JANUARY, FEBRUARY, MARCH))
            ),
        )
    folders_before = set(warehouse.folders("payments"))

    with warehouse.commit() as commit:
        commit.upsert(
            "payments",
            table("payments", {"paid_on": MARCH, "plan_name": "nova"}),
            ["user_id", "paid_on"],
        )

    assert len(folders_before & set(warehouse.folders("payments"))) == 2
    assert rows(warehouse["payments"], "paid_on", "plan_name") == [
        (JANUARY, "halo"),
        (FEBRUARY, "halo"),
        (MARCH, "nova"),
    ]
    assert (
        len(warehouse.between("payments", "paid_on", FEBRUARY, FEBRUARY).inputFiles())
        == 1
    )
    assert (
        warehouse.between(
            "payments", "paid_on", date(2020, 1, 1), date(2020, 1, 2)
        ).count()
        == 0
    )


def test_empty_report_overwrites_only_its_date_partition(spark, export, output):
    warehouse = Warehouse(spark, export.path, output)
    for day, report_rows in [(JANUARY, [(1,)]), (MARCH, [(2,)]), (JANUARY, [])]:
        with warehouse.commit() as commit:
            commit.replace_day("audit_summaries", create_df("n int", *report_rows), day)
    assert rows(warehouse["audit_summaries"]) == [(MARCH, 2)]


def test_concurrent_jobs_conflict_only_when_writing_same_table(spark, export, output):
    first_writer, second_writer, conflicting_writer = (
        Warehouse(spark, export.path, output) for _ in range(3)
    )
    with first_writer.commit() as commit:
        commit.replace("a", create_df("n int", (1,)))
    with second_writer.commit() as commit:
        commit.replace("b", create_df("n int", (2,)))
    with pytest.raises(
        ConcurrentModificationError
    ), conflicting_writer.commit() as commit:
        commit.append("a", create_df("n int", (3,)))

    reopened = Warehouse(spark, export.path, output)
    assert (rows(reopened["a"]), rows(reopened["b"])) == ([(1,)], [(2,)])


def test_scratch_scope_cleans_up_only_its_own_checkpoints(spark):
    def get_checkpoint_dir(materialized_df) -> Path:
        return Path(urlparse(materialized_df.inputFiles()[0]).path).parent

    unscoped_dir = get_checkpoint_dir(materialize(spark.range(3)))
    with scratch_scope():
        scoped_dirs = [
            get_checkpoint_dir(df)
            for df in materialize_all(spark.range(1), spark.range(2))
        ]
        assert all(path.exists() for path in scoped_dirs)
    assert unscoped_dir.exists() and not any(path.exists() for path in scoped_dirs)
    assert unscoped_dir.parent == Path(urlparse(checkpoint_root(spark)).path)


def test_cluster_requires_shared_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=cluster_context, conf={"spark.checkpoint.dir": "hdfs:///scratch/"}
    )
    assert checkpoint_root(configured_session) == "hdfs:///scratch"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(sparkContext=cluster_context, conf={}))
