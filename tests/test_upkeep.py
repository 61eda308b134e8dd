from reelworks.plans import delivery_counts
from reelworks.plans.intake import compact_tables
from reelworks.plans.loading import load_warehouse
from reelworks.sources.schemas import VIEW_KEY
from reelworks.sources.upkeep import MAX_FOLDERS, compact_small_folders
from reelworks.sources.warehouse import Warehouse
from tests.compare import rows
from tests.samples import minutes_after_noon, table

MINUTES_PER_YEAR = 365 * 24 * 60


def test_compaction_merges_small_folders_and_skips_large_ones(spark, export, output):
    warehouse = Warehouse(spark, export.path, output)
    for n_rows in [50_000, *[1] * MAX_FOLDERS]:
        with warehouse.commit() as commit:
            commit.append("log", spark.range(n_rows, numPartitions=1))
        large_folder = warehouse.folders("log")[0]
        compact_small_folders(warehouse, "log")
    assert (
        warehouse.folders("log")[:-1] == [large_folder]
        and warehouse["log"].count() == 50_000 + MAX_FOLDERS
    )


def test_compaction_merges_view_ends_into_heavily_updated_partitions_without_forcing_recount(
    spark, export, output, monkeypatch
):
    old_views, recent_views = (
        [{"view_ts": minutes_after_noon(start - i)} for i in range(500)]
        for start in (-MINUTES_PER_YEAR, 0)
    )
    export.add("viewings", *old_views, *recent_views)
    export.complete()
    load_warehouse(spark, export.path, output)
    warehouse = Warehouse(spark, export.path, output)
    delivery_counts.update_counts(warehouse)
    with warehouse.commit() as commit:
        commit.amend(
            "viewings",
            table("viewings", old_views[0], *recent_views).selectExpr(
                *VIEW_KEY, "view_ts AS view_end"
            ),
        )
        commit.append("viewings", table("viewings", {"view_ts": minutes_after_noon(1)}))
    views_before = rows(warehouse["viewings"])
    folders_before = warehouse.folders("viewings")

    compact_tables(warehouse)
    assert rows(warehouse["viewings"]) == views_before and rows(
        warehouse["view_ends"], "view_ts"
    ) == [(minutes_after_noon(-MINUTES_PER_YEAR),)]
    assert set(folders_before) & set(warehouse.folders("viewings")) == {
        folders_before[0]
    }
    monkeypatch.delattr(delivery_counts, "_all_views")
    assert rows(delivery_counts.update_counts(warehouse)) == [
        ("edge", "file", None, 1001)
    ]
