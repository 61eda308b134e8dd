"""View-end amendments are partitioned by view month, so reading or merging one month does not touch the others."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import DataFrame

from reelworks.session import overridden
from reelworks.sources.layout import TIME_PARTITIONING, period_of
from reelworks.sources.schemas import VIEW_KEY
from reelworks.sources.upkeep import merge_amendments
from reelworks.sources.warehouse import Warehouse
from tests.compare import rows
from tests.metrics import NO_BROADCAST_CONF, get_executed_plan, count_shuffled_rows
from tests.samples import table

VIEWS_PER_MONTH = 2000


def make_monthly_views(month: int, n_views: int = VIEWS_PER_MONTH) -> list[dict]:
    start_times = (
        datetime(2024, month, 1) + timedelta(minutes=n) for n in range(n_views)
    )
    return [{"view_ts": start, "conn_ts": start} for start in start_times]


def read_monthly_viewings(tables: Warehouse, month: int) -> DataFrame:
    return tables.between(
        "viewings", "view_ts", date(2024, month, 1), date(2024, month, 28)
    )


class ViewingHistory:
    """A warehouse seeded with three months of open views. ``ends`` tracks their expected end times."""

    def __init__(self, tables: Warehouse):
        views = [view for month in (1, 2, 3) for view in make_monthly_views(month)]
        self.tables = tables
        self.ends = {view["view_ts"]: None for view in views}
        with tables.commit() as commit:
            commit.replace("viewings", table("viewings", *views))

    def end(self, views: list[dict], minutes: int) -> None:
        ended_views = [
            view | {"view_end": view["view_ts"] + timedelta(minutes=minutes)}
            for view in views
        ]
        self.ends |= {view["view_ts"]: view["view_end"] for view in ended_views}
        with self.tables.commit() as commit:
            commit.amend(
                "viewings",
                table("viewings", *ended_views).select(*VIEW_KEY, "view_end"),
            )

    def assert_current(self) -> None:
        assert rows(self.tables["viewings"], "view_ts", "view_end") == sorted(
            self.ends.items()
        )
        open_views = [
            (start,) for start, end in sorted(self.ends.items()) if end is None
        ]
        assert (
            rows(self.tables.lacking("viewings", "view_end"), "view_ts") == open_views
        )


@pytest.fixture
def history(spark, export, output) -> ViewingHistory:
    return ViewingHistory(Warehouse(spark, export.path, output))


def test_monthly_read_prunes_other_amendment_partitions(spark, history):
    history.end([], 5)
    history.assert_current()
    history.end(make_monthly_views(1) + make_monthly_views(3, 50), 5)
    history.end(make_monthly_views(3, 10), 9)
    with overridden(spark, NO_BROADCAST_CONF):
        history.assert_current()
        march_df = read_monthly_viewings(history.tables, 3)
        assert march_df.filter("view_end IS NOT NULL").count() == 50
        assert all("period=2024-03_" in file for file in march_df.inputFiles())
        assert 100 <= count_shuffled_rows(march_df, "device_id") < 200
        assert (
            "Join"
            not in get_executed_plan(
                read_monthly_viewings(history.tables, 2)
            ).toString()
        )


def test_merging_one_month_preserves_other_amendment_partitions(history):
    history.end(make_monthly_views(1, 2) + make_monthly_views(3), 5)
    pending_folders = [
        folder
        for folder in history.tables.folders("view_ends")
        if period_of(folder) == "2024-01_2024-01"
    ]
    merge_amendments(history.tables, "viewings")
    assert history.tables.folders("view_ends") == pending_folders != []
    history.assert_current()


def test_unpartitioned_amendments_still_apply_and_can_be_overridden(
    history, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.delitem(TIME_PARTITIONING, "view_ends")
        history.end(make_monthly_views(1, 2) + make_monthly_views(3, 2), 5)
    history.end(make_monthly_views(3), 9)
    history.assert_current()
    merge_amendments(history.tables, "viewings")
    assert list(map(period_of, history.tables.folders("view_ends"))) == [
        "2024-01_2024-01"
    ]
    history.assert_current()
