from datetime import date

import pytest

from reelworks.plans import ratings_sql, refresh, refresh_sql
from reelworks.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql, rows


class SimulatedInterruption(Exception):
    pass


def stop(*_):
    raise SimulatedInterruption


def test_interrupted_run_resumes_without_rerunning_completed_stages(
    spark, data, output, monkeypatch, checked_writes
):
    def interrupt_at(stage: str, job) -> None:
        with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
            patch.setattr(refresh, stage, stop)
            job(spark, data, output)

    interrupt_at("store_recommendations", refresh.daily_refresh)
    monkeypatch.setattr(refresh, "store_ratings", pytest.fail)
    assert_matches_sql(
        refresh.daily_refresh(spark, data, output), data, refresh_sql.DAILY_REFRESH
    )

    monkeypatch.setattr(refresh, "store_recommendations", pytest.fail)
    interrupt_at("store_prefetches", refresh.weekly_refresh)
    for completed_stage in ("store_charts", "store_rebalance_plan"):
        monkeypatch.setattr(refresh, completed_stage, pytest.fail)
    orders = refresh.weekly_refresh(spark, data, output)
    assert_matches_sql(orders, data, refresh_sql.WEEKLY_REFRESH)

    monkeypatch.setattr(refresh, "store_prefetches", pytest.fail)
    assert rows(refresh.weekly_refresh(spark, data, output)) == rows(orders)
    chart = Warehouse(spark, data, output)["chart_rating"]
    assert_matches_sql(
        chart.drop("pos"),
        data,
        f"SELECT film_id, rating FROM ({ratings_sql.FILM_RATINGS})",
    )

    monkeypatch.setattr(refresh, "store_ratings", stop)
    with pytest.raises(SimulatedInterruption):
        refresh.daily_refresh(spark, data, output, date(2024, 3, 31))
