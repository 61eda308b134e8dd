from datetime import date, datetime

from reelworks.operators.charts import rank_by_rating
from reelworks.plans import charts_sql
from reelworks.plans.charts import (
    chart_country,
    chart_history,
    chart_plan,
    refresh_charts,
)
from tests.compare import assert_matches_sql, rows
from tests.samples import create_df


def add_views(export, *connection_times):
    for name in ("countries", "films", "film_files", "subscribers"):
        export.add(name, {})
    export.add("connections", *({"conn_ts": ts} for ts in connection_times))
    export.add("viewings", *({"conn_ts": ts} for ts in connection_times * 2))


def test_tied_ratings_share_a_rank_and_leave_a_gap(spark):
    films_df = create_df(
        "film_id string, rating double", *zip("abcde", [9.0, 9.0, 8.0, 0.0, -0.0])
    )
    assert rows(rank_by_rating(films_df), "film_id", "pos") == [
        ("a", 1),
        ("b", 1),
        ("c", 3),
        ("d", 4),
        ("e", 4),
    ]


def test_country_chart_attributes_views_to_connection_week(spark, export):
    boundary_times = [
        datetime(2022, 12, 31, 23, 59, 59),
        datetime(2023, 1, 1),
        datetime(2023, 1, 7, 23, 59, 59),
    ]
    add_views(export, *boundary_times, datetime(2023, 1, 8), datetime(2024, 1, 7))
    assert rows(chart_country(spark, export.path, week=date(2023, 1, 4))) == [
        ("Aland", "film", 1, 2)
    ]
    assert rows(chart_country(spark, export.path, week=1)) == [("Aland", "film", 1, 3)]


def test_plan_chart_attributes_views_to_current_plan_or_every_payment(spark, export):
    add_views(export, datetime(2024, 3, 25))
    export.add(
        "payments",
        {"paid_on": date(2023, 1, 1), "plan_name": "wisp"},
        {"paid_on": date(2023, 2, 1), "plan_name": "halo"},
        {"paid_on": date(2023, 3, 1), "plan_name": "retired", "resolution": None},
    )
    assert rows(chart_plan(spark, export.path), "plan_name", "n_views") == [("halo", 1)]
    all_plans_df = chart_plan(spark, export.path, every_payment=True)
    assert rows(all_plans_df, "plan_name", "n_views") == [("halo", 1), ("wisp", 1)]


def test_refresh_overwrites_previous_charts(spark, data, output):
    refresh_charts(spark, data, output, date(2023, 6, 1))
    assert_matches_sql(refresh_charts(spark, data, output), data, charts_sql.ALL_CHARTS)


def test_chart_history_rebuild_is_idempotent(spark, data, output):
    chart_history(spark, data, output)
    assert_matches_sql(
        chart_history(spark, data, output), data, charts_sql.CHART_HISTORY
    )
