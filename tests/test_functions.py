from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from reelworks.functions.calendar import (
    minutes_watched,
    week_number,
    week_bounds,
    week_start,
)
from reelworks.functions.geo import distance_km
from tests.compare import rows
from tests.samples import create_df

pytestmark = pytest.mark.usefixtures("spark")


def test_weeks_begin_on_sunday():
    timestamps = [
        datetime(2022, 12, 20, 23, 59) + timedelta(days=days) for days in range(800)
    ]
    weeks = create_df("t timestamp_ntz", *zip(timestamps)).select(
        "t", week_start("t"), week_number("t")
    )
    assert rows(weeks) == [
        (ts, week_bounds(ts.date())[0], int(ts.strftime("%U"))) for ts in timestamps
    ]
    assert week_bounds(date(2024, 3, 30)) == (date(2024, 3, 24), date(2024, 3, 30))


def test_minutes_watched_truncates_and_ignores_daylight_saving():
    start = datetime(2024, 3, 10, 1, 30, 30)
    ends = [
        start + timedelta(hours=2, seconds=59),
        start,
        start - timedelta(seconds=1),
        None,
    ]
    views = create_df(
        "view_ts timestamp_ntz, view_end timestamp_ntz", *((start, end) for end in ends)
    )
    assert [minutes for (minutes,) in views.select(minutes_watched()).collect()] == [
        120,
        0,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("a", "b", "km"),
    [
        ((12.5674, 41.8719), (10.4515, 51.1657), 1045.906),
        ((179.5, 0.0), (-179.5, 0.0), 111.195),
        ((0.0, 0.0), (180.0, 0.0), 20015.043),
        ((7.0, 7.0), (7.0, 7.0), 0.0),
    ],
)
def test_great_circle_distance(a, b, km):
    points = create_df(
        "a struct<lon:double,lat:double>, b struct<lon:double,lat:double>", (a, b)
    )
    assert points.select(distance_km(F.col("a"), F.col("b"))).first()[
        0
    ] == pytest.approx(km, abs=1e-3)
