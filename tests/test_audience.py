import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, datetime, timedelta
from fractions import Fraction
from itertools import combinations

import pytest

from reelworks.operators import audience
from reelworks.operators.intervals import (
    to_sessions,
    merge_sessions,
    find_shared_accounts,
)
from reelworks.operators.similarity import find_similar_films
from reelworks.plans import audience_sql
from reelworks.plans.audience import (
    approx_retention_quantiles,
    approx_unique_viewers,
    audience_report,
)
from reelworks.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql, assert_same_rows, query, rows
from tests.metrics import count_shuffled_rows
from tests.samples import minutes_after_noon, create_df, table


@pytest.mark.parametrize(("wrap", "month"), [(False, 4), (True, 12)])
def test_season_crosses_year_boundary_only_when_wrap_is_enabled(spark, wrap, month):
    timestamps = [datetime(2023, 12, day) for day in range(1, 6)] + [
        datetime(2020, 4, 1)
    ]
    viewings_df = table("viewings", *({"view_ts": ts} for ts in timestamps))
    extremes_df = audience.activity_extremes(viewings_df, date(2024, 1, 15), wrap)
    assert dict(rows(extremes_df, "metric", "bucket"))["busiest_month"] == month


def test_retention_is_uncapped_and_unmeasured_films_rank_last(spark):
    durations = {"long": 120, "open": 120, "no_length": 0}
    films_df = table(
        "films",
        *(
            {"film_id": name, "duration": minutes}
            for name, minutes in durations.items()
        ),
    )
    files_df = table(
        "film_files", *({"file_id": name, "film_id": name} for name in durations)
    )
    viewings_df = table(
        "viewings",
        {
            "file_id": "long",
            "view_ts": minutes_after_noon(0),
            "view_end": minutes_after_noon(180.9),
        },
        {
            "file_id": "long",
            "view_ts": minutes_after_noon(1),
            "view_end": minutes_after_noon(0),
        },
        {"file_id": "open", "view_ts": minutes_after_noon(2)},
        {
            "file_id": "no_length",
            "view_ts": minutes_after_noon(3),
            "view_end": minutes_after_noon(9),
        },
    )
    retention_df = audience.compute_film_retention(viewings_df, files_df, films_df)
    assert rows(retention_df) == [
        ("long", 2, 1, 142.5),
        ("no_length", 1, 0, None),
        ("open", 1, 0, None),
    ]
    assert rows(
        audience.get_retention_extremes(retention_df, k=1), "metric", "film_id"
    ) == [
        ("highest_retention", "long"),
        ("lowest_retention", "no_length"),
    ]


def test_reports_are_stored_per_run_date(spark, data, output):
    audience_report(spark, data, output, date(2023, 12, 30))
    assert_matches_sql(
        audience_report(spark, data, output), data, audience_sql.AUDIENCE_REPORT
    )
    reports_df = Warehouse(spark, data, output)["audience_reports"]
    assert rows(reports_df.groupBy("run_date").count()) == [
        (date(2023, 12, 30), 46),
        (date(2024, 3, 30), 46),
    ]


def test_approx_unique_viewers_is_within_tolerance(spark, data):
    exact = {
        (row["film_id"], row["week_start"]): row
        for row in query(data, audience_sql.EXACT_UNIQUE_VIEWERS)
    }
    estimates = {
        (row.film_id, row.week_start): row
        for row in approx_unique_viewers(spark, data).collect()
    }
    assert estimates.keys() == exact.keys()
    for key, estimate in estimates.items():
        assert estimate.n_views == exact[key]["n_views"]
        assert estimate.n_viewers == pytest.approx(exact[key]["n_viewers"], rel=0.03)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data):
    observed = defaultdict(list)
    for row in query(
        data,
        f"FROM ({audience_sql.VIEW_RETENTION}) WHERE retention IS NOT NULL ORDER BY retention",
    ):
        observed[row["film_id"]].append(row["retention"])
    actual = approx_retention_quantiles(spark, data).collect()
    assert {row.film_id: row.n_measured for row in actual} == {
        film: len(values) for film, values in observed.items()
    }
    for film_id, n, *estimates in actual:
        for quantile, estimate in zip([0.1, 0.5, 0.9], estimates):
            ranks = range(
                bisect_left(observed[film_id], estimate) + 1,
                bisect_right(observed[film_id], estimate) + 1,
            )
            assert min(abs(rank - quantile * n) for rank in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("threshold", [Fraction(3, 10), Fraction(1, 2)])
def test_similar_films_match_brute_force(spark, threshold):
    rng = random.Random(3)
    viewers_by_film = {
        f"f{i}": {
            "venue",
            *(f"u{rng.randrange(25)}" for _ in range(rng.choice([2, 5, 8, 15, 40]))),
        }
        for i in range(70)
    }
    pairs = [(film, user) for film, users in viewers_by_film.items() for user in users]
    expected = [
        (film_a, film_b, len(a & b) / len(a | b), len(a), len(b))
        for (film_a, a), (film_b, b) in combinations(sorted(viewers_by_film.items()), 2)
        if min(len(a), len(b)) >= 5 and Fraction(len(a & b), len(a | b)) >= threshold
    ]
    actual_df = find_similar_films(
        create_df("film_id string, user_id string", *pairs, *pairs[:50]), threshold
    )
    assert_same_rows(actual_df.collect(), expected)


def test_shared_accounts_match_brute_force(spark):
    rng = random.Random(5)
    views = []
    for _ in range(400):
        start = datetime(2023, 1, 1) + timedelta(days=10 * rng.randrange(40))
        end = rng.choice(
            [
                None,
                *(
                    start + timedelta(days=days)
                    for days in (-10, 0, 10, 10, 10, 20, 90)
                ),
            ]
        )
        views.append(
            (f"u{rng.randrange(30)}", rng.choice([None, *"AABBC"]), start, end)
        )

    valid_views = [view for view in views if view[1] and view[3] and view[3] > view[2]]
    expected = []
    for user in {view[0] for view in valid_views}:
        user_views = [view[1:] for view in valid_views if view[0] == user]
        overlap_starts = [
            [
                max(start, other[1])
                for other in user_views
                if other[0] != country and other[1] < end and start < other[2]
            ]
            for country, start, end in user_views
        ]
        if any(overlap_starts):
            expected.append(
                (
                    user,
                    len(user_views),
                    sum(map(bool, overlap_starts)),
                    min(map(min, filter(None, overlap_starts))),
                )
            )

    facts_df = create_df(
        "user_id string, country string, view_ts timestamp_ntz, view_end timestamp_ntz",
        *views,
    )
    assert rows(
        find_shared_accounts(facts_df, create_df("country string", *zip("ABC")))
    ) == sorted(expected)


def test_session_times_out_30_minutes_after_latest_view_end(spark):
    week_minutes = 7 * 24 * 60
    intervals = [
        (0, 10),
        (40, None),
        (70, 60),
        (100.5, 8 * week_minutes),
        (200, 210),
        (8 * week_minutes + 30, None),
        (9 * week_minutes, None),
    ]
    viewings_df = table(
        "viewings",
        *(
            {
                "view_ts": minutes_after_noon(start),
                "view_end": end and minutes_after_noon(end),
            }
            for start, end in intervals
        ),
    )
    assert rows(merge_sessions(to_sessions(viewings_df))) == [
        ("device", minutes_after_noon(0), minutes_after_noon(70), 3),
        (
            "device",
            minutes_after_noon(100.5),
            minutes_after_noon(8 * week_minutes + 30),
            3,
        ),
        (
            "device",
            minutes_after_noon(9 * week_minutes),
            minutes_after_noon(9 * week_minutes),
            1,
        ),
    ]


def test_cube_does_not_shuffle_per_viewer_subtotals(spark):
    facts_df = spark.range(1000).selectExpr(
        "TIMESTAMP_NTZ '2024-03-30' AS view_ts", "string(id) user_id", "'A' country"
    )
    cube_df = audience.build_audience_cube(facts_df)
    assert rows(cube_df, "n_views", "n_viewers") == [(1000, 1000)] * 16
    assert count_shuffled_rows(cube_df, "user_id") <= 2000
