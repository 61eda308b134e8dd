"""Evaluate each model on held-out data and test it on minimal inputs."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from reelworks.models import load_forecast, peers, renewal, review_scores, segments
from reelworks.plans import learning
from reelworks.plans.audience_sql import VIEW_FACTS
from reelworks.plans.loading_sql import VALIDATED_REVIEWS
from reelworks.plans.playback_sql import FILE_BITRATES
from tests.compare import assert_matches_sql, assert_same_rows, query, rows
from tests.samples import create_df, table

WATCHED_SCHEMA = "user_id string, film_id string, n_views bigint"
MATCHED_VIEW_FACTS_SQL = f"FROM ({VIEW_FACTS}) SEMI JOIN films USING (film_id) SEMI JOIN subscribers USING (user_id)"


def test_learned_recommendations_are_competitive_with_popularity_baseline(spark, data):
    train_films = defaultdict(set)
    holdout_films = defaultdict(set)
    for view in query(data, MATCHED_VIEW_FACTS_SQL):
        (train_films if view["view_ts"] < datetime(2024, 3, 1) else holdout_films)[
            view["user_id"]
        ].add(view["film_id"])
    viewer_counts = Counter(film for films in train_films.values() for film in films)
    by_popularity = sorted(viewer_counts, key=lambda film: (-viewer_counts[film], film))
    baseline = {
        user: set([film for film in by_popularity if film not in seen][:5])
        for user, seen in train_films.items()
    }

    learned = defaultdict(set)
    for row in learning.learned_recommendations(spark, data).collect():
        learned[row.user_id].add(row.film_id)

    def count_hits(recommendations: dict[str, set]) -> int:
        return sum(
            len(films & holdout_films[user]) for user, films in recommendations.items()
        )

    assert learned.keys() == train_films.keys()
    assert all(
        len(films) == 5 and films <= viewer_counts.keys() - train_films[user]
        for user, films in learned.items()
    )
    assert count_hits(learned) >= 0.9 * count_hits(baseline)
    assert sum(learned[user] != baseline[user] for user in learned) >= 0.6 * len(
        learned
    )


def test_peer_recommendations_return_all_candidates_when_fewer_than_k(spark):
    views = [*(("all", film, 1) for film in "abc"), ("one", "a", 2), ("apart", "z", 1)]
    recommendations = peers.recommend_from_peers(
        create_df(WATCHED_SCHEMA, *views),
        table("films", *({"film_id": film} for film in "abc")),
    )
    assert rows(
        recommendations.filter("user_id <> 'apart'"), "user_id", "pos", "film_id"
    ) == [
        ("all", 1, "z"),
        ("one", 1, "b"),
        ("one", 2, "c"),
        ("one", 3, "z"),
    ]


def test_peer_recommendations_exclude_all_watched_films_in_long_history(spark):
    film_ids = [f"f{i:04}" for i in range(3007)]
    views = [("venue", film_id, 1) for film_id in film_ids[:3000]] + [
        ("guest", film_id, 1) for film_id in film_ids[3000:]
    ]
    views.append(("fan", film_ids[-1], 1))
    recommendations = peers.recommend_from_peers(
        create_df(WATCHED_SCHEMA, *views),
        table("films", *({"film_id": film_id} for film_id in film_ids)),
    )
    expected = [film_ids[-1], *film_ids[3000:3004]]
    assert rows(recommendations.filter("user_id = 'venue'"), "pos", "film_id") == list(
        enumerate(expected, 1)
    )


def test_tuned_weights_improve_auc_over_current_weights(spark, data):
    weights = {
        row.part: row
        for row in learning.tune_recommendation_weights(spark, data).collect()
    }
    current_points = {
        "genre_1": 100,
        "genre_2": 85,
        "genre_3": 70,
        "actor": 25,
        "director": 35,
        "rating": 50,
    }
    assert {part: row.current_points for part, row in weights.items()} == current_points
    assert weights["genre_1"].learned_points > 0
    assert weights["rating"].learned_auc > weights["rating"].current_auc > 0.5


def test_predicted_scores_have_lower_rmse_than_mean_baseline(spark, data):
    predictions = learning.predict_review_scores(spark, data)
    valid_reviews_sql = f"SELECT msg_id, film_id, user_id, score AS actual FROM ({VALIDATED_REVIEWS}) WHERE status = 'ok'"
    assert_matches_sql(predictions.drop("predicted"), data, valid_reviews_sql)
    actual, predicted = np.array(rows(predictions, "actual", "predicted")).T
    assert np.sqrt(np.mean((actual - predicted) ** 2)) < 0.7 * actual.std()


@pytest.mark.parametrize(("scores", "expected"), [([], 5.0), ([8.0, None, 77.0], 8.0)])
def test_cold_start_prediction_falls_back_to_mean_valid_score(spark, scores, expected):
    reviews = table(
        "reviews", *({"user_id": str(score), "score": score} for score in scores)
    )
    pairs = create_df("film_id string, user_id string", ("unknown", "stranger"))
    assert rows(
        review_scores.predict_scores(pairs, reviews, table("films", {})), "predicted"
    ) == [(expected,)]


def test_renewal_probabilities_rank_well_and_are_calibrated(spark, data):
    predictions = learning.predict_renewal(spark, data)
    labels_sql = """SELECT DISTINCT user_id, paid_on,
        EXISTS (FROM payments n WHERE n.user_id = p.user_id AND n.paid_on - p.paid_on BETWEEN 1 AND 45) AS renewed
        FROM payments p WHERE paid_on BETWEEN '2024-01-01' AND '2024-01-31'"""
    assert_matches_sql(predictions.drop("p_renew"), data, labels_sql)
    renewed, p_renew = np.array(rows(predictions, "renewed", "p_renew")).T
    assert np.mean(p_renew[renewed == 1, None] > p_renew[renewed == 0]) > 0.7
    assert p_renew.mean() == pytest.approx(renewed.mean(), abs=0.04)


def test_renewal_features_do_not_leak_data_after_paid_period(spark):
    period_start = datetime(2024, 1, 1)
    payments = table(
        "payments",
        {"user_id": "a"},
        {"user_id": "b"},
        {"user_id": "b", "paid_on": date(2024, 1, 11)},
    )
    connection_days = [("a", 0), ("a", 10), ("b", 0), ("b", 10), ("b", 30)]
    connections = table(
        "connections",
        *(
            {"user_id": user, "conn_ts": period_start + timedelta(days=n)}
            for user, n in connection_days
        ),
    )
    examples = renewal.build_renewal_examples(payments, connections).filter(
        "paid_on = '2024-01-01'"
    )
    a, b = rows(examples, "user_id", "renewed", *renewal.FEATURES)
    assert (a[:2], b[:2]) == (("a", False), ("b", True)) and a[2:] == b[2:]

    untrained_predictions = renewal.predict_renewal(
        payments,
        connections,
        date(2020, 1, 1),
        period_start.date(),
        period_start.date(),
    )
    assert rows(untrained_predictions, "p_renew") == [(0.5,), (0.5,)]


def test_load_forecast_outperforms_seasonal_naive_baseline(spark, data):
    daily_load_sql = f"""SELECT server_id, view_ts::DATE AS day, sum(bitrate) AS load
        FROM (SELECT DISTINCT * FROM viewings) JOIN ({FILE_BITRATES}) USING (file_id) GROUP BY ALL"""
    load = Counter(
        {
            (row["server_id"], row["day"]): row["load"]
            for row in query(data, daily_load_sql)
        }
    )
    forecasts = learning.forecast_server_load(spark, data).collect()
    assert Counter(row.load_date for row in forecasts) == {
        date(2024, 3, 17 + n): 48 for n in range(7)
    }
    assert all(
        row.actual == load[row.server_id, row.load_date] and row.forecast >= 0
        for row in forecasts
    )
    baseline_error = sum(
        abs(row.actual - load[row.server_id, row.load_date - timedelta(days=7)])
        for row in forecasts
    )
    assert (
        sum(abs(row.actual - row.forecast) for row in forecasts) < 0.9 * baseline_error
    )


def test_load_forecast_follows_weekly_pattern_and_ignores_target_week_actuals(spark):
    sunday = date(2024, 3, 17)
    history = [("edge", sunday - timedelta(weeks=weeks), 30) for weeks in (1, 2, 3)]
    load = create_df(
        "server_id string, load_date date, actual bigint",
        *history,
        ("edge", sunday, 999),
    )
    forecasts = load_forecast.forecast_week(
        load, create_df("server_id string", ("edge",), ("idle",)), sunday
    )
    assert forecasts.count() == 14
    assert_same_rows(
        forecasts.filter("forecast > 0").collect(), [("edge", sunday, 999, 30.0)]
    )


def test_segments_cluster_users_with_similar_genre_profiles(spark, data):
    genre_views_sql = f"""SELECT user_id, genre, count(*) AS n
        FROM ({MATCHED_VIEW_FACTS_SQL}) JOIN (SELECT DISTINCT film_id, unnest(genres) AS genre FROM films) USING (film_id)
        GROUP BY ALL"""
    counts = defaultdict(Counter)
    for row in query(data, genre_views_sql):
        counts[row["user_id"]][row["genre"]] = row["n"]
    assignments = learning.taste_segments(spark, data).collect()
    top_genres = {
        user: min(views, key=lambda genre: (-views[genre], genre))
        for user, views in counts.items()
    }
    assert {row.user_id: row.top_genre for row in assignments} == top_genres

    genres = sorted(set().union(*counts.values()))
    views = np.array(
        [[counts[row.user_id][genre] for genre in genres] for row in assignments]
    )
    profiles = views / views.sum(axis=1, keepdims=True)
    labels = np.array([row.segment for row in assignments])
    assert set(labels) == set(range(8))
    distances = np.array(
        [
            ((profiles - profiles[labels == n].mean(axis=0)) ** 2).sum(axis=1)
            for n in range(8)
        ]
    )
    assert np.mean(distances.argmin(axis=0) == labels) > 0.95
    assert (
        np.choose(labels, distances).sum()
        < 0.8 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize(
    ("genres", "expected"),
    [([], []), (["war", "noir"], [("a", 0, "noir"), ("b", 0, "noir")])],
)
def test_identical_profiles_share_a_segment(spark, genres, expected):
    views = [("a", "film", 1), ("b", "film", 9), ("c", "lost", 1)]
    watched = create_df(WATCHED_SCHEMA, *views)
    assert (
        rows(
            segments.segment_users_by_taste(watched, table("films", {"genres": genres}))
        )
        == expected
    )


def test_segments_separate_users_by_rare_genres_at_high_cardinality(spark):
    popular_film = {"film_id": "popular", "genres": [f"g{i}" for i in range(293)]}
    films = table(
        "films",
        popular_film,
        *({"film_id": f"rare{n}", "genres": [f"rare{n}"]} for n in range(7)),
    )
    views = [
        ("venue", "popular", 1000),
        *((f"u{n}", f"rare{n % 7}", 1) for n in range(700)),
    ]
    segment_sizes = (
        segments.segment_users_by_taste(create_df(WATCHED_SCHEMA, *views), films)
        .groupBy("segment", "top_genre")
        .count()
    )
    assert rows(segment_sizes, "segment") == list(zip(range(8))) and rows(
        segment_sizes, "count"
    ) == [(1,), *[(100,)] * 7]
