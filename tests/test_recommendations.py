import math
import random
import re
from collections import Counter
from datetime import date

import pytest

from reelworks.operators import recommend as recommender
from reelworks.operators import tastes as taste_operators
from reelworks.operators.recommend import get_user_recommendations, recommend
from reelworks.operators.relational import MAX_GROUP_LIMIT
from reelworks.operators.tastes import compute_favourites, film_profiles, score_pairs
from reelworks.plans import delivery_sql, recommendations_sql
from reelworks.plans.audience import view_facts
from reelworks.plans.delivery import prefetch_gain, refresh_cache
from reelworks.plans.recommendations import (
    incremental_recommendations,
    refresh_recommendations,
    show_recommendations,
    user_tastes,
)
from reelworks.session import overridden
from reelworks.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql, rows
from tests.metrics import NO_BROADCAST_CONF, count_shuffled_rows
from tests.samples import minutes_after_noon, cast, create_df, table

WATCHED_SCHEMA = "user_id string, film_id string, n_views bigint"


def generate_random_dataset(
    seed: int, n_films: int
) -> tuple[list[dict], dict[str, Counter]]:
    """Generate films with tied ratings and duplicate, skewed traits, plus view counts for typical and edge-case users."""
    rng = random.Random(seed)

    def sample_skewed_id(prefix: str, n_values: int) -> str:
        return f"{prefix}{int(n_values * rng.random() ** 3)}"

    films = [
        {
            "film_id": f"f{i}",
            "rating": rng.choice([0.0, 6.01, 7.0, 7.5, 7.5, 8.0, 8.7, 10.0]),
            "genres": [sample_skewed_id("g:", 6) for _ in range(rng.randrange(5))],
            "actors": cast(
                *(sample_skewed_id("p", n_films // 3) for _ in range(rng.randrange(7)))
            ),
            "director_id": rng.choice(
                [None, sample_skewed_id("p", 12), sample_skewed_id("p", 12)]
            ),
        }
        for i in range(n_films)
    ]
    film_ids = [film["film_id"] for film in films]
    views = {
        f"u{i}": Counter(rng.choices(film_ids, k=rng.choice([1, 2, 5, 30])))
        for i in range(40)
    }
    best_rated = [film["film_id"] for film in films if film["rating"] > 8]
    edge_cases = {
        "none": [],
        "all": film_ids,
        "nearly_all": film_ids[3:],
        "best_rated": best_rated,
    }
    return films, views | {
        user_id: Counter(watched_ids) for user_id, watched_ids in edge_cases.items()
    }


def recommend_brute_force(films: list[dict], views: dict[str, Counter]) -> list[tuple]:
    def get_traits(film: dict) -> set[tuple[str, str]]:
        people = {("actor", actor["actor_id"]) for actor in film["actors"]} | {
            ("director", film["director_id"])
        }
        return {("genre", genre) for genre in film["genres"]} | people - {
            ("director", None)
        }

    recommendations = []
    for user_id, view_counts in views.items():
        trait_counts = Counter()
        for film in films:
            trait_counts += dict.fromkeys(
                get_traits(film), view_counts[film["film_id"]]
            )
        ranked_traits = sorted(
            trait_counts, key=lambda trait: (-trait_counts[trait], trait)
        )
        points = Counter()
        for kind, weights in {
            "genre": [100, 85, 70],
            "actor": [25] * 5,
            "director": [35] * 3,
        }.items():
            points.update(
                dict(
                    zip((trait for trait in ranked_traits if trait[0] == kind), weights)
                )
            )
        scores = [
            (
                -math.floor(round(50 * film["rating"], 6) + 0.5)
                - sum(points[t] for t in get_traits(film)),
                film["film_id"],
            )
            for film in films
            if film["genres"] and film["film_id"] not in view_counts
        ]
        recommendations += [
            (user_id, film_id, pos + 1, -score)
            for pos, (score, film_id) in enumerate(sorted(scores)[:5])
        ]
    return sorted(recommendations)


@pytest.mark.parametrize(
    ("n_films", "max_rare_films"),
    [(90, 0), (90, 10), (90, 1000), (MAX_GROUP_LIMIT + 100, 128)],
    ids=["all common", "mixed", "all rare", "long histories"],
)
def test_lists_equal_brute_force(spark, n_films, max_rare_films):
    film_rows, views = generate_random_dataset(max_rare_films, n_films)
    catalogue = film_profiles(table("films", *film_rows))
    users = create_df("user_id string", *zip(views))
    watched = create_df(
        WATCHED_SCHEMA,
        *(
            (user_id, film_id, n)
            for user_id, counts in views.items()
            for film_id, n in counts.items()
        ),
    )
    result = recommend(
        users,
        watched,
        compute_favourites(watched, catalogue),
        catalogue,
        max_rare_films=max_rare_films,
    )
    assert rows(result) == recommend_brute_force(film_rows, views)


def test_a_film_that_needs_all_its_rare_favourites_to_win_by_a_point_is_found(spark):
    films = [
        {
            "film_id": "seen",
            "rating": 1.0,
            "actors": cast("ann", "bob", "cy"),
            "director_id": "dee",
        },
        {
            "film_id": "all",
            "rating": 6.82,
            "actors": cast("ann", "bob", "cy"),
            "director_id": "dee",
        },
        {
            "film_id": "later",
            "rating": 8.02,
            "actors": cast("bob", "cy", "other"),
            "director_id": None,
        },
        *({"film_id": f"top{i}", "rating": 9.0, "director_id": None} for i in range(6)),
    ]
    catalogue = film_profiles(
        table("films", *(film | {"genres": ["noir", "road", "war"]} for film in films))
    )
    users = create_df("user_id string", ("user",))
    watched = create_df(WATCHED_SCHEMA, ("user", "seen", 1))
    result = recommend(
        users,
        watched,
        compute_favourites(watched, catalogue),
        catalogue,
        k=3,
        max_rare_films=3,
    )
    assert rows(result, "pos", "film_id", "score") == [
        (1, "all", 706),
        (2, "later", 706),
        (3, "top0", 705),
    ]


def test_finds_large_cast_films_via_multiple_rare_favourites(spark, monkeypatch):
    monkeypatch.setattr(recommender, "MAX_PAIRED_TRAITS", 3)
    test_lists_equal_brute_force(spark, 90, 20)


def test_candidates_per_user_stay_bounded_when_catalogue_grows_tenfold(
    spark, monkeypatch
):
    def count_candidates_per_user(n_films: int) -> float:
        # Worst case: each actor's film count is close to the maximum for a rare trait.
        rng = random.Random(0)
        n_actors = 3 * math.isqrt(n_films)
        films = [
            {
                "film_id": f"f{i}",
                "rating": min(round(rng.gauss(6.5, 1.3), 1), 10),
                "director_id": f"d{i % n_actors}",
            }
            | {"genres": rng.sample("abcdefghijkl", rng.randint(1, 3))}
            | {"actors": cast(*map(str, rng.sample(range(n_actors), 4)))}
            for i in range(n_films)
        ]
        watched_rows = (
            (f"u{i}", film["film_id"], 1)
            for i in range(100)
            for film in rng.sample(films, 8)
        )
        catalogue = film_profiles(table("films", *films))
        watched = create_df(WATCHED_SCHEMA, *watched_rows)
        recommend(
            watched.select("user_id").distinct(),
            watched,
            compute_favourites(watched, catalogue),
            catalogue,
        )
        return candidate_dfs.pop().count() / 100

    candidate_dfs = []
    original_fn = recommender._read_to_threshold
    monkeypatch.setattr(
        recommender,
        "_read_to_threshold",
        lambda *args: candidate_dfs.append(original_fn(*args)) or candidate_dfs[-1],
    )
    assert count_candidates_per_user(20_000) < 1.25 * count_candidates_per_user(2_000)


def test_score_pairs_matches_hand_calculated_scores(spark):
    films = table(
        "films",
        {
            "film_id": "often",
            "genres": ["noir"],
            "actors": cast("ann"),
            "director_id": "dee",
        },
        {
            "film_id": "twice",
            "genres": ["war"],
            "actors": cast("bob"),
            "director_id": None,
        },
        {"film_id": "once", "genres": ["road"], "director_id": None},
        {
            "film_id": "new",
            "genres": ["road", "noir", "noir"],
            "actors": cast("ann", "bob", "ann", "cy"),
        }
        | {"director_id": "dee", "rating": 8.0},
    )
    catalogue = film_profiles(films)
    watched = create_df(
        WATCHED_SCHEMA, ("user", "often", 3), ("user", "twice", 2), ("user", "once", 1)
    )
    pairs = create_df(
        "user_id string, film_id string", ("user", "new"), ("newcomer", "new")
    )
    assert rows(
        score_pairs(pairs, compute_favourites(watched, catalogue), catalogue)
    ) == [
        ("newcomer", "new", 0, 0, 0, 400, 400),
        ("user", "new", 170, 50, 35, 400, 655),
    ]


def test_lookup_distinguishes_empty_recommendations_from_unknown_users(spark):
    stored = create_df(
        "user_id string, film_id string, score int",
        ("a", "film", 7),
        ("gone", "film", 7),
    )
    requested_users = create_df(
        "user_id string", ("a",), ("a",), ("b",), ("gone",), (None,)
    )
    result = get_user_recommendations(
        stored, create_df("user_id string", ("a",), ("b",), ("c",)), requested_users
    )
    assert rows(result) == [
        ("a", "film", 7, "ok"),
        ("b", None, None, "empty"),
        ("gone", None, None, "unknown_user"),
    ]


def test_lookups_and_cache_refresh_reuse_stored_recommendations(spark, data, output):
    assert_matches_sql(
        refresh_recommendations(spark, data, output),
        data,
        recommendations_sql.RECOMMENDATIONS,
    )
    folders = Warehouse(spark, data, output).folders("recommendations")

    assert_matches_sql(
        show_recommendations(spark, data, output),
        data,
        recommendations_sql.SHOW_RECOMMENDATIONS,
    )
    assert_matches_sql(
        prefetch_gain(spark, data, output), data, delivery_sql.PREFETCH_GAIN
    )
    new_entries = refresh_cache(spark, data, output)
    assert_matches_sql(new_entries, data, delivery_sql.REFRESH_CACHE)

    warehouse = Warehouse(spark, data, output)
    initial_cache = Warehouse(spark, data)["server_cache"]
    assert rows(warehouse["server_cache"]) == rows(
        initial_cache.unionByName(new_entries.drop("n_users"))
    )
    assert warehouse.folders("recommendations") == folders
    assert refresh_cache(spark, data, output).count() == 0


def test_incremental_update_matches_full_refresh(spark, data, output):
    changes = incremental_recommendations(spark, data, output)
    assert_matches_sql(changes, data, recommendations_sql.INCREMENTAL_RECOMMENDATIONS)
    assert_matches_sql(
        Warehouse(spark, data, output)["recommendations"],
        data,
        recommendations_sql.RECOMMENDATIONS,
    )


def test_delayed_incremental_update_includes_all_views_since_last_refresh(
    spark, export, output
):
    export.add("films", {}, {"film_id": "other"})
    for table_name in ("film_files", "subscribers", "connections"):
        export.add(table_name, {})
    export.add("viewings", {"device_id": "stranger"})
    assert rows(refresh_recommendations(spark, export.path, output), "film_id") == [
        ("film",),
        ("other",),
    ]

    export.add("viewings", {"logged_at": minutes_after_noon(2 * 24 * 60)})
    changes = incremental_recommendations(spark, export.path, output, date(2024, 4, 8))
    assert rows(changes, "film_id", "change") == [
        ("film", "removed"),
        ("other", "rescored"),
    ]
    stored = Warehouse(spark, export.path, output)["recommendations"]
    assert rows(stored) == rows(refresh_recommendations(spark, export.path))


def test_hot_file_uses_skew_join_and_hot_user_is_limited_before_shuffle(
    spark, export, capsys
):
    film_ids = [f"f{i}" for i in range(3000)]
    export.add(
        "films", *({"film_id": film_id, "director_id": film_id} for film_id in film_ids)
    )
    export.add(
        "film_files",
        *({"file_id": film_id, "film_id": film_id} for film_id in film_ids),
    )
    export.add("subscribers", {})
    connections = [{"conn_ts": minutes_after_noon(i)} for i in range(24_000)]
    export.add("connections", *connections)
    export.add(
        "viewings",
        *(
            conn | {"file_id": film_ids[i % 3000 * (i % 2)]}
            for i, conn in enumerate(connections)
        ),
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with overridden(spark, skew_join_conf):
        facts = view_facts(spark, export.path)
        tastes = user_tastes(spark, export.path)
        assert (
            len(facts.collect()) == 24_000
            and ("user", "director", 1, "f0", 12_000) in tastes.collect()
        )
    facts.explain()
    assert "Join(skew=true) [file_id" in capsys.readouterr().out
    tastes.explain()
    assert re.search(
        r"Exchange hashpartitioning\(user_id.*\n.*WindowGroupLimit.*Partial",
        capsys.readouterr().out,
    )


def test_low_ranked_watched_films_add_no_candidates(spark, monkeypatch):
    films = [
        {"film_id": f"f{i:03}", "rating": 10 - i / 50, "director_id": None}
        for i in range(300)
    ]
    catalogue = film_profiles(table("films", *films))
    users = create_df("user_id string", ("user",))
    watched = create_df(
        WATCHED_SCHEMA,
        *(("user", film["film_id"], 1) for film in [films[1], *films[200:]]),
    )
    candidate_dfs = []
    original_fn = recommender.best_unseen
    monkeypatch.setattr(
        recommender,
        "best_unseen",
        lambda df, *args: candidate_dfs.append(df) or original_fn(df, *args),
    )
    result = recommend(
        users, watched, compute_favourites(watched, catalogue), catalogue
    )
    assert rows(result, "film_id") == [
        ("f000",),
        ("f002",),
        ("f003",),
        ("f004",),
        ("f005",),
    ]
    assert candidate_dfs[0].count() == 6


@pytest.mark.parametrize(("max_niche_films", "max_paired_traits"), [(0, 12), (4, 3)])
def test_lists_equal_brute_force_across_niche_thresholds(
    spark, monkeypatch, max_niche_films, max_paired_traits
):
    monkeypatch.setattr(recommender, "MAX_NICHE_FILMS", max_niche_films)
    monkeypatch.setattr(recommender, "MAX_PAIRED_TRAITS", max_paired_traits)
    test_lists_equal_brute_force(spark, 90, 20)


def test_trait_pair_lookup_finds_film_with_one_point_margin(spark, monkeypatch):
    monkeypatch.setattr(recommender, "MAX_NICHE_FILMS", 0)
    test_a_film_that_needs_all_its_rare_favourites_to_win_by_a_point_is_found(spark)


def run_step_with_identical_histories(monkeypatch, step_name: str):
    """Return a recommender step's output for 100 users who all watched the 20 lowest-rated of 300 films."""
    films = [
        {
            "film_id": f"f{i:03}",
            "rating": 10 - i / 50,
            "actors": cast(f"a{i}"),
            "director_id": f"d{i}",
        }
        for i in range(300)
    ]
    catalogue = film_profiles(table("films", *films))
    watched = create_df(
        WATCHED_SCHEMA,
        *((f"u{i}", film["film_id"], 1) for i in range(100) for film in films[-20:]),
    )
    results = []
    original_fn = getattr(recommender, step_name)
    monkeypatch.setattr(
        recommender,
        step_name,
        lambda *args: results.append(original_fn(*args)) or results[-1],
    )
    recommend(
        watched.select("user_id").distinct(),
        watched,
        compute_favourites(watched, catalogue),
        catalogue,
    )
    return results[0]


def test_trait_pair_lookup_skips_niche_favourites(spark, monkeypatch):
    with overridden(spark, NO_BROADCAST_CONF):
        assert (
            0
            < count_shuffled_rows(
                run_step_with_identical_histories(monkeypatch, "_read_to_threshold"),
                "list",
            )
            <= 8 * 100 + 2 * 300
        )


def test_users_with_same_common_favourites_share_candidate_lookup(spark, monkeypatch):
    assert (
        run_step_with_identical_histories(monkeypatch, "read_to_depth").count() == 2 * 5
    )


def test_first_incremental_update_reads_catalogue_once(
    spark, export, output, monkeypatch
):
    export.add("films", {}, {"film_id": "other"})
    for table_name in ("film_files", "subscribers", "connections", "viewings"):
        export.add(table_name, {})
    calls = []
    monkeypatch.setattr(
        taste_operators,
        "film_profiles",
        lambda films: calls.append(films) or film_profiles(films),
    )
    changes = incremental_recommendations(spark, export.path, output)
    assert rows(changes, "film_id", "change") == [
        ("film", "removed"),
        ("other", "rescored"),
    ]
    assert len(calls) == 1


def test_depth_calculation_does_not_shuffle_low_ranked_watched_films(
    spark, monkeypatch
):
    with overridden(spark, NO_BROADCAST_CONF):
        user_depths = run_step_with_identical_histories(
            monkeypatch, "_with_least_depth"
        )
        assert rows(user_depths.select("depth").distinct()) == [(5,)]
        assert (
            count_shuffled_rows(
                run_step_with_identical_histories(monkeypatch, "narrowed_to"), "film_id"
            )
            < 100 * 20 / 4
        )
