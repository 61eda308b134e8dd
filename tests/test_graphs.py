import random
from collections import Counter, defaultdict

import pytest

from reelworks.operators.graphs import (
    find_connected_components,
    compute_film_influence,
    build_film_edges,
)
from reelworks.plans import audience, audience_sql
from tests.compare import assert_same_rows, query, rows
from tests.samples import minutes_after_noon, create_df, table


def compute_reference_pagerank(
    films: list[str], edges: list[tuple[str, str, int]], iterations: int
) -> list[tuple]:
    out_weights, in_weights = Counter(), Counter()
    for source, target, weight in edges:
        out_weights[source] += weight
        in_weights[target] += weight
    ranks = dict.fromkeys(films, 1 / len(films))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            films,
            sum(ranks[film] for film in films if not out_weights[film]) / len(films),
        )
        for source, target, weight in edges:
            contributions[target] += ranks[source] * weight / out_weights[source]
        ranks = {film: 0.15 / len(films) + 0.85 * contributions[film] for film in films}
    return [(film, ranks[film], in_weights[film]) for film in films]


def test_influence_matches_reference_pagerank(spark, data):
    films = [row["film_id"] for row in query(data, "SELECT film_id FROM films")]
    edges = [tuple(row.values()) for row in query(data, audience_sql.FILM_LINKS)]
    assert_same_rows(
        audience.film_influence(spark, data).collect(),
        compute_reference_pagerank(films, edges, 15),
    )


@pytest.mark.parametrize("links", [[], [("a", "b", 3), ("a", "c", 1), ("b", "a", 1)]])
def test_dangling_nodes_distribute_influence_to_all_films(spark, links):
    edges = create_df("film_id string, next_film string, weight bigint", *links)
    actual = compute_film_influence(
        edges, create_df("film_id string", *zip("abcd")), steps=3
    )
    assert_same_rows(
        actual.collect(), compute_reference_pagerank(list("abcd"), links, 3)
    )


def test_edges_skip_unknown_films_and_span_months(spark):
    view_order = ["a", "a", "unknown", "b", "a", "b"]
    views = [
        {"view_ts": minutes_after_noon(30_000 * i), "file_id": film}
        for i, film in enumerate(view_order)
    ]
    viewings = table("viewings", *views, *views)
    files = table(
        "film_files", *({"file_id": film, "film_id": film} for film in set(view_order))
    )
    assert rows(
        build_film_edges(viewings, files, create_df("film_id string", ("a",), ("b",)))
    ) == [("a", "b", 2), ("b", "a", 1)]


def test_connected_components_label_long_chains_with_min_node_id(spark):
    shuffled = random.Random(2).sample(range(1000, 1060), 60)
    edges = [
        (max(pair), min(pair))
        for chain in (range(60), shuffled)
        for pair in zip(chain, chain[1:])
    ]
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 1000) for node in range(1001, 1060)
    ]
    assert (
        rows(
            find_connected_components(
                create_df("node int, parent int", *edges, *edges[:9])
            )
        )
        == expected
    )


def test_households_match_reference_connected_components(spark, data):
    user_tokens_sql = """SELECT user_id, 'card ' || card_id AS token FROM payments WHERE card_id IS NOT NULL
        UNION SELECT user_id, 'device ' || device_id FROM connections"""
    groups = {
        row["user_id"]: {row["user_id"]}
        for row in query(data, "SELECT user_id FROM subscribers")
    }
    users_by_token = defaultdict(list)
    for row in query(data, user_tokens_sql):
        if row["user_id"] in groups:
            users_by_token[row["token"]].append(row["user_id"])
    for users in users_by_token.values():
        merged = set().union(*(groups[user] for user in users))
        groups.update(dict.fromkeys(merged, merged))
    expected = [(user, min(group), len(group)) for user, group in groups.items()]
    assert rows(audience.linked_accounts(spark, data)) == sorted(expected)
