import string
from collections import Counter

import numpy as np
import pytest
import xxhash

from reelworks.llm import queries, simhash
from reelworks.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from reelworks.llm.vantage_tree import ShardTree, find_close_pairs, get_split_metrics
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    count_rows,
    documents,
    odd_documents,
    generate_text,
    split_on_whitespace,
)
from tests.samples import create_df

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_fingerprint(text: str) -> int:
    words = split_on_whitespace(text.translate(ASCII_LOWERCASE_TABLE))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_close_pairs(
    points: np.ndarray, max_distance: int
) -> set[tuple[int, int]]:
    return {
        (a, b)
        for a, point in enumerate(points)
        for b in np.flatnonzero(
            np.bitwise_count(points ^ point) <= max_distance
        ).tolist()
        if a < b
    }


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted([components[a], components[b]], key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components


def reference_near_duplicate_groups(docs: list[tuple]) -> Counter:
    fingerprints = np.array(
        [reference_fingerprint(text) for _, text in docs], np.uint64
    )
    groups = reference_components(
        range(len(docs)), reference_close_pairs(fingerprints, 3)
    )
    ids = {
        row: {docs[member][0] for member in group} - {None}
        for row, group in groups.items()
    }
    return Counter(
        (
            docs[row][0],
            int(fingerprints[row]),
            min(ids[row], default=None),
            len(groups[row]),
        )
        for row in groups
    )


def clustered_points(n: int) -> np.ndarray:
    """Generate unique 64-bit fingerprints: random points, chains of points a few bits apart, and one dense cluster."""
    rng = np.random.default_rng(n)

    def flip_random_bits(points: np.ndarray, n_bits: int) -> np.ndarray:
        return points ^ np.bitwise_or.reduce(
            np.uint64(1) << rng.integers(64, size=(n_bits, n), dtype=np.uint64)
        )

    steps = [rng.integers(2**64, size=n, dtype=np.uint64)]
    for n_bits in (3, 1, 4, 2):
        steps.append(flip_random_bits(steps[-1], n_bits))
    return np.unique(np.concatenate([*steps, flip_random_bits(steps[0][:1], 3)]))


def test_near_duplicates_query_matches_brute_force(spark, data):
    docs = list(
        count_rows(queries.read_table(spark, data, "documents"), "doc_id", "text")
    )
    expected = Counter(
        (doc_id, f"{fingerprint:016x}", *rest)
        for doc_id, fingerprint, *rest in reference_near_duplicate_groups(docs)
    )
    assert count_rows(queries.near_duplicates(spark, data)) == expected


@pytest.mark.parametrize("max_distance", [0, 1, 3, 6])
def test_sharded_close_pair_search_matches_brute_force(max_distance):
    points, actual = clustered_points(700), set()
    for half in (0, 1):
        metrics = get_split_metrics(half, max_distance)
        shards = [
            members for _, members in ShardTree(points[::4], metrics, 300).deal(points)
        ]
        assert max(map(len, shards)) < len(points) / 2
        for members in shards:
            indices = np.searchsorted(points, members)
            for a, b in find_close_pairs(members, metrics, max_distance):
                actual.update(zip(indices[a].tolist(), indices[b].tolist()))
    assert actual == reference_close_pairs(points, max_distance)


def test_connected_components_across_shards_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "MAX_SHARD", 400)
    points = clustered_points(1000)
    signed = points.view(np.int64).tolist()
    edges = link_fingerprints(create_df("fingerprint long", *zip(signed * 2))).collect()
    expected = reference_components(
        signed, ((signed[a], signed[b]) for a, b in reference_close_pairs(points, 3))
    )
    assert reference_components(signed, edges) == expected


def test_keeps_one_document_per_near_duplicate_group(spark):
    text = generate_text(1, 3000)
    docs = documents(
        (7, text),
        (3, text.upper() + " more"),
        (None, text),
        (9, generate_text(2, 3000)),
        (11, "one two"),
    )
    assert count_rows(drop_near_duplicates(docs), "doc_id") == Counter(
        [(3,), (9,), (11,)]
    )


def test_handles_edge_case_rows(spark):
    docs = odd_documents()
    actual = Counter(
        (doc_id, fingerprint % 2**64, *rest)
        for doc_id, fingerprint, *rest in near_duplicate_groups(docs).collect()
    )
    assert actual == reference_near_duplicate_groups(EDGE_CASE_DOCUMENTS)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert count_rows(deduplicated_df, "doc_id") == Counter(
        [(1,), (4,), (5,), (6,), (6,), (None,), (-(2**63),)]
    )


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents()).count() == 0
