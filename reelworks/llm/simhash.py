"""Detect near duplicates with SimHash (Charikar, 2002), linking fingerprints within a small Hamming distance.

Fingerprints are deduplicated first, so exact copies add no search cost. The upper levels of vantage-point trees assign
them to overlapping shards, and the lower levels run an exact search for close pairs within each shard. Instead of all
pairs, a shard emits at most one edge per fingerprint, which preserves the connected components.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.llm.arrays import as_bytes
from reelworks.llm.batches import Batches, map_texts, pieces
from reelworks.llm.corpus import document_key, drop_documents
from reelworks.llm.vantage_tree import (
    HALF_MASKS,
    ShardTree,
    find_close_pairs,
    get_split_metrics,
)
from reelworks.operators.graphs import find_connected_components
from reelworks.operators.relational import (
    join_skew_aware,
    get_shuffle_partitions,
    with_group_totals,
)
from reelworks.sources.scratch import materialize, materialize_with_metrics

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# The target shard size is the number of fingerprints per shuffle partition, clamped to these bounds.
MIN_SHARD, MAX_SHARD = 2_000, 1_000_000
# Fingerprints sampled per shard to build the upper tree levels. The total is capped at roughly MAX_SAMPLE_SIZE.
SAMPLES_PER_SHARD = 64
MAX_SAMPLE_SIZE = 4_000_000


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a long: the bits that are set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. A text shorter than a shingle is treated as one shingle.
    Null texts and texts with no words get fingerprint 0. Very long texts are processed in chunks, with the same result.
    """
    return map_texts(text, partial(_compute_fingerprints, shingle_words), "long")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each ``doc_id`` with its ``fingerprint`` and its connected component's ``component_id`` and ``group_size``.

    ``component_id`` is the smallest id in the group, and is null only if all ids in the group are null. Rows with the
    same id and text are deduplicated.
    """
    groups = _find_duplicate_groups(docs, shingle_words, max_distance)
    return groups.selectExpr(
        "key.doc_id", "fingerprint", "keeper.doc_id AS component_id", "group_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each group, with its columns unchanged. A hash of the text breaks ties."""
    duplicates = _find_duplicate_groups(docs, shingle_words, max_distance).filter(
        "key <> keeper"
    )
    return drop_documents(docs, duplicates)


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges from ``node`` to a smaller ``parent`` that form the same connected components as all close pairs."""
    distinct_df, metrics = materialize_with_metrics(
        fingerprints.select("fingerprint").distinct(), n=F.count("*")
    )
    shard_size = min(
        max(metrics["n"] // get_shuffle_partitions(distinct_df), MIN_SHARD), MAX_SHARD
    )
    fraction = min(
        SAMPLES_PER_SHARD / shard_size, MAX_SAMPLE_SIZE / max(metrics["n"], 1)
    )
    sampled_df = distinct_df.filter(
        F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 40)) < fraction * (1 << 40)
    )
    sample = np.sort(sampled_df.toArrow()["fingerprint"].to_numpy()).view(np.uint64)
    trees = [
        ShardTree(sample, get_split_metrics(half, max_distance), SAMPLES_PER_SHARD)
        for half in range(len(HALF_MASKS))
    ]

    def build_shard_edges(shard: pa.Table) -> pa.Table:
        return _build_spanning_edges(shard, max_distance)

    shards = distinct_df.mapInArrow(
        partial(_assign_shards, trees), "half int, shard int, fingerprint long"
    )
    return shards.groupBy("half", "shard").applyInArrow(
        build_shard_edges, "node long, parent long"
    )


def _find_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints = docs.select(
        document_key(docs).alias("key"),
        fingerprint("text", shingle_words).alias("fingerprint"),
    )
    fingerprints = materialize(fingerprints.distinct())
    roots = find_connected_components(
        link_fingerprints(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    members = materialize(
        join_skew_aware(fingerprints, roots, ["fingerprint"]).withColumn(
            "root", F.coalesce("parent", "fingerprint")
        )
    )
    min_key = F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"]
    return with_group_totals(members, ["root"], "key", keeper=min_key).withColumns(
        {
            "keeper": F.coalesce("keeper", "key"),
            "group_size": F.coalesce("group_size", F.lit(1)),
        }
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    bit_counts = np.zeros((len(texts), 64), np.uint32)
    n_shingles = np.zeros((len(texts), 1), np.uint32)

    def update_bit_counts(row: int, words: list[bytes], shingle_size: int) -> None:
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_size)))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts[row] += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        n_shingles[row] += len(hashes)

    trailing_words = [[]] * len(texts)
    for chunk in pieces(texts):
        for row, text in enumerate(as_bytes(chunk)):
            words = trailing_words[row] + text.lower().split()
            update_bit_counts(row, words, shingle_words)
            trailing_words[row] = words[max(len(words) + 1 - shingle_words, 0) :]
    for row in np.flatnonzero(n_shingles == 0):
        update_bit_counts(row, trailing_words[row], len(trailing_words[row]))
    return pa.array(np.packbits(bit_counts > n_shingles // 2).view(np.int64))


def _assign_shards(trees: list[ShardTree], batches: Batches) -> Batches:
    for batch in batches:
        for half, tree in enumerate(trees):
            shards, members = zip(
                *tree.deal(batch["fingerprint"].to_numpy().view(np.uint64))
            )
            shard = np.repeat(
                np.array(shards, np.int32), [len(points) for points in members]
            )
            points = np.concatenate(members).view(np.int64)
            yield pa.record_batch(
                {
                    "half": np.full_like(shard, half),
                    "shard": shard,
                    "fingerprint": points,
                }
            )


def _build_spanning_edges(shard: pa.Table, max_distance: int) -> pa.Table:
    """Link each fingerprint to the smallest one in its connected component within the shard, using union-find."""
    points = np.sort(shard["fingerprint"].to_numpy())
    parents = np.arange(len(points))
    for a, b in find_close_pairs(
        points.view(np.uint64),
        get_split_metrics(shard["half"][0].as_py(), max_distance),
        max_distance,
    ):
        while len(a):
            a = _find_roots(parents, a)
            b = _find_roots(parents, b)
            a, b = a[a != b], b[a != b]
            np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
    roots = points[_find_roots(parents, np.arange(len(points)))]
    return pa.table({"node": points[points != roots], "parent": roots[points != roots]})


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while ((ancestors := parents[roots]) != roots).any():
        roots = ancestors
    parents[nodes] = roots
    return roots
