"""Remove duplicate passages using seed-and-extend with winnowed anchors (Schleimer, Wilkerson and Aiken, 2003).

Each window of words selects its minimum-hash n-gram as its anchor. Identical windows select the same anchor and
adjacent windows usually share one, so indexing about one position in twelve is enough to find every duplicate:

1. Anchors that occur more than once become seeds.
2. Each seed is expanded to its context, the words of the windows that selected it.
3. Contexts are grouped by anchor, and all matches are extended left and right at once by refining equivalence
   classes. This avoids enumerating pairs.
4. Skewed anchors are salted across several tasks, whose distinct windows are then compared.

Hashes only generate candidates; matches are verified against the actual words.
"""

from collections import defaultdict
from functools import partial
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.llm.arrays import (
    as_bytes,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    span_hashes,
)
from reelworks.llm.batches import Batches, map_chunks
from reelworks.llm.corpus import select_keyed_texts, get_column_type
from reelworks.operators.relational import join_skew_aware, with_group_totals
from reelworks.sources.scratch import materialize, release

WINDOW_WORDS = 35
SEEDS_PER_SPLIT = 1000


class WinnowingConfig(NamedTuple):
    """Window and anchor lengths, in words."""

    window: int
    anchor: int

    @property
    def flank(self) -> int:
        """Number of words in a window outside its anchor."""
        return self.window - self.anchor


def remove_repeated_spans(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    seeds_per_share: int = SEEDS_PER_SPLIT,
) -> DataFrame:
    """Remove every sequence of ``window_words`` words that also occurs at another position in any document.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``repeats`` (maximal half-open ranges of word indices) and ``text``
    (the remaining words joined by spaces). Every occurrence is removed, including the first. Words are split on ASCII
    whitespace and compared exactly. Rows with the same id and text are deduplicated into one document.
    ``seeds_per_share`` is the target number of anchor occurrences per salt bucket and does not affect the result.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    winnowing = WinnowingConfig(window_words, window_words // 3 + 1)
    texts = select_keyed_texts(docs)
    key_field = f"key {get_column_type(texts, 'key')}"
    unique_texts = texts.dropDuplicates(["key"])

    anchor_schema = f"{key_field}, anchor long, position int, left int, right int"
    anchors = materialize(
        map_chunks(texts, partial(_select_anchors, winnowing), anchor_schema)
    )
    seeds = materialize(
        with_group_totals(anchors, ["anchor"], F.struct("key", "position"), "inner")
    )
    release(anchors)
    seed = F.struct("anchor", "group_size", "position", "left", "right")
    seeded_texts = unique_texts.join(
        seeds.groupBy("key").agg(F.sort_array(F.collect_set(seed)).alias("seeds")),
        "key",
    )

    # The salt depends on a context's first occurrence, so sort the input to keep task retries deterministic.
    contexts = map_chunks(
        seeded_texts.sortWithinPartitions("key"),
        partial(_extract_contexts, winnowing),
        f"anchor long, group_size long, left int, context binary, places array<struct<{key_field}, position int>>",
    )
    salt = F.pmod(
        F.xxhash64(F.get("places", 0)), F.ceil(F.col("group_size") / seeds_per_share)
    )
    matches = materialize(
        contexts.repartition("anchor", salt)
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_extend_partition_matches, winnowing),
            f"{key_field}, start int, end int, window binary",
        )
    )
    release(seeds)

    spans = (
        _confirm_matches(matches)
        .groupBy("key")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )
    result_fields = "n_words long, n_removed long, repeats array<struct<start int, end int>>, text string"
    return map_chunks(
        unique_texts.join(spans, "key", "left"),
        _remove_spans,
        f"doc_id {get_column_type(docs, 'doc_id')}, {result_fields}",
    )


def _confirm_matches(matches: DataFrame) -> DataFrame:
    """Return the spans matched within a batch, plus locally unmatched windows that also occur in another batch."""
    windows = matches.filter("window IS NOT NULL")
    duplicate_windows = windows.groupBy("window").count().filter("count > 1")
    cross_batch_matches = join_skew_aware(
        windows.filter("key IS NOT NULL"), duplicate_windows, ["window"], "left_semi"
    )
    return matches.filter("window IS NULL").unionByName(cross_batch_matches)


def _select_anchors(
    winnowing: WinnowingConfig, chunk: pa.RecordBatch
) -> pa.RecordBatch:
    """Return each anchor with its word ``position`` and how far its windows extend to the ``left`` and ``right``."""
    texts = as_bytes(chunk["text"])
    data = np.frombuffer(b" ".join(texts), np.uint8)
    starts, ends = find_runs((data != 32) & ((data < 9) | (data > 13)))
    word_offsets = np.searchsorted(
        starts, lengths_to_offsets(np.array([len(text) + 1 for text in texts]))
    )

    ngram_starts = np.arange(max(len(starts) - winnowing.anchor + 1, 0))
    hashes = span_hashes(
        span_hashes(data, starts, ends), ngram_starts, ngram_starts + winnowing.anchor
    )
    # Pack the position into the low bits so that ties resolve to the leftmost n-gram.
    rolling_min = (hashes >> np.uint64(33) << np.uint64(32)).view(
        np.int64
    ) | ngram_starts
    covered = 0
    while step := min(covered + 1, winnowing.flank - covered):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        covered = covered + step

    window_starts = concat_ranges(
        word_offsets[:-1], np.maximum(np.diff(word_offsets) - winnowing.window + 1, 0)
    )
    window_anchors = rolling_min[window_starts] & 0xFFFFFFFF
    first = np.flatnonzero(np.diff(window_anchors, prepend=-1))
    last = np.flatnonzero(np.diff(window_anchors, append=-1))
    anchors = window_anchors[first]
    rows = np.searchsorted(word_offsets, anchors, "right") - 1
    return pa.record_batch(
        {
            "key": chunk["key"].take(rows),
            "anchor": hashes[anchors].view(np.int64),
            "position": (anchors - word_offsets[rows]).astype(np.int32),
            "left": (anchors - window_starts[first]).astype(np.int32),
            "right": (window_starts[last] + winnowing.flank - anchors).astype(np.int32),
        }
    )


def _extract_contexts(
    winnowing: WinnowingConfig, chunk: pa.RecordBatch
) -> pa.RecordBatch:
    """Return the distinct seed contexts in a chunk, each with its occurrences in ``places``."""
    words = [text.split() for text in as_bytes(chunk["text"])]
    seeds = chunk["seeds"].flatten()
    rows = np.repeat(np.arange(len(chunk)), chunk["seeds"].value_lengths())
    position, left, right = (
        seeds.field(name).to_numpy() for name in ("position", "left", "right")
    )
    seeds_by_context = defaultdict(list)
    bounds = zip(
        rows.tolist(),
        (position - left).tolist(),
        (position + winnowing.anchor + right).tolist(),
    )
    for seed, (row, start, end) in enumerate(bounds):
        seeds_by_context[b" ".join(words[row][start:end])].append(seed)

    order = np.fromiter(
        (seed for group in seeds_by_context.values() for seed in group), np.int64
    )
    offsets = lengths_to_offsets(
        np.fromiter(map(len, seeds_by_context.values()), np.int64)
    )
    occurrences = pa.StructArray.from_arrays(
        [chunk["key"].take(rows[order]), position[order]], ["key", "position"]
    )
    seed_columns = {
        name: seeds.field(name).take(order[offsets[:-1]])
        for name in ("anchor", "group_size", "left")
    }
    return pa.record_batch(
        seed_columns
        | {
            "context": list(seeds_by_context),
            "places": pa.ListArray.from_arrays(offsets, occurrences),
        }
    )


def _refine_classes(classes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Split equivalence classes so that the members of each class also have equal ``values``."""
    return (
        pa.array(classes.astype(np.int64) << 32 | values)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _extend_classes(classes: np.ndarray, words: np.ndarray) -> list[np.ndarray]:
    """Return the contexts' equivalence classes after each additional word, starting with the initial classes."""
    levels = [classes]
    for next_words in words:
        levels.append(_refine_classes(levels[-1], next_words))
    return levels


def _extend_partition_matches(winnowing: WinnowingConfig, batches: Batches) -> Batches:
    for batch in batches:
        yield from _extend_matches(winnowing, batch)


def _extend_matches(winnowing: WinnowingConfig, batch: pa.RecordBatch) -> Batches:
    """Yield each context's widest matching span, plus the windows that must be compared across batches.

    A window that already has a local match gets a null key, since it is only needed as a match for other windows.
    """
    flank, n_contexts = winnowing.flank, len(batch)
    contexts = pc.split_pattern(batch["context"], b" ")
    words = contexts.flatten()
    lengths = contexts.value_lengths().to_numpy()
    left = batch["left"].to_numpy()
    # One column per context, aligned on the anchor and padded with 0.
    aligned = np.zeros((winnowing.window + flank, n_contexts), np.int32)
    word_ids = words.dictionary_encode().indices.to_numpy() + 1
    aligned[
        concat_ranges(flank - left, lengths), np.repeat(np.arange(n_contexts), lengths)
    ] = word_ids

    occurrences = batch["places"].flatten()
    counts = batch["places"].value_lengths().to_numpy()
    keys = occurrences.field("key")
    positions = occurrences.field("position").to_numpy()
    occurrence_offsets = lengths_to_offsets(counts)[:-1]
    anchors = batch["anchor"].dictionary_encode().indices.to_numpy()
    is_partial_group = (
        np.bincount(anchors, counts)[anchors] < batch["group_size"].to_numpy()
    )
    anchor_offsets = lengths_to_offsets(lengths)[:-1] + left

    seed_classes = _extend_classes(anchors, aligned[flank : winnowing.window])[-1]
    left_classes = _extend_classes(seed_classes, aligned[:flank][::-1])
    right_classes = _extend_classes(seed_classes, aligned[winnowing.window :])
    matched = np.zeros((flank + 1, n_contexts), bool)
    for n_left in range(flank + 1):
        in_bounds = (aligned[flank - n_left] > 0) & (aligned[-1 - n_left] > 0)
        classes = _refine_classes(left_classes[n_left], right_classes[flank - n_left])
        matched[n_left] = in_bounds & (np.bincount(classes, counts)[classes] > 1)

        rows = np.flatnonzero(in_bounds & is_partial_group)
        if len(rows := rows[np.unique(classes[rows], return_index=True)[1]]):
            sizes = np.full(len(rows), winnowing.window)
            windows = pa.ListArray.from_arrays(
                lengths_to_offsets(sizes),
                words.take(concat_ranges(anchor_offsets[rows] - n_left, sizes)),
            )
            window_keys = keys.take(
                pa.array(occurrence_offsets[rows], mask=matched[n_left, rows])
            )
            starts = positions[occurrence_offsets[rows]] - n_left
            yield _matches(
                window_keys,
                starts,
                starts + winnowing.window,
                pc.binary_join(windows, pa.scalar(b" ")),
            )

    rows = np.flatnonzero(matched.any(axis=0))
    match_indices = concat_ranges(occurrence_offsets[rows], counts[rows])
    rows = np.repeat(rows, counts[rows])
    starts = positions[match_indices] - (flank - matched[::-1].argmax(axis=0))[rows]
    ends = positions[match_indices] - matched.argmax(axis=0)[rows] + winnowing.window
    yield _matches(
        keys.take(match_indices),
        starts,
        ends,
        pa.nulls(len(match_indices), pa.binary()),
    )


def _matches(
    keys: pa.Array, starts: np.ndarray, ends: np.ndarray, windows: pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "key": keys,
            "start": starts.astype(np.int32),
            "end": ends.astype(np.int32),
            "window": windows,
        }
    )


def _remove_spans(chunk: pa.RecordBatch) -> pa.RecordBatch:
    """Merge each document's spans and remove the words they cover."""
    words = [text.split() for text in as_bytes(chunk["text"])]
    n_words = np.fromiter(map(len, words), np.int64)
    # Pad each document by one position so that spans in adjacent documents do not merge.
    offsets = lengths_to_offsets(n_words + 1)
    spans = chunk["spans"].flatten()
    base_offsets = np.repeat(offsets[:-1], chunk["spans"].value_lengths().fill_null(0))
    start_counts, end_counts = (
        np.bincount(bound.to_numpy() + base_offsets, minlength=offsets[-1])
        for bound in spans.flatten()
    )
    remove_mask = np.cumsum(start_counts - end_counts) > 0

    starts, ends = find_runs(remove_mask)
    repeat_offsets = np.searchsorted(starts, offsets)
    base_offsets = np.repeat(offsets[:-1], np.diff(repeat_offsets))
    bounds = [(bound - base_offsets).astype(np.int32) for bound in (starts, ends)]
    keep_mask = memoryview(~remove_mask)
    deduped_texts = [
        b" ".join(compress(doc_words, keep_mask[start:]))
        for doc_words, start in zip(words, offsets.tolist())
    ]
    return pa.record_batch(
        {
            "doc_id": chunk["key"].field("doc_id"),
            "n_words": n_words,
            "n_removed": np.add.reduceat(remove_mask, offsets[:-1], dtype=np.int64),
            "repeats": pa.ListArray.from_arrays(
                repeat_offsets, pa.StructArray.from_arrays(bounds, ["start", "end"])
            ),
            "text": pa.array(deduped_texts, pa.binary()).view(pa.string()),
        }
    )
