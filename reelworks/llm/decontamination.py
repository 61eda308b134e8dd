"""Find approximate matches of benchmark passages in documents by q-gram filtering (Rasmussen, Stoye and Myers, 2006).

By the q-gram lemma, a passage of m characters that occurs with at most k edits shares at least m + 1 - q(k + 1) of its
q-grams with the document, on k + 1 adjacent diagonals. Shared q-grams are counted in overlapping bands of diagonals,
and only the bands that reach this threshold are aligned. The filter has no false negatives.

Texts are normalised by lowercasing and collapsing each run of non-alphanumeric characters to one space. The documents
are scanned once and never shuffled. A small benchmark's index is shipped in the task closure. A large benchmark is
written as shards to the shared scratch folder, and a task probes them sequentially for each group of documents.
"""

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.dataset import dataset
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.llm.arrays import (
    GOLDEN_RATIO_64,
    build_char_table,
    to_code_points,
    delete,
    is_letter,
    to_lowercase,
    concat_ranges,
    from_code_points,
)
from reelworks.llm.batches import Batches, iter_chunks, map_texts, pieces, slice_by_size
from reelworks.llm.corpus import (
    document_key,
    drop_documents,
    select_keyed_texts,
    get_column_type,
)
from reelworks.sources.files import Folder
from reelworks.sources.scratch import (
    materialize,
    materialize_with_metrics,
    temporary_folder,
)

SPACE = ord(" ")
# Padding between texts; never matches a passage character.
PAD_CODE = 0
# Batch size limits for counting q-gram hits and for aligning bands.
HITS_AT_ONCE = 1 << 20
BANDS_PER_BATCH = 1 << 12
# Up to this many slot bits, an index allocates eight times the hash slots it needs.
SPARSE_SLOT_BITS = 22
# Number of document chunks buffered for each pass over the shards.
CHUNKS_PER_GROUP = 64
# Unicode character name prefixes of scripts written without spaces between words.
UNSPACED_SCRIPTS = ("CJK", "HIRAGANA", "KATAKANA", "KHMER", "LAO", "MYANMAR", "THAI")

_IS_WORD_CHAR = build_char_table(
    lambda character: is_letter(character) or character.isdigit(), bool
)


@dataclass(frozen=True)
class MatchConfig:
    """Configuration for passage matching.

    An item is split into passages of ``passage_chars`` with 50% overlap; a shorter item is a single passage. A passage
    matches within an edit distance (insertions, deletions and substitutions) of ``edit_percent`` of its length. Items
    shorter than ``exact_below`` characters must match exactly and on word boundaries, as allowing edits would cause
    false positives. ``passages_per_shard`` limits the index size per task and does not affect the result.
    """

    passage_chars: int = 80
    exact_below: int = 32
    edit_percent: int = 10
    passages_per_shard: int = 20_000

    def __post_init__(self):
        if not (
            0 < self.exact_below <= self.passage_chars and 0 <= self.edit_percent < 100
        ):
            raise ValueError(
                "exact_below must be from 1 to passage_chars, and edit_percent from 0 to 99"
            )

    def budget(self, length: int | np.ndarray) -> int | np.ndarray:
        """Return the maximum edit distance allowed for a passage of this length."""
        return length * self.edit_percent // 100

    @property
    def gram_chars(self) -> int:
        """The largest q for which every match preserves at least one q-gram."""
        return min(
            length // (self.budget(length) + 1)
            for length in range(self.exact_below, self.passage_chars + 1)
        )


DEFAULT_MATCH_CONFIG = MatchConfig()


def find_passages(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = DEFAULT_MATCH_CONFIG
) -> DataFrame:
    """Return ``item_id``, ``item_start``, ``chars``, ``edits`` and ``doc_end`` per ``doc_id`` and matched passage.

    ``benchmark`` has ``item_id`` and ``text``. Offsets are character positions in the normalised texts. If a passage
    occurs more than once, the earliest occurrence with the fewest edits is returned. A passage shared by several items
    is reported under the lowest ``item_id``. Null texts on either side never match, and duplicate rows count once.
    """
    matches = _matches(docs, benchmark, matching)
    return matches.select(
        "key.doc_id", "item_id", "item_start", "chars", "edits", "doc_end"
    )


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = DEFAULT_MATCH_CONFIG
) -> DataFrame:
    """Return ``contaminated``, ``n_passages`` and the best match's ``item_id`` and ``edits`` for each ``doc_id``.

    ``match_chars`` is the length of the longest matched passage, which distinguishes a copied passage from a short
    item that is a common phrase. Rows are deduplicated by ID and text. Ties go to the lowest ``item_id``.
    """
    best_match = F.min(F.struct("edits", "item_id")).alias("best")
    max_chars = F.max("chars").alias("match_chars")
    match_stats = (
        _matches(docs, benchmark, matching)
        .groupBy("key")
        .agg(F.count("*").alias("n_passages"), best_match, max_chars)
    )
    return (
        docs.select(document_key(docs).alias("key"))
        .distinct()
        .join(match_stats, "key", "left")
        .withColumns(
            {
                "contaminated": F.isnotnull("best"),
                "n_passages": F.zeroifnull("n_passages"),
            }
        )
        .select(
            "key.doc_id",
            "contaminated",
            "n_passages",
            "best.item_id",
            "best.edits",
            "match_chars",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = DEFAULT_MATCH_CONFIG
) -> DataFrame:
    """Drop rows that contain a benchmark passage. All other rows, including duplicates, are returned unchanged."""
    return drop_documents(
        docs,
        _matches(docs, benchmark, matching).select("key").distinct(),
        distinct=False,
    )


def _split_passages(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    normalised = map_texts(
        "text", lambda texts: from_code_points(*_normalise(texts, 1)), "string"
    )
    last_start = F.greatest(F.length("text") - matching.passage_chars, F.lit(0))
    starts = F.array_append(
        F.sequence(F.lit(0), last_start, F.lit((matching.passage_chars + 1) // 2)),
        last_start,
    )
    return (
        benchmark.select("item_id", F.trim(normalised).alias("text"))
        .withColumn("item_start", F.explode(starts))
        .withColumn(
            "passage",
            F.substring("text", F.col("item_start") + 1, matching.passage_chars),
        )
        .groupBy("passage")
        .agg(
            F.min(
                F.struct("item_id", "item_start", F.length("passage").alias("chars"))
            ).alias("origin")
        )
        .filter("origin.chars > 0")
    )


def _matches(docs: DataFrame, benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    passages, metrics = materialize_with_metrics(
        _split_passages(benchmark, matching), n=F.count("*")
    )
    texts = select_keyed_texts(docs)
    schema = f"key {get_column_type(texts, 'key')}, origin {get_column_type(passages, 'origin')}, edits int, doc_end long"
    if n_shards := metrics["n"] // matching.passages_per_shard:
        folder = Folder(
            docs.sparkSession, temporary_folder(docs.sparkSession, "benchmark")
        )
        passages.repartition(n_shards + 1, "passage").write.parquet(folder / "shards")
        shards = partial(_load_shards, f"{folder.uri}/shards", matching)
    else:
        shards = partial(iter, [PassageShard(passages.toArrow(), matching)])
    matches = materialize(texts.mapInArrow(partial(_search_shards, shards), schema))
    best_matches = matches.groupBy("key", "origin").agg(
        F.min(F.struct("edits", "doc_end")).alias("best")
    )
    return best_matches.select("key", "origin.*", "best.*")


class PassageIndex:
    """Inverted index of q-gram positions in a set of passages. Hash collisions only add hits, which is harmless."""

    def __init__(self, passages: pa.Array, matching: MatchConfig):
        self.q = matching.gram_chars
        self.longest = matching.passage_chars
        self.max_edits = matching.budget(self.longest)
        # Bands are two cells wide and start at every cell, so any max_edits + 1 adjacent diagonals fit in one band.
        self.cell_bits = max(self.max_edits - 1, 0).bit_length()
        # An alignment can deviate by up to max_edits diagonals on either side of its hits.
        self.width = (2 << self.cell_bits) + 2 * self.max_edits

        codes, starts, ends = to_code_points(passages, self.longest)
        self.lengths = ends - starts
        self.characters = codes[starts + np.arange(self.longest)[:, None]]
        self.budgets = matching.budget(self.lengths)
        self.bounds = self.lengths + 1 - self.q * (self.budgets + 1)

        n_grams = self.lengths - self.q + 1
        min_bits = int(n_grams.sum()).bit_length()
        self.slot_bits = max(min_bits, min(min_bits + 3, SPARSE_SLOT_BITS))
        slots = self._slots(codes)[concat_ranges(starts, n_grams)]
        self.sizes = np.bincount(slots, minlength=1 << self.slot_bits).astype(np.int32)
        self.firsts = np.cumsum(self.sizes, dtype=np.int32) - self.sizes
        # Adding a text position to a posting gives the passage ID in the high bits and the diagonal in the low bits.
        self.postings = (
            (np.repeat(np.arange(len(starts)), n_grams) << 32)
            - concat_ranges(0, n_grams)
        )[np.argsort(slots)]

    def promising_bands(
        self, codes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of passage IDs and starting diagonals for the bands that reach the hit threshold."""
        slots = self._slots(codes)
        positions = np.flatnonzero((self.sizes > 0).take(slots))
        slots = slots[positions]
        sizes = self.sizes[slots]
        for span in slice_by_size(sizes, HITS_AT_ONCE):
            # Extend the slice by one match length so it includes all hits of any match that starts in it.
            span = slice(
                span.start,
                np.searchsorted(
                    positions, positions[span.stop - 1] + self.longest + self.width
                ),
            )
            hits = self.postings[concat_ranges(self.firsts[slots[span]], sizes[span])]
            hits += np.repeat(positions[span], sizes[span])
            cells, counts = np.unique(hits >> self.cell_bits, return_counts=True)
            counts[:-1] += counts[1:] * (np.diff(cells) == 1)
            bands = (
                cells[counts >= self.bounds[cells >> (32 - self.cell_bits)]]
                << self.cell_bits
            )
            for start in range(0, len(bands), BANDS_PER_BATCH):
                batch = bands[start : start + BANDS_PER_BATCH]
                yield batch >> 32, (batch & 0xFFFFFFFF) - self.max_edits

    def align(
        self, codes: np.ndarray, passage_ids: np.ndarray, diagonals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's banded edit distance (exact up to its edit budget) and the alignment's end offset."""
        text = codes.take(
            diagonals + np.arange(self.longest + self.width)[:, None], mode="clip"
        )
        lengths = self.lengths[passage_ids]
        costs, final_costs = np.zeros((2, self.width, len(passage_ids)), np.int16)
        for row, passage_codes in enumerate(self.characters.take(passage_ids, axis=1)):
            deletion_costs = costs[1:] + 1
            costs = costs + (text[row : row + self.width] != passage_codes)
            np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
            for n_inserted in (1 << bit for bit in range(self.max_edits.bit_length())):
                np.minimum(
                    costs[n_inserted:],
                    costs[:-n_inserted] + n_inserted,
                    out=costs[n_inserted:],
                )
            final_costs[:, lengths == row + 1] = costs[:, lengths == row + 1]
        return final_costs.min(axis=0), diagonals + final_costs.argmin(axis=0) + lengths

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(codes) - self.q + 1, np.uint32)
        for offset in range(self.q):
            hashes += codes[offset : offset + len(hashes)]
            hashes *= np.uint32(GOLDEN_RATIO_64 >> 32)
        return (hashes >> np.uint32(32 - self.slot_bits)).astype(np.intp)


class PassageShard:
    """A searchable shard with a q-gram index for long passages and an Aho-Corasick automaton for short ones."""

    def __init__(self, passages: pa.Table, matching: MatchConfig):
        is_long = pc.utf8_length(pc.field("passage")) >= matching.exact_below
        long_passages = passages.filter(is_long)
        short_passages = passages.filter(~is_long)
        self.origins = pa.concat_tables([long_passages, short_passages])[
            "origin"
        ].combine_chunks()
        self.index = PassageIndex(long_passages["passage"].combine_chunks(), matching)
        # Pad between texts so that no band overlaps two of them.
        self.gap = self.index.longest + self.index.width
        self.exact = ahocorasick.Automaton()
        for passage_id, passage in enumerate(
            short_passages["passage"].to_pylist(), len(long_passages)
        ):
            prefix = _word_boundary(passage[0])
            suffix = _word_boundary(passage[-1])
            self.exact.add_word(prefix + passage + suffix, (passage_id, len(suffix)))
        self.exact.make_automaton()

    def search(self, chunk: pa.RecordBatch) -> Batches:
        """Yield the matches in a chunk. Each piece of a long text is prefixed with the tail of the previous piece."""
        tail, offset = "", 0
        for piece in pieces(chunk["text"]):
            codes, starts, ends = _normalise(
                pc.binary_join_element_wise(tail, piece, "") if tail else piece,
                self.gap,
            )
            matches = [
                np.zeros((4, 0), np.int64),
                *self._aligned(codes),
                *self._exact(codes, self.gap + len(tail)),
            ]
            passage_ids, positions, edits, match_ends = np.concatenate(matches, axis=1)
            row_indices = np.searchsorted(starts, positions) - 1
            yield pa.record_batch(
                {
                    "key": chunk["key"].take(row_indices),
                    "origin": self.origins.take(passage_ids),
                    "edits": edits.astype(np.int32),
                    "doc_end": np.minimum(match_ends, ends[row_indices])
                    - starts[row_indices]
                    + offset,
                }
            )
            tail = _codes_to_text(codes[ends[0] - self.gap : ends[0]]).lstrip(" ")
            offset += ends[0] - starts[0] - len(tail)

    def _aligned(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        for passage_ids, diagonals in self.index.promising_bands(codes):
            edits, ends = self.index.align(codes, passage_ids, diagonals)
            yield np.stack([passage_ids, diagonals + self.gap, edits, ends])[
                :, edits <= self.index.budgets[passage_ids]
            ]

    def _exact(self, codes: np.ndarray, after: int) -> Iterator[np.ndarray]:
        hits = self.exact.iter(_codes_to_text(codes)) if len(self.exact) else []
        for batch in batched(
            (
                (passage_id, last + 1 - suffix_len)
                for last, (passage_id, suffix_len) in hits
            ),
            HITS_AT_ONCE,
        ):
            passage_ids, ends = np.array(batch).T
            yield np.stack([passage_ids, ends, np.zeros_like(ends), ends])[
                :, ends > after
            ]


def _word_boundary(character: str) -> str:
    return "" if unicodedata.name(character, "").startswith(UNSPACED_SCRIPTS) else " "


def _codes_to_text(codes: np.ndarray) -> str:
    """Decode normalised code points to a string, replacing padding with spaces."""
    return np.maximum(codes, SPACE).astype("<u4").tobytes().decode("utf-32-le")


def _normalise(texts: pa.Array, gap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    codes, starts, ends = to_code_points(texts, gap)
    in_word = _IS_WORD_CHAR.take(codes, mode="clip")
    codes = (to_lowercase(codes) - SPACE) * in_word + SPACE
    codes[np.append(0, ends)[:, None] + np.arange(gap)] = PAD_CODE
    return delete((codes == SPACE) & ~np.roll(in_word, 1), codes, starts, ends)


def _load_shards(uri: str, matching: MatchConfig) -> Iterator[PassageShard]:
    return (
        PassageShard(fragment.to_table(use_threads=False), matching)
        for fragment in dataset(uri).get_fragments()
    )


def _search_shards(
    shards: Callable[[], Iterable[PassageShard]], batches: Batches
) -> Batches:
    for group in batched(iter_chunks(batches), CHUNKS_PER_GROUP):
        for shard in shards():
            for chunk in group:
                yield from shard.search(chunk)
