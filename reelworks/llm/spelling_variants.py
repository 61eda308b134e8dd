"""Group misspellings under their canonical form using a variable-length gram index (Li, Wang and Yang, 2007).

The gram dictionary is a frequency-pruned trie: only frequent grams are extended, so common character sequences get
long grams and rare ones get short grams. Each word is decomposed into grams, along with an upper bound on how many of
them a single edit can affect. A word one edit away must appear in all but that many of the word's posting lists.

The affected grams are adjacent, so only the posting lists of leading and trailing grams matter. A join on a combined
key intersects those lists for all words at once. A single list may cover most of the vocabulary, but is never read on
its own: the words in an intersection differ only in a few adjacent characters.
"""

from functools import partial
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from reelworks.llm.batches import map_texts
from reelworks.operators.relational import join_skew_aware, repartition_evenly
from reelworks.sources.scratch import materialize, materialize_with_metrics, release

LETTER_PATTERN = "[A-Za-zÀ-ÿ]"
# Longer texts are split into pieces of about this many characters, so only one piece's words are in memory at a time.
PIECE_CHARS = 1 << 16
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

MIN_LENGTH, MIN_COUNT = 5, 3
# Minimum frequency ratio between a canonical form and its variant.
DOMINANCE_RATIO = 2

SHORTEST_GRAM, LONGEST_GRAM = 2, 4
# A gram is extended if it occurs at more than 1 / MAX_EXTENDED of all positions, which caps their number per length.
MAX_EXTENDED = 20_000
# Padding on both sides of a word limits its first and last grams to at most two of its characters.
GRAM_PADDING = " " * (LONGEST_GRAM - 2)
# Maximum length of a word that is inlined in its index entries. A word has about two entries per character.
INLINE_LENGTH = 48


class GramDictionary(NamedTuple):
    """Internal nodes of the pruned trie: the ``extended`` grams and their ``tails`` (first character removed)."""

    extended: frozenset[str]
    tails: frozenset[str]

    @classmethod
    def of(cls, extended: list[str]) -> "GramDictionary":
        """Build a dictionary from the grams to extend. The list must also contain every sub-gram of each gram."""
        return cls(frozenset(extended), frozenset(gram[1:] for gram in extended))

    def decompose(self, word: str) -> tuple[list[str], int]:
        """Return the word's grams in order and the maximum number that a single edit can affect.

        Takes the longest dictionary gram at each position, unless it is contained in the previous gram.
        """
        text = GRAM_PADDING + word + GRAM_PADDING
        grams = []
        prev_end = 0
        affected_counts = [0] * len(text)
        for start in range(len(text) - SHORTEST_GRAM + 1):
            end = max(start + SHORTEST_GRAM, prev_end)
            while end < len(text) and text[start:end] in self.extended:
                end += 1
            if end > prev_end:
                grams.append(text[start:end])
                prev_end = end
                # An edit just before this gram could start a longer gram that subsumes it.
                can_be_subsumed = start > 0 and text[start : end - 1] in self.tails
                for position in range(start - can_be_subsumed, end):
                    affected_counts[position] += 1
        return grams, max(affected_counts)


def extract_words(docs: DataFrame, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every run of Latin-1 letters, lowercasing A-Z. Null texts yield no rows.

    Long texts are split into pieces, but never inside a word, so ``piece_chars`` does not affect the result.
    """
    split_text = F.regexp_extract_all(
        "text", F.lit(f"(?s).{{1,{piece_chars}}}+{LETTER_PATTERN}*+"), 0
    )
    pieces = F.when(F.octet_length("text") > piece_chars, split_text).otherwise(
        F.array("text")
    )
    texts = docs.select("doc_id", F.explode(pieces).alias("text"))
    words = texts.select(
        "doc_id",
        F.explode(F.regexp_extract_all("text", F.lit(f"{LETTER_PATTERN}+"), 0)).alias(
            "word"
        ),
    )
    is_ascii = F.length("word") == F.octet_length("word")
    lowercased = F.when(is_ascii, F.lower("word")).otherwise(
        F.translate("word", ASCII_UPPERCASE, ASCII_UPPERCASE.lower())
    )
    return words.withColumn("word", lowercased)


def group_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    dominance: float = DOMINANCE_RATIO,
) -> DataFrame:
    """Return one row per ``word`` with at least ``min_length`` characters and at least ``min_count`` occurrences.

    * ``n`` is the word's occurrence count, and ``n_near`` is the number of words exactly one edit away.
    * ``form`` is the most frequent of those words (the first in sort order on a tie), provided its count ``form_n``
      is at least ``dominance`` times ``n``. Otherwise both are null.
    * ``root`` is the end of the chain of ``form`` links, or the word itself if ``form`` is null.

    Duplicate rows count as separate occurrences. Null words and other columns are ignored, and empty input gives empty
    output. Word length is unbounded.
    """
    if dominance <= 1:
        raise ValueError(
            "dominance must be above 1, or two words could be each other's form"
        )
    counts = (
        occurrences.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    words = materialize(counts.filter(F.col("n") >= min_count))
    most_frequent = F.min(F.struct((-F.col("other_n")).alias("rank"), "other"))
    neighbour_stats = (
        find_near_pairs(words)
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), most_frequent.alias("best"))
    )
    is_dominant = -F.col("best.rank") >= dominance * F.col("n")
    word_forms = words.join(neighbour_stats, "word", "left").select(
        "word",
        F.when(is_dominant, F.col("best.other")).alias("form"),
        "n",
        F.zeroifnull("n_near").alias("n_near"),
        F.when(is_dominant, -F.col("best.rank")).alias("form_n"),
    )
    return _with_roots(word_forms).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def build_dictionary(
    words: DataFrame, max_extended: int = MAX_EXTENDED
) -> GramDictionary:
    """Count grams across the distinct words and keep the frequent branches of the trie."""
    padded = words.select(
        F.concat(F.lit(GRAM_PADDING), "word", F.lit(GRAM_PADDING)).alias("text")
    )
    n_positions = padded.agg(F.sum(F.length("text"))).scalar()
    grams = [
        F.regexp_extract_all("text", F.lit(f"(?s)(?=(.{{{n}}}))."))
        for n in range(SHORTEST_GRAM, LONGEST_GRAM)
    ]
    counts = (
        repartition_evenly(padded)
        .select(F.explode(F.concat(*grams)).alias("gram"))
        .groupBy("gram")
        .count()
    )
    return GramDictionary.of(
        [
            row.gram
            for row in counts.filter(
                F.col("count") * max_extended > n_positions
            ).collect()
        ]
    )


def find_near_pairs(words: DataFrame, max_extended: int = MAX_EXTENDED) -> DataFrame:
    """Pair each word with every ``other`` word at edit distance 1. Expects distinct words with their counts ``n``."""
    decompose = partial(_decompose, build_dictionary(words, max_extended))
    parts = map_texts(
        "word",
        decompose,
        "struct<leading array<long>, trailing array<long>, bound int>",
    )
    words = repartition_evenly(words).select(
        F.monotonically_increasing_id().alias("id"), "word", "n", parts.alias("parts")
    )
    inline_word = F.when(F.length("word") <= INLINE_LENGTH, F.col("word")).alias(
        "inline"
    )
    words = materialize(words.select("id", "word", "n", inline_word, "parts.*"))

    # In each pair, the word with the higher bound probes for the other, which is at most one character shorter.
    probes = _intersect_posting_lists(words, F.col("bound"))
    index_entries = _intersect_posting_lists(
        words, F.least(F.size("leading") - 1, _max_overlap_bound(F.length("word") + 1))
    )
    candidates = (
        probes.join(index_entries.toDF("list", "other_id", "other_inline"), "list")
        .filter(
            "id <> other_id AND (levenshtein(inline, other_inline, 1) = 1) IS NOT FALSE"
        )
        .selectExpr("least(id, other_id) AS id", "greatest(id, other_id) AS other_id")
        .distinct()
    )
    return (
        candidates.join(words, "id")
        .join(
            words.selectExpr("id AS other_id", "word AS other", "n AS other_n"),
            "other_id",
        )
        .filter(F.arrow_udf(_is_one_edit_apart, "boolean")("word", "other"))
        .selectExpr(
            "stack(2, word, other, other_n, other, word, n) AS (word, other, other_n)"
        )
    )


def _max_overlap_bound(length: int | Column) -> int | Column:
    """Return the overlap bound for a word of only maximum-length grams. Using it as a cap keeps the index small."""
    return length + 2 * len(GRAM_PADDING) + 1 - 2 * LONGEST_GRAM


def _decompose(dictionary: GramDictionary, words: pa.Array) -> pa.Array:
    """Return each word's leading and trailing gram hashes and a lower ``bound`` on grams shared after one edit."""

    def hash_prefixes(grams: list[str]) -> list[int]:
        hashes = [0]
        for gram in grams:
            hashes.append(xxh3_64_intdigest(gram, hashes[-1]) >> 1)
        return hashes

    rows = []
    for word in words.to_pylist():
        grams, max_affected = dictionary.decompose(word)
        bound = max(min(len(grams) - max_affected, _max_overlap_bound(len(word))), 0)
        rows.append((hash_prefixes(grams), hash_prefixes(grams[::-1]), bound))
    list_type = pa.list_(pa.int64())
    return pa.array(
        rows,
        pa.struct({"leading": list_type, "trailing": list_type, "bound": pa.int32()}),
    )


def _is_one_edit_apart(words: pa.Array, others: pa.Array) -> pa.Array:
    """Check whether pairs of distinct words are one edit apart. Runs in linear time, unlike Spark's ``levenshtein``."""

    def is_single_edit(word: str, other: str) -> bool:
        prefix_len = len(commonprefix([word, other]))
        return (
            word[prefix_len + 1 :] in (other[prefix_len:], other[prefix_len + 1 :])
            or word[prefix_len:] == other[prefix_len + 1 :]
        )

    return pa.array(
        map(is_single_edit, words.to_pylist(), others.to_pylist()), pa.bool_()
    )


def _intersect_posting_lists(decomposed: DataFrame, max_lists: Column) -> DataFrame:
    """Emit a join key for each intersection of ``bound`` to ``max_lists`` of a word's leading and trailing lists."""
    return (
        decomposed.withColumn(
            "n_lists", F.explode(F.sequence("bound", F.greatest("bound", max_lists)))
        )
        .withColumn("n_first", F.explode(F.sequence(F.lit(0), "n_lists")))
        .selectExpr(
            "xxhash64(leading[n_first], trailing[n_lists - n_first]) AS list",
            "id",
            "inline",
        )
    )


def _with_roots(word_forms: DataFrame) -> DataFrame:
    """Add ``root`` by pointer doubling. Counts grow geometrically along ``form`` links, so few passes are needed."""
    word_forms = materialize(word_forms)
    pointers = word_forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    n_moved = None
    while n_moved != 0:
        updated = join_skew_aware(
            pointers, pointers.selectExpr("word AS root", "root AS beyond"), ["root"]
        )
        updated = updated.selectExpr(
            "word", "coalesce(beyond, root) AS root", "beyond IS NOT NULL AS moved"
        )
        prev_pointers, (pointers, metrics) = pointers, materialize_with_metrics(
            updated, n_moved=F.count_if("moved")
        )
        if n_moved:
            release(prev_pointers)
        n_moved = metrics["n_moved"]
    return word_forms.join(pointers, "word", "left").withColumn(
        "root", F.coalesce("root", "word")
    )
