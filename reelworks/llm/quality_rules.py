"""Filter documents using heuristic rules and similarity to a trusted sample.

The rules reject short or repetitive texts. The remaining texts are filtered by a likelihood ratio (Moore and Lewis,
2010; Xie et al., 2023): unigrams and bigrams are hashed into buckets, one multinomial over the buckets is fitted on the
trusted documents and another on the full corpus, and a text's score is the mean log ratio of its n-grams. The threshold
is set to retain nearly all trusted documents.

Texts are hashed into two folds, and each fold is scored with the counts of the other (cross-fitting). A trusted text
therefore never contributes to its own score, which would bias the threshold. Counts, ratios and scores are integers, so
results are independent of row order and partitioning, and identical texts get identical results.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from io import BytesIO
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.llm.arrays import GOLDEN_RATIO_64, as_bytes, lengths_to_offsets
from reelworks.llm.batches import map_texts, pieces, hash_strings, sum_over_texts

BUCKET_BITS = 15
N_BUCKETS = 1 << BUCKET_BITS
# Scores are in thousandths of a nat. SCORE_LIMIT bounds the log ratio of any two counts in these units.
SCORE_UNITS, SCORE_LIMIT = 1000, 50_000
TRUSTED_RETENTION_PERCENT = 99

# Limits for long texts: the chunk size for hashing n-grams, and the maximum number of passes for labeling windows.
WORDS_AT_ONCE, MAX_PASSES = 1 << 18, 31

SYMBOLS = b"#*$%&|<>"
WHITESPACE = b" \t\n\x0b\x0c\r"
# The non-leading bytes of multi-byte UTF-8 characters.
UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RESULT_TYPES = dict.fromkeys(METRIC_COLUMNS, "long") | {
    "base_failed": "boolean",
    "kept": "boolean",
    "log_ratio": "double",
}


class Words(NamedTuple):
    """Dictionary-encoded words: ``rows`` holds each word's text index, and ``names`` its index into ``distinct``."""

    rows: np.ndarray
    names: np.ndarray
    distinct: pa.Array
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace. Long texts are read in chunks, retaining only word ids and the vocabulary."""
        encoded_chunks = []
        word_counts = np.zeros(len(texts), np.int64)
        for chunk in pieces(texts):
            token_lists = pc.ascii_split_whitespace(chunk)
            tokens = token_lists.flatten()
            is_word = pc.binary_length(tokens).to_numpy() > 0
            word_counts += np.diff(lengths_to_offsets(is_word)[token_lists.offsets])
            encoded_chunks.append(tokens.filter(is_word).dictionary_encode())
        encoded = pa.concat_arrays(encoded_chunks)
        rows = np.repeat(np.arange(len(texts), dtype=np.int32), word_counts)
        return cls(rows, encoded.indices.to_numpy(), encoded.dictionary, word_counts)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` for each text."""
        return np.diff(lengths_to_offsets(values)[lengths_to_offsets(self.per_text)])


@dataclass(frozen=True)
class BaseRules:
    """Require at least ``min_words`` words, with at most ``max_repeat_percent`` in repeated ``window_words``-grams."""

    min_words: int = 20
    max_repeat_percent: int = 30
    window_words: int = 8

    def repeated_words(self, words: Words) -> np.ndarray:
        """Count the words covered by windows that repeat within each text. Matching is exact, using prefix doubling."""
        window_ids = _label_repeated_pairs(words.rows + 1, words.names + 1)
        length = 1
        while length < self.window_words:
            step = min(length, self.window_words - length)
            window_ids = _label_repeated_pairs(window_ids[:-step], window_ids[step:])
            length = length + step
        covered = np.zeros(len(words.rows), bool)
        for offset in range(self.window_words):
            covered[offset : offset + len(window_ids)] |= window_ids > 0
        return words.totals(covered)

    def failed(self, n_words: np.ndarray, n_repeated: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the texts that violate a rule."""
        return (n_words < self.min_words) | (
            100 * n_repeated > self.max_repeat_percent * n_words
        )


class QualityFilter(NamedTuple):
    """A trained filter: heuristic ``rules``, ``log_ratios`` by fold and bucket, and the minimum passing score."""

    rules: BaseRules
    log_ratios: np.ndarray
    threshold: int

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add the following columns to every row, including duplicates, replacing any columns of the same name.

        * ``n_words`` (split on ASCII whitespace), their total ``word_chars``, and ``n_symbols`` from ``#*$%&|<>``;
        * ``n_dup_lines`` (non-blank lines equal to an earlier line) and ``n_repeat_words`` (words in repeated windows);
        * ``base_failed``, the mean ``log_ratio`` in nats, and the ``kept`` flag. The threshold is inclusive.

        Null or empty texts get zero metrics. Long texts are never truncated and use about 40 bytes of memory per word.
        """
        temp_col = "_" * max(map(len, docs.columns)) + "verdict"
        scored_df = docs.withColumn(temp_col, self._verdict())
        return scored_df.withColumns(
            {field: F.col(temp_col)[field] for field in RESULT_TYPES}
        ).drop(temp_col)

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass the filter, with all columns unchanged."""
        return docs.filter(self._verdict()["kept"])

    def _verdict(self) -> Column:
        return map_texts(
            "text",
            self._verdicts,
            f"struct<{', '.join(map(' '.join, RESULT_TYPES.items()))}>",
        )

    def _verdicts(self, texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        n_repeated = self.rules.repeated_words(words)
        scores = _scores(self.log_ratios, words)
        failed = self.rules.failed(words.per_text, n_repeated)
        surface_features = np.array(
            [_count_surface_features(text) for text in as_bytes(texts)], np.int64
        ).T
        results = [failed, ~failed & (scores >= self.threshold), scores / SCORE_UNITS]
        return pa.StructArray.from_arrays(
            [words.per_text, *surface_features, n_repeated, *results],
            list(RESULT_TYPES),
        )


def train_quality_filter(
    docs: DataFrame,
    trusted_docs: DataFrame,
    rules: BaseRules = BaseRules(),
    percent_kept: float = TRUSTED_RETENTION_PERCENT,
) -> QualityFilter:
    """Fit on all rows of both tables, with a threshold retaining ``percent_kept`` of trusted rows that pass the rules.

    The trusted documents are read twice and need not be part of the corpus. Duplicate rows are counted each time.
    Trusted counts are smoothed towards the corpus, so with no trusted documents all scores are 0 and only the rules apply.
    """
    raw, target = (
        sum_over_texts(df, _count_ngrams, 2 * N_BUCKETS).reshape(2, -1)
        for df in (docs, trusted_docs)
    )
    p_raw = (raw + 1) / (raw.sum(axis=1, keepdims=True) + N_BUCKETS)
    p_target = (target + N_BUCKETS * p_raw) / (
        target.sum(axis=1, keepdims=True) + N_BUCKETS
    )
    log_ratios = (
        np.rint(SCORE_UNITS * np.log(p_target / p_raw)).astype(np.int32)[::-1].ravel()
    )

    cum_counts = np.cumsum(
        sum_over_texts(
            trusted_docs, partial(_score_histogram, rules, log_ratios), 2 * SCORE_LIMIT
        )
    )
    threshold_bin = (
        np.searchsorted(
            100 * cum_counts, (100 - percent_kept) * cum_counts[-1], "right"
        )
        if cum_counts[-1]
        else 0
    )
    return QualityFilter(rules, log_ratios, int(threshold_bin) - SCORE_LIMIT)


def _label_repeated_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Assign a positive label to each repeated pair of positive ids. Other pairs get 0, excluding them from later rounds."""
    n_passes = min(len(left) // WORDS_AT_ONCE + 1, MAX_PASSES)
    pass_ids = np.where(
        (left > 0) & (right > 0), (left ^ right).astype(np.uint8) % n_passes, n_passes
    )
    labels = np.zeros(len(left), np.int32)
    next_label = 1
    for pass_id in range(n_passes):
        mask = pass_ids == pass_id
        pairs = pa.array(
            left[mask].astype(np.int64) << 32 | right[mask]
        ).dictionary_encode()
        pair_ids = pairs.indices.to_numpy()
        labels[mask] = (pair_ids + next_label) * (np.bincount(pair_ids) > 1)[pair_ids]
        next_label += len(pairs.dictionary)
    return labels


def _count_surface_features(text: bytes) -> tuple[int, int, int]:
    line_counts = Counter(
        line.removesuffix(b"\n") for line in BytesIO(text) if not line.isspace()
    )
    word_chars = len(text.translate(None, WHITESPACE + UTF8_CONTINUATION_BYTES))
    return (
        word_chars,
        len(text) - len(text.translate(None, SYMBOLS)),
        line_counts.total() - len(line_counts),
    )


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def _iter_ngram_buckets(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and buckets of all unigrams and bigrams in chunks. Buckets are offset by the text's fold."""
    vocab_hashes = hash_strings(words.distinct)
    unigram_buckets = _hash_to_bucket(vocab_hashes)
    fold_offsets = words.totals((unigram_buckets % 2 == 1)[words.names]) % 2 * N_BUCKETS
    for start in range(0, len(words.names), WORDS_AT_ONCE):
        rows, word_ids = (
            values[start : start + WORDS_AT_ONCE + 1]
            for values in (words.rows, words.names)
        )
        offsets = fold_offsets[rows]
        hashes = vocab_hashes[word_ids]
        is_bigram = rows[:-1] == rows[1:]
        bigram_buckets = _hash_to_bucket(
            (hashes[:-1] * np.uint64(GOLDEN_RATIO_64) + hashes[1:])
            * np.uint64(GOLDEN_RATIO_64)
        )
        yield rows[:WORDS_AT_ONCE], (offsets + unigram_buckets[word_ids])[
            :WORDS_AT_ONCE
        ]
        yield rows[1:][is_bigram], (offsets[1:] + bigram_buckets)[is_bigram]


def _count_ngrams(texts: pa.Array) -> np.ndarray:
    counts = np.zeros(2 * N_BUCKETS, np.int64)
    for _, buckets in _iter_ngram_buckets(Words.of(texts)):
        counts += np.bincount(buckets, minlength=len(counts))
    return counts


def _scores(log_ratios: np.ndarray, words: Words) -> np.ndarray:
    sums = np.zeros(len(words.per_text), np.int64)
    for rows, buckets in _iter_ngram_buckets(words):
        sums += np.bincount(rows, log_ratios[buckets], len(sums)).astype(np.int64)
    return sums // np.maximum(2 * words.per_text - 1, 1)


def _score_histogram(
    rules: BaseRules, log_ratios: np.ndarray, texts: pa.Array
) -> np.ndarray:
    words = Words.of(texts)
    passes_rules = ~rules.failed(words.per_text, rules.repeated_words(words))
    return np.bincount(
        _scores(log_ratios, words)[passes_rules] + SCORE_LIMIT,
        minlength=2 * SCORE_LIMIT,
    )
