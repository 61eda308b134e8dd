"""Document log-likelihood scoring with a recurrent language model and a unigram baseline.

Text is split on ASCII whitespace, with A-Z lowercased and one end token appended. The most frequent tokens get
dedicated network symbols. Every other token is assigned to a bucket by the MinHash of its byte 4-grams, so that tokens
in a bucket share a substring. The network predicts the bucket, and the token's probability within it comes from
add-one smoothed counts, with one count per bucket reserved for unseen tokens. Every token thus has its own probability.

Counting and training both use every training document. Documents are hash-partitioned into shards of roughly equal
size and ordered by the same hash. Shards are trained independently and their weights are averaged after each round, so
the model does not depend on the input partitioning. The vocabulary remains a DataFrame; only its most frequent tokens
are sent to the tasks.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.llm.arrays import GOLDEN_RATIO_64, get_byte_buffer, lengths_to_offsets
from reelworks.llm.batches import Batches, iter_chunks, sum_over_partitions
from reelworks.llm.corpus import text_or_empty, get_column_type
from reelworks.llm.gru import Adam, Gru
from reelworks.operators.relational import join_skew_aware, get_shuffle_partitions
from reelworks.sources.scratch import materialize, release

HIDDEN_UNITS = 12
NETWORK_TOKENS = 4096
N_TOKEN_BUCKETS = 4093
# Limits on distinct tokens: in the lookup table sent to the tasks, and in a task's partial counts before a flush.
TABLE_TOKENS = 1 << 18
COUNTED_TOKENS = 1 << 20
# One training round per learning rate, each on a disjoint subset of the documents.
LEARNING_RATES = (0.03, 0.015, 0.005)
# Target tokens per shard; the number of shards scales with the corpus size.
SHARD_TOKENS = 2_000_000
# Fixed-point scale for summing weights, which makes the result independent of summation order.
WEIGHT_UNITS = 1024

LOOKUP_BYTES = 6 << 20
SYMBOL_TYPE = np.dtype("<u2")


class Lexicon(NamedTuple):
    """The frequent ``tokens``, their ``counts``, and the mapping from tokens to network symbols.

    ``symbols`` has one entry per token followed by one per bucket. ``log_masses`` holds the log10 of each symbol's
    total add-one smoothed count.
    """

    tokens: pa.Array
    counts: np.ndarray
    symbols: np.ndarray
    log_masses: np.ndarray

    def encode(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and frequency rank. Tokens not in the lexicon get rank ``len(self.tokens)``."""
        ranks = pc.index_in(tokens, self.tokens).fill_null(len(self.tokens)).to_numpy()
        indices = ranks.copy()
        is_rare = ranks == len(self.tokens)
        indices[is_rare] += _minhash_buckets(tokens.filter(is_rare))
        return self.symbols[indices], ranks


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``vocabulary`` holds the ``count`` of each distinct ``token`` in the training documents."""

    network: Gru
    lexicon: Lexicon
    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Return the log10 probability of each document's full text, one row per input row, including duplicates.

        The columns are ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (add-one
        smoothed unigram baseline) and ``score`` (full model). An empty text consists of just the end token.
        """
        texts = docs.select("doc_id", text_or_empty().alias("text"))
        columns = "n_tokens long, n_known long, log_counts double, log_rest double, rare array<string>"
        scored = texts.mapInArrow(
            partial(_score_partition, self.network, self.lexicon),
            f"doc_id {get_column_type(texts, 'doc_id')}, {columns}",
        )
        scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))

        rare_counts = join_skew_aware(
            scored.select("row", F.explode("rare").alias("token")),
            self.vocabulary,
            ["token"],
            "inner",
        )
        rare_counts = rare_counts.groupBy("row").agg(
            F.count("*").alias("n_rare"), F.expr("sum(log10(count + 1)) AS log_rare")
        )
        log_counts = F.col("log_counts") + F.zeroifnull("log_rare")
        return scored.join(rare_counts, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.zeroifnull("n_rare")).alias("n_known"),
            (
                log_counts
                - F.col("n_tokens")
                * F.log10(F.lit(self.n_tokens + self.n_distinct + 1))
            ).alias("base_score"),
            (log_counts + F.col("log_rest")).alias("score"),
        )


def train_language_model(
    docs: DataFrame,
    hidden_units: int = HIDDEN_UNITS,
    network_tokens: int = NETWORK_TOKENS,
    learning_rates: Sequence[float] = LEARNING_RATES,
    table_tokens: int = TABLE_TOKENS,
    shard_tokens: int = SHARD_TOKENS,
) -> LanguageModel:
    """Count tokens and train for one epoch on all rows, including duplicates. Empty input gives an untrained model.

    ``table_tokens`` limits the lookup table collected to the driver. Scores do not depend on it, or on the order and
    partitioning of the rows.
    """
    if network_tokens + N_TOKEN_BUCKETS > np.iinfo(SYMBOL_TYPE).max:
        raise ValueError(
            f"network_tokens may be at most {np.iinfo(SYMBOL_TYPE).max - N_TOKEN_BUCKETS}"
        )
    texts = docs.select(
        text_or_empty().alias("text"),
        F.xxhash64("doc_id", text_or_empty()).alias("order"),
    )
    partial_counts = texts.select("text").mapInArrow(
        _count_tokens, "token string, group int, count long"
    )
    vocabulary = materialize(
        partial_counts.groupBy("token", "group").agg(F.sum("count").alias("count"))
    )
    buckets = (
        vocabulary.groupBy("group")
        .agg(F.sum("count").alias("tokens"), F.count("*").alias("distinct"))
        .collect()
    )
    n_tokens = sum(row.tokens for row in buckets)
    n_distinct = sum(row.distinct for row in buckets)
    bucket_masses = np.ones(N_TOKEN_BUCKETS)
    for row in buckets:
        bucket_masses[row.group] += row.tokens + row.distinct

    lexicon = _build_lexicon(
        _collect_frequent_tokens(vocabulary, network_tokens, table_tokens),
        network_tokens,
        bucket_masses,
    )
    network = Gru.from_frequencies(10**lexicon.log_masses, hidden_units)
    n_rounds = len(learning_rates)
    n_shards = n_tokens // (n_rounds * shard_tokens) + 1
    encoded = materialize(
        texts.mapInArrow(
            partial(_encode_documents, lexicon), "order long, symbols binary"
        )
    )
    for round_index, rate in enumerate(learning_rates):
        sharded = (
            encoded.filter(f"pmod(order, {n_rounds}) = {round_index}")
            .withColumn("shard", F.expr(f"int(pmod(order DIV {n_rounds}, {n_shards}))"))
            .repartitionById(min(n_shards, get_shuffle_partitions(encoded)), "shard")
            .sortWithinPartitions("shard", "order")
        )
        weighted_sum = sum_over_partitions(
            sharded,
            partial(_train_partition, network, rate, 2 * shard_tokens),
            len(network.flat) + 1,
        )
        if weighted_sum[-1]:
            network = network.with_weights(
                (weighted_sum[:-1] / weighted_sum[-1]).astype(np.float32)
            )
    release(encoded)
    return LanguageModel(
        network, lexicon, vocabulary.drop("group"), n_tokens, n_distinct
    )


def _collect_frequent_tokens(
    vocabulary: DataFrame, network_tokens: int, table_tokens: int
) -> pa.Table:
    """Collect the top ``network_tokens`` tokens, followed by as many of the next most frequent as fit in the table.

    Filters on a count threshold, because a top-k query would send k rows from every task to a single task.
    """
    threshold, remaining = 0, table_tokens
    for count, n in (
        vocabulary.groupBy("count")
        .agg(F.count("*"))
        .orderBy(F.desc("count"))
        .take(table_tokens + 1)
    ):
        if (remaining := remaining - n) < 0:
            threshold = count
            break
    table = vocabulary.filter(F.col("count") > threshold).toArrow()
    if threshold and len(table) < network_tokens:
        table = (
            vocabulary.orderBy(F.desc("count"), "token").limit(network_tokens).toArrow()
        )
    return table.sort_by([("count", "descending"), ("token", "ascending")])


def _build_lexicon(
    frequent_tokens: pa.Table, network_tokens: int, bucket_masses: np.ndarray
) -> Lexicon:
    counts = frequent_tokens["count"].to_numpy()
    buckets = frequent_tokens["group"].to_numpy()
    token_masses = counts[:network_tokens] + 1.0
    masses = np.concatenate(
        [
            token_masses,
            bucket_masses
            - np.bincount(buckets[:network_tokens], token_masses, N_TOKEN_BUCKETS),
        ]
    )
    order = np.argsort(-masses, kind="stable")
    token_symbols, bucket_symbols = np.split(
        np.argsort(order).astype(SYMBOL_TYPE), [len(token_masses)]
    )
    symbols = np.concatenate(
        [token_symbols, bucket_symbols[buckets[network_tokens:]], bucket_symbols]
    )
    return Lexicon(
        frequent_tokens["token"].combine_chunks(),
        counts,
        symbols,
        np.log10(masses[order]),
    )


def _tokenise(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens and per-text offsets. The end token is the empty string after an appended space."""
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.string()), "", " "
    )
    tokens = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
    return tokens.flatten(), lengths_to_offsets(tokens.value_lengths().to_numpy())


def _minhash_buckets(tokens: pa.Array) -> np.ndarray:
    """Return each token's MinHash bucket. Space padding separates tokens and gives even the shortest one a 4-gram."""
    data, offsets = get_byte_buffer(pc.binary_join_element_wise(tokens, "", "    "))
    ngrams = np.ndarray(len(data), "<u4", np.pad(data, (0, 4)), strides=1)
    hashes = ngrams * np.uint32(GOLDEN_RATIO_64 >> 32)
    hashes ^= hashes >> np.uint32(15)
    hashes *= np.uint32(GOLDEN_RATIO_64 >> 32)
    # A 4-gram includes at most one padding space, unless the token is too short for that.
    bounds = np.column_stack(
        [offsets[:-1], np.maximum(offsets[1:] - 6, offsets[:-1] + 1)]
    )
    return (np.minimum.reduceat(hashes, bounds.ravel())[::2] % N_TOKEN_BUCKETS).astype(
        np.int32
    )


def _count_tokens(batches: Batches) -> Batches:
    """Pre-aggregate token counts within a task, so that each distinct token is shuffled about once per task."""
    empty_state = pa.array([], pa.string()), np.zeros(0, np.int64)

    def to_record_batch(tokens: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {"token": tokens, "group": _minhash_buckets(tokens), "count": counts}
        )

    seen_tokens, counts = empty_state
    for chunk in iter_chunks(batches, LOOKUP_BYTES):
        encoded = pa.concat_arrays(
            [seen_tokens, _tokenise(chunk["text"])[0]]
        ).dictionary_encode()
        merged_counts = np.bincount(
            encoded.indices.to_numpy()[len(seen_tokens) :],
            minlength=len(encoded.dictionary),
        )
        merged_counts[: len(seen_tokens)] += counts
        seen_tokens, counts = encoded.dictionary, merged_counts
        if len(seen_tokens) > COUNTED_TOKENS:
            yield to_record_batch(seen_tokens, counts)
            seen_tokens, counts = empty_state
    if len(seen_tokens):
        yield to_record_batch(seen_tokens, counts)


def _encode_documents(lexicon: Lexicon, batches: Batches) -> Batches:
    for chunk in iter_chunks(batches, LOOKUP_BYTES):
        tokens, offsets = _tokenise(chunk["text"])
        documents = np.split(lexicon.encode(tokens)[0], offsets[1:-1])
        yield pa.record_batch(
            {
                "order": chunk["order"],
                "symbols": [symbols.tobytes() for symbols in documents],
            }
        )


def _iter_token_streams(
    documents: Iterator[bytes], token_limit: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield concatenated encoded documents and their offsets. A stream ends after the document that hits the limit."""
    for first_doc in documents:
        buffer, n_bytes = [first_doc], len(first_doc)
        while n_bytes < token_limit * SYMBOL_TYPE.itemsize and (
            next_doc := next(documents, None)
        ):
            buffer.append(next_doc)
            n_bytes += len(next_doc)
        yield np.frombuffer(b"".join(buffer), SYMBOL_TYPE), lengths_to_offsets(
            list(map(len, buffer))
        ) // SYMBOL_TYPE.itemsize


def _train_partition(
    start: Gru, rate: float, stream_tokens: int, batches: Batches
) -> np.ndarray:
    """Train a copy of ``start`` on each shard in the partition and sum the parameters, weighted by token count.

    The last element is the total token count, for averaging. All values are scaled by ``WEIGHT_UNITS``.
    """
    total = np.zeros(len(start.flat) + 1)
    for _, rows in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("shard")
    ):
        network = start.with_weights(start.flat.copy())
        optimiser = Adam(rate)
        n_tokens = 0
        for symbols, offsets in _iter_token_streams(
            map(itemgetter("symbols"), rows), stream_tokens
        ):
            network.train(symbols, offsets, optimiser)
            n_tokens += len(symbols)
        total += np.rint(
            np.append(network.flat.astype(np.float64), 1) * n_tokens * WEIGHT_UNITS
        )
    return total


def _score_partition(network: Gru, lexicon: Lexicon, batches: Batches) -> Batches:
    """Compute partial document scores, excluding the counts of ``rare`` tokens, which are not in the lexicon.

    A token's probability is ``P(symbol) / symbol_mass * (count + 1)``. ``log_rest`` sums the log10 of the ratio, and
    ``log_counts`` sums the log10 of ``count + 1``.
    """
    log_counts = np.append(np.log10(lexicon.counts + 1.0), 0)
    for batch in batches:
        symbols, log_masses, chunk_results = [], [], []
        for chunk in iter_chunks([batch], LOOKUP_BYTES):
            tokens, offsets = _tokenise(chunk["text"])
            encoded, ranks = lexicon.encode(tokens)
            rare_indices = np.flatnonzero(ranks == len(lexicon.tokens))
            rare_offsets = np.searchsorted(rare_indices, offsets)
            symbols.append(encoded)
            log_masses.append(
                np.add.reduceat(lexicon.log_masses[encoded], offsets[:-1])
            )
            columns = {
                "doc_id": chunk["doc_id"],
                "n_tokens": np.diff(offsets),
                "n_known": np.diff(offsets - rare_offsets),
                "log_counts": np.add.reduceat(log_counts[ranks], offsets[:-1]),
                "rare": pa.ListArray.from_arrays(
                    rare_offsets, tokens.take(rare_indices)
                ),
            }
            chunk_results.append(pa.record_batch(columns))
        # Run the network on the whole batch so that its long documents are processed together.
        result = pa.concat_batches(chunk_results)
        log_p = network.log_likelihoods(
            np.concatenate(symbols), lengths_to_offsets(result["n_tokens"].to_numpy())
        )
        yield result.add_column(
            4, "log_rest", pa.array(log_p / np.log(10) - np.concatenate(log_masses))
        )
