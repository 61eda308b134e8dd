"""Bloom filter pruning for joins between a large history table and a batch that is too large to broadcast.

The batch keys are stored in a blocked Bloom filter (Putze, Sanders and Singler, 2007): each key sets a few bits of one
64-bit word. The table of words is bounded in size, so it can always be broadcast and applied during the history scan.
Only rows that pass the filter are shuffled. There are no false negatives.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.operators.relational import estimate_size_bytes, semi_join
from reelworks.sources.scratch import materialize

BITS_PER_KEY = 5
# Target load, which gives a false positive rate of about 1 in 300.
KEYS_PER_WORD = 3
# Maximum words to broadcast, and the load at which false positives reach 10%. No filter is built beyond both limits.
MAX_WORDS, MAX_KEYS_PER_WORD = 1 << 22, 12


class BloomFilter:
    """A blocked Bloom filter built from ``keys``, a DataFrame with ``n_keys`` rows."""

    def __init__(self, keys: DataFrame, n_keys: int):
        key_hash = F.xxhash64(
            *(F.col(name).cast(data_type) for name, data_type in keys.dtypes)
        )
        word_index = F.shiftrightunsigned(key_hash, 32) % min(
            n_keys // KEYS_PER_WORD + 1, MAX_WORDS
        )
        mask = F.lit(0)
        for i in range(BITS_PER_KEY):
            mask = mask.bitwiseOR(
                _bit_mask(F.shiftright(key_hash, 6 * i).bitwiseAND(63))
            )
        self._words = F.broadcast(
            keys.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
        )
        self._passes = (word_index == F.col("_word")) & (
            mask.bitwiseAND(F.col("_bits")) == mask
        )

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter, including false positives."""
        return rows.join(self._words, self._passes, "left_semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return rows.join(self._words, self._passes, "left_anti")


def build_bloom_filter(rows: DataFrame, key: Sequence[str]) -> BloomFilter | None:
    """Build a Bloom filter on the keys of materialized rows. Return None if they are broadcastable or too many."""
    if _fits_broadcast(rows):
        return None
    n_keys = rows.count()
    return (
        BloomFilter(rows.select(*key), n_keys)
        if n_keys <= MAX_WORDS * MAX_KEYS_PER_WORD
        else None
    )


def narrowed_to(history: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Semi-join the history to the batch on ``key``. Shuffle volume scales with the batch size."""
    if not _fits_broadcast(batch.select(*key)):
        batch = materialize(batch.select(*key).distinct())
        if bloom_filter := build_bloom_filter(batch, key):
            history = bloom_filter.candidates(history)
    return semi_join(history, batch, key)


def join_with_bloom_filter(
    history: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    join_fn: Callable[[DataFrame], DataFrame],
    min_ratio: float = 0,
) -> DataFrame:
    """Apply ``join_fn`` to the history rows that may match the batch, passing the rest through without a shuffle.

    ``join_fn`` must only affect rows whose key is in the batch. Splitting rescans both sides, so it is only done when
    the estimated size of the history keys is at least ``min_ratio`` times that of the batch keys.
    """
    use_filter = not min_ratio or estimate_size_bytes(
        history.select(*key)
    ) >= min_ratio * estimate_size_bytes(batch.select(*key))
    bloom_filter = build_bloom_filter(batch, key) if use_filter else None
    return (
        bloom_filter.others(history).union(join_fn(bloom_filter.candidates(history)))
        if bloom_filter
        else join_fn(history)
    )


def _bit_mask(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), place.cast("int"))


def _fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for the rows is within the session's auto-broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold
