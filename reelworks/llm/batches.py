"""Helpers for running NumPy code on size-bounded chunks inside Spark tasks."""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.llm.arrays import get_byte_buffer, span_hashes
from reelworks.llm.corpus import text_or_empty

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays use tens of bytes per byte of text. A text over this limit gets its own chunk.
CHUNK_BYTES = 1 << 20
# Fixed per-row overhead added to the text size, which bounds the number of rows per chunk.
ROW_BYTES = 512
# Number of stripes (strided slices) a vector is split into for aggregation. Each is summed by one task.
STRIPES = 256
# Whitespace that is safe to split on: no word, token or letter-spaced spelling spans it.
PIECE_BOUNDARY = re.compile(rb"(?<=[A-Za-z]{2}) |(?<=[!-~])\n")


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size is at most ``limit``. An oversized item gets its own slice."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop


def slice_texts(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of about ``limit`` bytes without splitting any text."""
    return slice_by_size(
        pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_BYTES, limit
    )


def pieces(texts: pa.Array) -> Iterator[pa.Array]:
    """Split a chunk containing a single long text at word boundaries. Other chunks are yielded unchanged.

    Each piece ends at the first ``PIECE_BOUNDARY`` after ``CHUNK_BYTES``. A text with no such boundary is not split.
    """
    if len(texts) != 1:
        yield texts
        return
    data = memoryview(get_byte_buffer(texts)[0])
    start = 0
    while start is not None:
        boundary = PIECE_BOUNDARY.search(data, start + CHUNK_BYTES)
        end = boundary and boundary.start()
        yield pa.array([bytes(data[start:end])]).view(pa.string())
        start = end


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string."""
    hashes = np.empty(len(strings), np.uint64)
    for chunk_slice in slice_by_size(pc.binary_length(strings).to_numpy(), CHUNK_BYTES):
        data, offsets = get_byte_buffer(strings[chunk_slice])
        hashes[chunk_slice] = span_hashes(data, offsets[:-1], offsets[1:])
    return hashes


def iter_chunks(batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES) -> Batches:
    """Split record batches into chunks with about ``limit`` bytes in their ``text`` column."""
    for batch in batches:
        for chunk_slice in slice_texts(batch["text"], limit):
            yield batch[chunk_slice]


def map_chunks(
    rows: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each chunk of a DataFrame."""
    return rows.mapInArrow(lambda batches: map(func, iter_chunks(batches)), schema)


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to chunks of a text column as a scalar Arrow UDF. Nulls are passed as empty strings."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk_slice]) for chunk_slice in slice_texts(texts)]
        )

    return F.arrow_udf(apply_in_chunks, return_type)(text_or_empty(text))


def sum_over_partitions(
    rows: DataFrame, agg_func: Callable[[Batches], np.ndarray], size: int
) -> np.ndarray:
    """Compute one vector per partition and sum them on the executors, collecting only the total to the driver."""

    def serialize_stripes(stripes: dict[int, np.ndarray]) -> Batches:
        if stripes:
            values = [
                stripe_values.astype(np.float64).tobytes()
                for stripe_values in stripes.values()
            ]
            yield pa.record_batch(
                {"stripe": pa.array(list(stripes), pa.int32()), "values": values}
            )

    def aggregate_partition(batches: Batches) -> Batches:
        vector = np.ravel(agg_func(batches))
        return serialize_stripes(
            {stripe: vector[stripe::STRIPES] for stripe in range(STRIPES)}
            if vector.any()
            else {}
        )

    def sum_stripes(batches: Batches) -> Batches:
        sums = defaultdict(float)
        for batch in batches:
            for stripe, values in zip(batch["stripe"].to_pylist(), batch["values"]):
                sums[stripe] += np.frombuffer(values.as_py())
        return serialize_stripes(sums)

    schema = "stripe int, values binary"
    total = np.zeros(size)
    for stripe, values in (
        rows.mapInArrow(aggregate_partition, schema)
        .repartition("stripe")
        .mapInArrow(sum_stripes, schema)
        .collect()
    ):
        total[stripe::STRIPES] = np.frombuffer(values)
    return total


def sum_over_texts(
    docs: DataFrame, func: Callable[[pa.Array], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``func`` to each chunk of texts and sum the resulting vectors."""
    texts = docs.select(text_or_empty().alias("text"))
    return sum_over_partitions(
        texts,
        lambda batches: sum(func(chunk["text"]) for chunk in iter_chunks(batches)),
        size,
    )
