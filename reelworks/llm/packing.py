"""Pack documents into training sequences with the Harmonic bin-packing algorithm (Lee and Lee, 1985).

A piece that fits into a sequence j times, but not j + 1 times, belongs to size class j, and a sequence of that class
holds j pieces. The shortest pieces share one class, which is packed next-fit. Pieces are classified independently, so
each task packs its own documents with one open sequence per class and no shuffle is needed.

The gap between a piece's length and its slot size is wasted. If the gap is too large, the document is split so that
its prefix exactly fills a slot of the next class.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelworks.llm.batches import Batches, iter_chunks
from reelworks.llm.corpus import text_or_empty, get_column_type
from reelworks.llm.token_ids import Encoder
from reelworks.sources.files import Folder

ENCODING_BYTES = 4 << 20
PIECES_PER_BATCH = 2048


@dataclass(frozen=True)
class HarmonicConfig:
    """Packing settings: ``capacity`` tokens per sequence and the number of size ``classes``.

    ``slack`` is the maximum number of unused tokens per slot. If it is at least the capacity, only documents longer
    than a sequence are split.
    """

    capacity: int = 2048
    classes: int = 32
    slack: int = 16

    def __post_init__(self):
        if self.capacity < 1 or self.classes < 2 or self.slack < 0:
            raise ValueError(
                "packing needs a positive capacity, two classes or more, and no negative slack"
            )

    def class_of(self, length: int) -> int:
        """Return the size class for a piece of the given length."""
        return min(self.capacity // length, self.classes)

    def cut(self, n_tokens: int) -> Iterator[tuple[int, int]]:
        """Split a document into pieces, yielding the start and length of each."""
        start = 0
        while length := min(n_tokens - start, self.capacity):
            size_class = self.class_of(length)
            if (
                size_class < self.classes
                and self.capacity // size_class - length > self.slack
            ):
                length = self.capacity // (size_class + 1)
            yield start, length
            start += length


DEFAULT_HARMONIC_CONFIG = HarmonicConfig()


class Piece(NamedTuple):
    """A contiguous span of a document's tokens."""

    doc_id: object
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    harmonic: HarmonicConfig = DEFAULT_HARMONIC_CONFIG,
) -> DataFrame:
    """Tokenise every row, append ``end_id``, and assign each token to exactly one piece of one sequence.

    Returns one row per piece, with ``doc_id``, its ``start`` in the document, its ``length``, the document length
    ``doc_tokens``, its ``ids`` as little-endian 32-bit integers, its ``sequence_id`` and its ``offset`` in that
    sequence. Sequence ids are unique but not consecutive. An empty text yields just the end id, invalid UTF-8 is
    replaced with U+FFFD, and duplicate rows are each packed. The tokenizer file is read once, from any file system
    that Spark can access.
    """
    directory, _, filename = tokenizer_file.rpartition("/")
    definition = Folder(docs.sparkSession, directory or ".").read_last(filename)
    if definition is None:
        raise FileNotFoundError(tokenizer_file)
    texts = docs.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
    columns = "start long, length long, doc_tokens long, ids binary, sequence_id long, offset long"
    schema = StructType.fromDDL(f"doc_id {get_column_type(texts, 'doc_id')}, {columns}")
    # Sort into a deterministic order so that a retried task produces the same sequences.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    return sorted_texts.mapInArrow(
        partial(_pack_partition, definition, end_id, harmonic, to_arrow_schema(schema)),
        schema,
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = DEFAULT_HARMONIC_CONFIG.capacity
) -> DataFrame:
    """Return one row per ``sequence_id``, with ``n_tokens``, the piece ``offsets`` and the concatenated ``ids``.

    Sequences are padded to the capacity unless their length is a power of two, which can be batched without padding.
    Duplicate pieces are dropped, other columns are ignored, and empty input gives an empty result.
    """
    distinct_pieces = F.array_distinct(
        F.sort_array(F.collect_list(F.struct("offset", "ids")))
    ).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(
        F.max(F.col("offset") + F.col("length")).alias("n_tokens"), distinct_pieces
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded = F.rpad(ids, 4 * capacity, F.lit(pad_id.to_bytes(4, "little")))
    ids = F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded)
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        ids.alias("ids"),
    )


def pack_pieces(
    pieces: Iterable[Piece], harmonic: HarmonicConfig
) -> Iterator[list[Piece]]:
    """Pack pieces into sequences. Sequences still open at the end are repacked using first-fit decreasing."""
    open_sequences = defaultdict(list)
    used_tokens = defaultdict(int)
    for piece in pieces:
        size_class = harmonic.class_of(piece.length)
        if used_tokens[size_class] + piece.length > harmonic.capacity:
            used_tokens[size_class] = 0
            yield open_sequences.pop(size_class)
        open_sequences[size_class].append(piece)
        used_tokens[size_class] += piece.length
        if len(open_sequences[size_class]) == size_class < harmonic.classes:
            used_tokens[size_class] = 0
            yield open_sequences.pop(size_class)

    remaining = sorted(
        (piece for sequence in open_sequences.values() for piece in sequence),
        key=lambda piece: -piece.length,
    )
    while remaining:
        sequence, skipped, free_tokens = [], [], harmonic.capacity
        for piece in remaining:
            if piece.length <= free_tokens:
                sequence.append(piece)
                free_tokens -= piece.length
            else:
                skipped.append(piece)
        remaining = skipped
        yield sequence


def _iter_pieces(
    definition: str, end_id: int, harmonic: HarmonicConfig, batches: Batches
) -> Iterator[Piece]:
    encoder = None
    for chunk in iter_chunks(batches, ENCODING_BYTES):
        encoder = encoder or Encoder(definition)
        ids, offsets = encoder.encode(chunk["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = (offsets + np.arange(len(offsets))).tolist()
        for doc_id, doc_start, doc_end in zip(
            chunk["doc_id"].to_pylist(), offsets, offsets[1:]
        ):
            for start, length in harmonic.cut(doc_end - doc_start):
                yield Piece(
                    doc_id,
                    start,
                    length,
                    doc_end - doc_start,
                    ids[doc_start + start : doc_start + start + length].tobytes(),
                )


def _pack_partition(
    definition: str,
    end_id: int,
    harmonic: HarmonicConfig,
    schema: pa.Schema,
    batches: Batches,
) -> Batches:
    def iter_packed_rows() -> Iterator[tuple]:
        sequences = pack_pieces(
            _iter_pieces(definition, end_id, harmonic, batches), harmonic
        )
        for sequence_id, sequence in enumerate(
            sequences, TaskContext.get().partitionId() << 32
        ):
            offset = 0
            for piece in sequence:
                yield *piece, sequence_id, offset
                offset += piece.length

    for rows in batched(iter_packed_rows(), PIECES_PER_BATCH):
        yield pa.record_batch(list(zip(*rows)), schema=schema)
