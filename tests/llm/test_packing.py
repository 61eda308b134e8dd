import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from reelworks.llm import queries, token_ids
from reelworks.llm.packing import (
    HarmonicConfig,
    Piece,
    assemble_sequences,
    pack_pieces,
    pack_documents,
)
from reelworks.llm.token_ids import Encoder
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    odd_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.samples import create_df


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_NAME))


def reference_token_ids(path: str, texts: list) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(path)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def sequence_lengths(pieces: list) -> list[int]:
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(sequences[piece.sequence_id])
        sequences[piece.sequence_id].append(piece.length)
    return [sum(lengths) for lengths in sequences.values()]


def test_query_packs_every_token_once_with_low_padding(spark, data, tokenizer_file):
    docs = queries.read_table(spark, data, "documents").collect()
    pieces = sorted(queries.packed_pieces(spark, data).collect())
    for doc, ids in zip(
        docs, reference_token_ids(tokenizer_file, [doc.text for doc in docs])
    ):
        ids, doc_pieces = np.array([*ids, 1], "<u4"), [
            piece for piece in pieces if piece[0] == doc[0]
        ]
        assert [piece.start for piece in doc_pieces] + [len(ids)] == [
            0,
            *accumulate(piece.length for piece in doc_pieces),
        ]
        for piece in doc_pieces:
            assert (piece.ids_crc32, piece.doc_tokens) == (
                zlib.crc32(ids[piece.start :][: piece.length]),
                len(ids),
            )
    lengths = sequence_lengths(pieces)
    assert max(lengths) <= 2048 and sum(lengths) > 0.99 * 2048 * len(lengths)


@pytest.mark.parametrize(
    ("name", "by_word"), [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)]
)
def test_encoder_matches_reference_tokenizer(monkeypatch, name, by_word):
    monkeypatch.setattr(token_ids, "MEMORY_BYTES", 30_000)
    path = Path(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(1)
    fragments = [
        *"    \n\t\x00\x1c\x85\xa0\u2003\u3000aé7.,'s語\U0001f3ac",
        "the",
        "'ll",
        "<|endoftext|>",
    ]
    encoder = Encoder(path.read_text())
    assert encoder.by_word == by_word
    batches = [
        ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(400)]
        for _ in range(8)
    ]
    for texts in [[""], ["a"], ["a"], ["b", " "], *batches]:
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert [
            ids[start:end].tolist() for start, end in pairwise(offsets)
        ] == reference_token_ids(str(path), texts)


def test_each_size_class_packs_a_fixed_number_of_pieces_per_sequence():
    lengths = [50, 26, 60, 34, 33, 25, 30, 25, 25, 24, 5, 40, 27]
    sequences = pack_pieces(
        (Piece(0, 0, length, length, b"") for length in lengths), HarmonicConfig(100, 4)
    )
    actual = [[piece.length for piece in sequence] for sequence in sequences]
    assert actual == [[60], [50, 34], [26, 33, 30], [25, 25, 25, 24], [40, 27, 5]]


def reference_harmonic_packing(
    lengths: list[int], capacity: int, n_classes: int
) -> list[list[int]]:
    """Pack each size class with next-fit, then pack the leftover pieces with first-fit decreasing."""
    closed_sequences, leftovers = [], []
    for size_class in range(1, n_classes + 1):
        sequences = [[]]
        for length in (
            length
            for length in lengths
            if min(capacity // length, n_classes) == size_class
        ):
            if sum(sequences[-1]) + length > capacity:
                sequences.append([])
            sequences[-1].append(length)
        leftovers += (
            [] if len(sequences[-1]) == size_class < n_classes else sequences.pop()
        )
        closed_sequences += sequences
    merged_sequences = [[] for _ in leftovers]
    for length in sorted(leftovers, reverse=True):
        next(
            sequence
            for sequence in merged_sequences
            if sum(sequence) + length <= capacity
        ).append(length)
    return sorted(filter(None, closed_sequences + merged_sequences))


def test_random_documents_match_reference_harmonic_packing(spark, tokenizer_file):
    texts = [
        generate_text(n, random.Random(n).choice([1, 3, 9, 20, 50, 120]))
        for n in range(400)
    ]
    token_counts = [len(ids) + 1 for ids in reference_token_ids(tokenizer_file, texts)]
    lengths = [
        min(100, n_tokens - start)
        for n_tokens in token_counts
        for start in range(0, n_tokens, 100)
    ]
    pieces = pack_documents(
        documents(*enumerate(texts)).coalesce(1),
        tokenizer_file,
        1,
        HarmonicConfig(100, 7, slack=100),
    )
    actual = [
        np.diff([*row.offsets, row.n_tokens]).tolist()
        for row in assemble_sequences(pieces, 0, 100).collect()
    ]
    assert sorted(actual) == reference_harmonic_packing(lengths, 100, 7)


def test_assemble_sequences_deduplicates_pieces_and_handles_empty_input(spark):
    pieces = create_df(
        "sequence_id long, offset long, length long, ids binary",
        *[(0, 0, 1, b"abcd")] * 2,
    )
    pieces = with_conflicting_columns(pieces).withColumns(
        {"pieces": pieces.ids, "n_tokens": pieces.ids}
    )
    assert [tuple(row) for row in assemble_sequences(pieces, 0).collect()] == [
        (0, 1, [0], b"abcd")
    ]
    assert assemble_sequences(pieces.limit(0), 0).count() == 0


@pytest.mark.parametrize(
    ("slack", "lengths"), [(100, [79]), (4, [50, 29]), (3, [50, 25, 4])]
)
def test_document_remainder_is_split_only_when_padding_exceeds_slack(slack, lengths):
    assert [length for _, length in HarmonicConfig(100, 8, slack).cut(279)] == [
        100,
        100,
        *lengths,
    ]


def test_sequence_is_padded_unless_length_is_a_power_of_two(spark):
    placements = [(0, 2, [9]), (0, 0, [7, 8]), (1, 0, [5, 300])]
    pieces = [
        (sequence_id, offset, len(ids), np.array(ids, "<u4").tobytes())
        for sequence_id, offset, ids in placements
    ]
    sequences = assemble_sequences(
        create_df("sequence_id long, offset long, length long, ids binary", *pieces),
        50256,
        5,
    )
    actual = [
        np.frombuffer(row.ids, "<u4").tolist() for row in sorted(sequences.collect())
    ]
    assert actual == [[7, 8, 9, 50256, 50256], [5, 300]]


def test_edge_case_rows(spark, tokenizer_file):
    packed = pack_documents(odd_documents(), tokenizer_file, 1)
    pieces = packed.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed, 0).collect()
    }
    expected = zip(
        EDGE_CASE_ROWS,
        reference_token_ids(tokenizer_file, [text for _, text in EDGE_CASE_ROWS]),
    )
    tokens = Counter()
    for piece in pieces:
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[piece.offset :][
            : piece.length
        ]
        tokens.update(
            (piece.doc_id, *token) for token in enumerate(ids.tolist(), piece.start)
        )
    assert tokens == Counter(
        (doc_id, *token)
        for (doc_id, _), ids in expected
        for token in enumerate([*ids, 1])
    )
    assert sorted(sequence_lengths(pieces)) == sorted(
        row.n_tokens for row in sequences.values()
    )


def test_empty_input(spark, tokenizer_file):
    assert pack_documents(documents(), tokenizer_file, 1).count() == 0
