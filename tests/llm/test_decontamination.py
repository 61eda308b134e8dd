"""The benchmark items and their modified copies in these tests are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest

from reelworks.llm import batches, decontamination, queries
from reelworks.llm.decontamination import (
    MatchConfig,
    detect_contamination,
    drop_contaminated,
    find_passages,
)
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    count_rows,
    documents,
    odd_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.samples import create_df


def make_benchmark(*items: tuple):
    return create_df("item_id long, text string", *items)


def find_best_match(passage: str, text: str) -> tuple[int, int]:
    """Return the edit distance and end offset of the first substring of the text that best matches the passage."""
    characters = np.array(list(text), str)
    positions = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for row, passage_char in enumerate(passage, 1):
        costs = np.append(
            row, np.minimum(costs[:-1] + (characters != passage_char), costs[1:] + 1)
        )
        costs = np.minimum.accumulate(costs - positions) + positions
    return int(costs.min()), int(costs.argmin())


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    for _ in range(n_edits):
        index = rng.randrange(len(text))
        text = (
            text[:index] + rng.choice(["", "z", "z" + text[index]]) + text[index + 1 :]
        )
    return text


def test_query_flags_documents_containing_benchmark_items(spark, data):
    items = [row.text for row in queries.read_table(spark, data, "benchmark").collect()]
    docs = queries.read_table(spark, data, "documents").collect()
    expected = Counter(
        (doc.doc_id, any(item in doc.text for item in items)) for doc in docs
    )
    assert (
        count_rows(
            queries.benchmark_contamination(spark, data), "doc_id", "contaminated"
        )
        == expected
    )


@pytest.mark.parametrize(
    ("edit_percent", "passages_per_shard"), [(0, 100), (10, 100), (25, 3)]
)
def test_find_passages_matches_brute_force_alignment(
    spark, monkeypatch, edit_percent, passages_per_shard
):
    monkeypatch.setattr(decontamination, "HITS_AT_ONCE", 2000)
    rng = random.Random(edit_percent)

    def generate_string(n: int) -> str:
        return "".join(rng.choices("abcé", k=n))

    items = list(
        enumerate(
            [generate_string(length) for length in (20, 29, 30, 47, 60)] + ["ab" * 20]
        )
    )
    copies = [
        apply_random_edits(
            rng.choice(items)[1], rng.randrange(edit_percent // 2 + 4), rng
        )
        for _ in range(150)
    ]
    docs = list(
        enumerate(
            generate_string(rng.choice([0, 3, 70]))
            + copy
            + generate_string(rng.choice([0, 50]))
            for copy in copies
        )
    )
    alignments = [
        (doc_id, item_id, len(item), *find_best_match(item, text))
        for doc_id, text in docs
        for item_id, item in items
    ]
    expected = Counter(
        (doc_id, item_id, edits, end)
        for doc_id, item_id, length, edits, end in alignments
        if edits <= length * edit_percent // 100
    )

    actual = find_passages(
        documents(*docs),
        make_benchmark(*items),
        MatchConfig(60, 20, edit_percent, passages_per_shard),
    )
    assert (
        20 < len(expected)
        and count_rows(actual, "doc_id", "item_id", "edits", "doc_end") == expected
    )


def test_detects_reformatted_and_partial_copies_but_ignores_short_overlaps(spark):
    item = generate_text(1, 80)
    docs = documents(
        (1, "Question: " + item.upper().replace(" ", ",\n  ")),
        (2, f"{generate_text(2, 50)} {item[111:235]} {generate_text(3, 50)}"),
        (3, item[:60]),
        (4, item[60:100]),
        (5, "Yes, it is."),
    )
    actual = detect_contamination(
        docs.coalesce(1), make_benchmark((8, item), (7, item), (9, "Yes, it is."))
    )
    assert count_rows(
        actual.filter("contaminated"), "doc_id", "item_id", "edits"
    ) == Counter([(1, 7, 0), (2, 7, 0), (5, 9, 0)])


def test_short_items_match_exactly_and_as_whole_words(spark):
    items = make_benchmark(
        (1, "What is the capital of France?"),
        (2, "法国的首都是哪里？"),
        (3, "art"),
        (4, "?!"),
    )
    texts = ["what is the capital of FRANCE", "请问法国的首都是哪里呢", "Pop art!"]
    texts += ["start artful", "What's the capital of France?!"]
    actual = detect_contamination(
        documents(*enumerate(texts)).coalesce(1), items
    ).filter("contaminated")
    assert count_rows(actual, "doc_id", "item_id", "match_chars") == Counter(
        [(0, 1, 29), (1, 2, 8), (2, 3, 3)]
    )


def test_chunking_preserves_matches(spark, monkeypatch):
    text = generate_text(1, 900).replace("ba ", "ba.\n")
    words = text.split()
    items = make_benchmark(
        *(
            (start, " ".join(words[start : start + size]))
            for start in range(0, 860, 7)
            for size in (1, 3, 40)
        )
    )
    unchunked = count_rows(find_passages(documents((1, text)), items))
    monkeypatch.setattr(batches, "CHUNK_BYTES", 50)
    assert (
        len(unchunked) > 500
        and count_rows(find_passages(documents((1, text)), items)) == unchunked
    )


def test_documents_are_scanned_once_with_multiple_shards(spark):
    rows_read = spark.sparkContext.accumulator(0)
    docs = documents(*((n, generate_text(n, 50)) for n in range(30)))
    instrumented_docs = docs.mapInArrow(
        lambda batch_iter: (rows_read.add(len(batch)) or batch for batch in batch_iter),
        docs.schema,
    )
    items = make_benchmark(*((n, generate_text(n, 30)) for n in range(10)))
    actual = find_passages(instrumented_docs, items, MatchConfig(passages_per_shard=5))
    assert (
        count_rows(actual, "doc_id", "item_id").keys() == {(n, n) for n in range(10)}
        and rows_read.value == 30
    )


def test_edge_case_rows(spark):
    docs, suffix = odd_documents(), LONG_TEXT[-90:]
    items = with_conflicting_columns(
        make_benchmark(
            (1, None), (2, ""), (3, suffix), (3, suffix), (None, generate_text(8, 60))
        )
    )
    contaminated_texts = (LONG_TEXT, generate_text(8, 60))
    expected = Counter(
        (doc_id, text in contaminated_texts) for doc_id, text in EDGE_CASE_DOCUMENTS
    )
    assert (
        count_rows(detect_contamination(docs, items), "doc_id", "contaminated")
        == expected
    )
    assert count_rows(drop_contaminated(docs, items)) == Counter(
        row for row in count_rows(docs).elements() if row[1] not in contaminated_texts
    )


def test_empty_tables(spark):
    assert (
        detect_contamination(
            documents(), make_benchmark((1, generate_text(1, 30)))
        ).count()
        == 0
    )
    assert count_rows(
        detect_contamination(documents((1, "text")), make_benchmark())
    ) == Counter([(1, False, 0, None, None, None)])
