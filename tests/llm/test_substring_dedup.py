import random
from collections import Counter

import pytest

from reelworks.llm import queries, queries_sql, substring_dedup
from reelworks.llm.substring_dedup import remove_repeated_spans
from reelworks.session import overridden
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    count_rows,
    query_corpus,
    documents,
    odd_documents,
    generate_text,
    split_on_whitespace,
)

RESULT_COLUMNS = ("doc_id", "n_words", "n_removed", "text")


def reference_substring_dedup(docs: list[tuple], size: int) -> Counter:
    tokenized = [(doc_id, split_on_whitespace(text)) for doc_id, text in docs]
    ngram_counts = Counter(
        " ".join(words[i : i + size])
        for _, words in tokenized
        for i in range(len(words) - size + 1)
    )
    results = Counter()
    for doc_id, words in tokenized:
        starts = [
            i
            for i in range(len(words) - size + 1)
            if ngram_counts[" ".join(words[i : i + size])] > 1
        ]
        removed = {start + offset for start in starts for offset in range(size)}
        results[
            doc_id,
            len(words),
            len(removed),
            " ".join(word for i, word in enumerate(words) if i not in removed),
        ] += 1
    return results


def make_overlapping_docs(seed: int, size: int) -> list[tuple]:
    """Generate documents mixing random words, repeated words, and slices of a shared passage near the window size."""
    rng = random.Random(seed)
    passage = generate_text(seed, 3 * size).split()

    def generate_fragment() -> str:
        start = rng.randrange(2 * size)
        excerpt = passage[start : start + size + rng.randint(-2, 2)]
        return rng.choice(
            [
                " ".join(excerpt),
                generate_text(rng.getrandbits(32), size),
                "la " * rng.randrange(size + 3),
            ]
        )

    return [
        (
            n,
            rng.choice([" ", "\n", " \t"]).join(
                generate_fragment() for _ in range(rng.randrange(5))
            ),
        )
        for n in range(150)
    ]


def test_repeated_passages_query_matches_reference_sql(spark, data):
    assert count_rows(queries.repeated_passages(spark, data)) == Counter(
        query_corpus(data, queries_sql.REPEATED_PASSAGES)
    )


@pytest.mark.parametrize(
    ("size", "seeds_per_share"), [(1, 1000), (4, 2), (35, 1000), (35, 2)]
)
def test_matches_brute_force_regardless_of_anchor_partitioning(
    spark, size, seeds_per_share
):
    docs = make_overlapping_docs(size, size)
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "13"}):
        actual = count_rows(
            remove_repeated_spans(documents(*docs), size, seeds_per_share),
            *RESULT_COLUMNS
        )
    assert actual == reference_substring_dedup(docs, size)


def test_hash_collisions_do_not_affect_results(spark, monkeypatch):
    span_hashes = substring_dedup.span_hashes
    monkeypatch.setattr(
        substring_dedup, "span_hashes", lambda *spans: span_hashes(*spans) >> 62 << 62
    )
    docs = make_overlapping_docs(2, 8)
    assert count_rows(
        remove_repeated_spans(documents(*docs), 8), *RESULT_COLUMNS
    ) == reference_substring_dedup(docs, 8)


def test_repeated_spans_are_maximal_exact_matches(spark):
    docs = documents(
        (1, "x a b c d e y a b z"),
        (2, "a b c"),
        (3, "c d e w A B C"),
        (4, "p q r - p q r"),
    )
    actual = {
        row.doc_id: ([tuple(span) for span in row.repeats], row.text)
        for row in remove_repeated_spans(docs, 3).collect()
    }
    assert actual == {
        1: ([(1, 6)], "x y a b z"),
        2: ([(0, 3)], ""),
        3: ([(0, 3)], "w A B C"),
        4: ([(0, 3), (4, 7)], "-"),
    }


def test_handles_edge_case_rows(spark):
    assert count_rows(
        remove_repeated_spans(odd_documents()), *RESULT_COLUMNS
    ) == reference_substring_dedup(EDGE_CASE_DOCUMENTS, 35)


@pytest.mark.parametrize("docs", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, docs):
    assert count_rows(
        remove_repeated_spans(documents(*docs)), *RESULT_COLUMNS
    ) == reference_substring_dedup(docs, 35)
