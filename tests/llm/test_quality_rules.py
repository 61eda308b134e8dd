"""The low-quality texts in these tests are synthetic."""

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from reelworks.llm import batches, quality_rules, queries
from reelworks.llm.arrays import GOLDEN_RATIO_64
from reelworks.llm.batches import hash_strings
from reelworks.llm.quality_rules import (
    BUCKET_BITS,
    METRIC_COLUMNS,
    N_BUCKETS,
    train_quality_filter,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    count_rows,
    documents,
    odd_documents,
    generate_text,
    split_on_whitespace,
)


def reference_metrics(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def reference_scores(texts: list[str], trusted_texts: list[str]) -> list[float]:
    def extract_features(text: str) -> tuple[int, list[int]]:
        word_hashes = hash_strings(
            pa.array(split_on_whitespace(text), pa.string())
        ).tolist()
        bigram_hashes = [
            (a * GOLDEN_RATIO_64 + b) * GOLDEN_RATIO_64 % 2**64
            for a, b in zip(word_hashes, word_hashes[1:])
        ]
        buckets = [value >> 64 - BUCKET_BITS for value in word_hashes + bigram_hashes]
        return sum(buckets[: len(word_hashes)]) % 2, buckets

    def count_out_of_fold(corpus: list[str], fold: int) -> Counter:
        return Counter(
            bucket
            for text_fold, buckets in map(extract_features, corpus)
            if text_fold != fold
            for bucket in buckets
        )

    models = [
        (count_out_of_fold(texts, fold), count_out_of_fold(trusted_texts, fold))
        for fold in (0, 1)
    ]
    scores = []
    for fold, buckets in map(extract_features, texts):
        raw_counts, target_counts = models[fold]
        n_raw, n_target = (
            raw_counts.total() + N_BUCKETS,
            target_counts.total() + N_BUCKETS,
        )
        ratios = [
            (target_counts[bucket] * n_raw / (raw_counts[bucket] + 1) + N_BUCKETS)
            / n_target
            for bucket in buckets
        ]
        scores.append(sum(map(math.log, ratios)) / len(ratios))
    return scores


def test_query_matches_reference_metrics_and_classifies_held_out_documents(spark, data):
    results = queries.quality_verdicts(spark, data)
    docs = queries.read_table(spark, data, "documents").collect()
    expected = Counter((doc.doc_id, *reference_metrics(doc.text)) for doc in docs)
    assert count_rows(results, "doc_id", *METRIC_COLUMNS, "base_failed") == expected

    labelled = results.join(queries.read_table(spark, data, "labels"), "doc_id").filter(
        "NOT base_failed"
    )
    confusion_matrix = count_rows(
        labelled.filter("held_out OR quality = 0"), "quality", "kept"
    )
    assert (
        confusion_matrix[1, True] > 19 * confusion_matrix[1, False]
        and confusion_matrix[0, False] > confusion_matrix[0, True]
    )


def test_random_text_metrics_match_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b ",
        "é#",
        "\n",
        "\r\n",
        "\x0b",
        "\xa0",
        "\x1c",
        "<\U0001f3ac>",
    ]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(3, 11)], k=rng.randrange(70)))
        for _ in range(500)
    ]
    docs = documents(*enumerate(texts))
    results = train_quality_filter(docs, docs).judge(docs)
    assert count_rows(results, "text", *METRIC_COLUMNS, "base_failed") == Counter(
        (text, *reference_metrics(text)) for text in texts
    )


def test_scores_and_percentile_threshold_match_reference_regardless_of_partitioning(
    spark,
):
    texts = [generate_text(n, 150) for n in range(300)] + [
        generate_text(n, 150).upper().replace(" ", "!! ") for n in range(60)
    ]
    docs = documents(*enumerate(texts))
    baseline, repartitioned = (
        train_quality_filter(df, df.filter("doc_id < 200"), percent_kept=95)
        .judge(df)
        .orderBy("doc_id")
        .collect()
        for df in (docs.coalesce(1), docs.repartition(13))
    )
    assert baseline == repartitioned
    assert [row.log_ratio for row in baseline] == pytest.approx(
        reference_scores(texts, texts[:200]), abs=0.002
    )
    threshold = sorted(row.log_ratio for row in baseline[:200])[10]
    assert [row.kept for row in baseline] == [
        row.log_ratio >= threshold for row in baseline
    ]
    assert sum(row.kept for row in baseline[200:300]) > 85 and not any(
        row.kept for row in baseline[300:]
    )


def test_edge_case_rows_use_only_base_rules_without_trusted_documents(spark):
    docs = odd_documents()
    untrained = train_quality_filter(docs, documents())
    expected = Counter(
        (doc_id, *reference_metrics(text), not reference_metrics(text)[-1], 0)
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert (
        count_rows(
            untrained.judge(docs),
            "doc_id",
            *METRIC_COLUMNS,
            "base_failed",
            "kept",
            "log_ratio"
        )
        == expected
    )
    assert count_rows(untrained.keep(docs)) == Counter(
        row for row in count_rows(docs).elements() if not reference_metrics(row[1])[-1]
    )


@pytest.mark.parametrize(
    "filler",
    ["ab ", "a b c d e f g h i\n", " \n\n"],
    ids=["one word", "one line", "blanks"],
)
def test_chunking_preserves_metrics_and_ngram_counts_and_bounds_memory(
    monkeypatch, filler
):
    text = "\n".join(generate_text(n % 70, 1500) + " " + filler * 9 for n in range(100))
    texts = pa.array([text])
    log_ratios = np.random.default_rng(0).integers(-9000, 9000, 2 * N_BUCKETS)
    evaluate = quality_rules.QualityFilter(
        quality_rules.BaseRules(), log_ratios, 0
    )._verdicts
    unchunked = evaluate(texts)
    counts = quality_rules._count_ngrams(texts)
    monkeypatch.setattr(batches, "CHUNK_BYTES", texts.nbytes // 50)
    monkeypatch.setattr(quality_rules, "WORDS_AT_ONCE", 3001)
    tracemalloc.start()
    try:
        chunked, (_, peak_bytes) = evaluate(texts), tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    metrics = reference_metrics(text)
    assert (
        chunked == unchunked
        and tuple(unchunked[0].as_py().values())[: len(metrics)] == metrics
    )
    assert (
        np.array_equal(quality_rules._count_ngrams(texts), counts)
        and counts.sum() == 2 * metrics[0] - 1
    )
    assert peak_bytes < 40 * metrics[0]


def test_empty_input(spark):
    assert (
        train_quality_filter(documents(), odd_documents()).judge(documents()).count()
        == 0
    )
