import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from reelworks.llm import gru, lm_scoring, queries, queries_sql
from reelworks.llm.arrays import lengths_to_offsets
from reelworks.llm.gru import Gru
from reelworks.llm.lm_scoring import train_language_model
from tests.compare import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    count_rows,
    query_corpus,
    documents,
    odd_documents,
    generate_text,
    split_on_whitespace,
)


@pytest.fixture
def network() -> Gru:
    base_network = Gru(np.array([0, 1, 3, 7]), 4)
    return base_network.with_weights(
        np.random.default_rng(1).normal(0, 0.8, len(base_network.flat))
    )


def reference_log_likelihood(network: Gru, symbols: np.ndarray) -> float:
    def log_softmax(logits: np.ndarray) -> np.ndarray:
        return logits - np.log(np.exp(logits).sum())

    weights = network.views(network.flat)
    state = np.zeros(network.hidden)
    prev_symbol = network.start
    total = 0
    for symbol in symbols:
        input_proj, hidden_proj = np.split(weights.inputs[:, prev_symbol], 3), np.split(
            weights.recurrent @ state, 3
        )
        update, reset = (
            1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate])) for gate in (0, 1)
        )
        state = (1 - update) * state + update * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id = network.class_of[symbol]
        class_start, class_end = network.bounds[class_id : class_id + 2]
        total += log_softmax(weights.classes @ [*state, 1])[class_id]
        total += log_softmax(weights.members[class_start:class_end] @ [*state, 1])[
            symbol - class_start
        ]
        prev_symbol = symbol
    return total


@pytest.mark.parametrize("window", [1, 11, 10_000])
def test_windowed_log_likelihoods_match_reference(network, monkeypatch, window):
    monkeypatch.setattr(gru, "WINDOW_SYMBOLS", window)
    docs = [np.random.default_rng(n).integers(7, size=n) for n in (5, 1, 90, 5, 33)]
    actual = network.log_likelihoods(
        np.concatenate(docs), lengths_to_offsets(np.array([len(doc) for doc in docs]))
    )
    assert actual == pytest.approx(
        [reference_log_likelihood(network, doc) for doc in docs]
    )


def test_symbol_pair_probabilities_sum_to_one(network):
    pairs = np.array([(a, b) for a in range(7) for b in range(7)]).ravel()
    assert np.exp(
        network.log_likelihoods(pairs, np.arange(0, 99, 2))
    ).sum() == pytest.approx(1)


@pytest.mark.parametrize("shift", [-500, -60, 60, 500])
def test_extreme_logits_do_not_overflow_or_underflow_in_float32(network, shift):
    symbols = np.arange(7)
    shifted = network.with_weights(network.flat.astype(np.float32))
    weights = shifted.views(shifted.flat)
    weights.classes[:, -1] += shift
    weights.members[:, -1] += shift
    expected = [reference_log_likelihood(network, symbols)]
    assert shifted.log_likelihoods(symbols, np.array([0, 7])) == pytest.approx(
        expected, rel=1e-4
    )


def test_gradient_matches_finite_differences(network):
    targets = np.array([[3, 0], [1, 6], [5, 2], [2, 2], [0, 4]])
    inputs = np.array([[7, 7], [3, 0], [1, 7], [5, 2], [2, 2]])

    def compute_loss(flat_weights: np.ndarray) -> float:
        docs = [targets[:, 0], targets[:2, 1], targets[2:, 1]]
        return -sum(
            reference_log_likelihood(network.with_weights(flat_weights), doc)
            for doc in docs
        )

    perturbations = 1e-6 * np.eye(len(network.flat))
    expected = [
        (compute_loss(network.flat + delta) - compute_loss(network.flat - delta)) / 2e-6
        for delta in perturbations
    ]
    assert network.gradient(inputs, targets, np.zeros((4, 2)))[0] == pytest.approx(
        expected, abs=1e-6
    )


def test_query_matches_reference_sql_and_beats_baseline_on_held_out_text(spark, data):
    scores = queries.language_model_scores(spark, data).collect()
    assert_same_rows(
        [row[:-1] for row in scores], query_corpus(data, queries_sql.ADD_ONE_SCORES)
    )
    held_out = [row for row in scores if row.held_out]
    assert sum(row.score - row.base_score for row in held_out) > 0.25 * sum(
        row.n_tokens for row in held_out
    )


def test_model_learns_long_range_dependencies(spark):
    sentences = ["red and then again round ", "blue and then again square "]
    rng = np.random.default_rng(0)
    model = train_language_model(
        documents(*((n, "".join(rng.choice(sentences, 20))) for n in range(1500)))
    )
    eval_docs = documents(
        (1, sentences[0]),
        (2, "red and then again square"),
        (3, "round again then and red"),
    )
    matched_score, mismatched_score, reversed_score = (
        row.score for row in sorted(model.score(eval_docs).collect())
    )
    assert matched_score > mismatched_score + 1 and mismatched_score > reversed_score


def test_scores_do_not_depend_on_which_counts_are_broadcast(spark):
    docs = documents(*((n, generate_text(n, 80)) for n in range(40)))
    train_docs = docs.filter("doc_id < 30")
    joined_scores, broadcast_scores = (
        train_language_model(train_docs, network_tokens=20, table_tokens=n).score(docs)
        for n in (0, 10_000)
    )
    assert_same_rows(joined_scores.collect(), broadcast_scores.collect())


def test_scores_do_not_depend_on_partitioning(spark):
    docs = documents(*((n, generate_text(n, 80)) for n in range(300)))
    baseline, repartitioned = (
        train_language_model(df, shard_tokens=700).score(df)
        for df in map(docs.repartition, (4, 64))
    )
    assert [row.score for row in sorted(baseline.collect())] == pytest.approx(
        [row.score for row in sorted(repartitioned.collect())]
    )


def test_rare_word_minhash_bucket_depends_on_prefix_and_suffix():
    words = [generate_text(n, 4).replace(" ", "") for n in range(2000)]
    for variants in (
        ["same" + word for word in words],
        [word + "same" for word in words],
    ):
        buckets = lm_scoring._minhash_buckets(pa.array(variants))
        assert (
            len(set(buckets)) > 100
            and list(buckets)
            == list(lm_scoring._minhash_buckets(pa.array(variants[::-1])))[::-1]
        )


def test_edge_case_rows(spark):
    docs = odd_documents()
    model = train_language_model(docs)
    scores = model.score(docs)
    lengths = [
        (doc_id, len(split_on_whitespace(text)) + 1) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert (
        count_rows(scores, "doc_id", "n_tokens")
        == count_rows(scores, "doc_id", "n_known")
        == Counter(lengths)
    )
    assert model.n_tokens == sum(length for _, length in lengths)
    assert all(-math.inf < row.score < 0 for row in scores.collect())


def test_empty_input(spark):
    untrained = train_language_model(documents())
    assert untrained.score(documents()).count() == 0
    (row,) = untrained.score(documents((1, "a b"))).collect()
    assert row[:4] == (1, 3, 0, 0) and row.score < 0
