from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from reelworks.llm import quality, queries
from reelworks.llm.corpus import sample_labelled_examples
from reelworks.llm.quality import (
    PRIOR_WEIGHT,
    fit_latent_space,
    train_quality_model,
    predict_knn,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    count_rows,
    documents,
    make_labels,
    odd_documents,
    generate_text,
)


def test_query_is_accurate_on_held_out_documents(spark, data):
    scores = queries.quality_scores(spark, data).join(
        queries.read_table(spark, data, "labels"), "doc_id"
    )
    confusion_matrix = count_rows(scores.filter("held_out"), "quality", "predicted")
    assert (
        confusion_matrix[0, 0] >= 10
        and confusion_matrix[1, 0] + confusion_matrix[0, 1] <= 2
    )


def test_scores_match_brute_force_knn(spark):
    texts = [
        f"{generate_text(n % 9, 20)} {generate_text(100 + n, 30)}" for n in range(150)
    ]
    docs = documents(*enumerate(texts))
    labels = np.random.default_rng(0).integers(2, size=100)
    model = train_quality_model(docs, make_labels(*enumerate(labels.tolist())))
    vectors = np.concatenate([model.space.embed(pa.array([text])) for text in texts])
    expected = []
    for similarities in vectors @ vectors[:100].T:
        nearest = np.argsort(-similarities)[: quality.NEIGHBOURS]
        votes = (
            similarities[nearest] @ labels[nearest]
            + PRIOR_WEIGHT * (labels.sum() + 1) / 102
        )
        expected.append(votes / (similarities[nearest].sum() + PRIOR_WEIGHT))
    scores = sorted(docs.select("doc_id", model.score("text")).collect())
    assert [score for _, score in scores] == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize(
    ("query", "fold"),
    [
        (queries.quality_scores, queries.QUALITY_FOLD),
        (queries.toxicity_scores, queries.TOXICITY_FOLD),
    ],
    ids=["quality", "toxicity"],
)
def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path, query, fold):
    # The toxic text is synthetic test data.
    docs = documents(
        *((n, generate_text(n, 30) + ("" if n % 4 else " idiot")) for n in range(120))
    ).coalesce(1)
    scores = []
    for flipped in (False, True):
        label = ((docs.doc_id % 4 == 0) != (fold.held_out() & flipped)).cast("int")
        labels = docs.select("doc_id", label.alias("toxic"), label.alias("quality"))
        docs.write.parquet(f"{tmp_path}/{flipped}/documents.parquet")
        labels.write.parquet(f"{tmp_path}/{flipped}/labels.parquet")
        scores.append(
            [
                row.score
                for row in sorted(query(spark, f"{tmp_path}/{flipped}").collect())
            ]
        )
    assert scores[0] == pytest.approx(scores[1], abs=1e-6)


def test_blockwise_knn_matches_brute_force(monkeypatch):
    monkeypatch.setattr(quality, "BLOCK_PRODUCTS", 700)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(150, 6))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    query_vectors = vectors[:50]
    train_vectors = vectors[50:]
    labels = np.arange(100) % 2
    expected = []
    for similarities in query_vectors @ train_vectors.T:
        nearest = np.argsort(-similarities)[:5]
        votes = similarities[nearest] @ labels[nearest] + PRIOR_WEIGHT / 2
        expected.append(votes / (similarities[nearest].sum() + PRIOR_WEIGHT))
    assert predict_knn(query_vectors, train_vectors, labels, 5) == pytest.approx(
        expected
    )


def test_knn_includes_ties_and_ignores_negative_similarities():
    train_vectors = np.array([[1.0, 0], [1, 0], [1, 0], [-1, 0]])
    labels = np.array([1, 0, 0, 1])
    for n_neighbours in (1, 9):
        assert predict_knn(
            np.array([[1.0, 0], [0, 0]]), train_vectors, labels, n_neighbours
        ) == pytest.approx([1 / 3, 1 / 2], abs=1e-3)


def test_latent_space_approximates_exact_svd(spark):
    texts = [
        f"{generate_text(n % 6, 60)} {generate_text(100 + n, 5)}" for n in range(120)
    ]
    latent_space = fit_latent_space(documents(*enumerate(texts)).repartition(3), 6)
    matrix = latent_space.weigh(pa.array(texts))
    assert ((matrix @ latent_space.basis) ** 2).sum() > 0.99 * (
        np.linalg.svd(matrix, compute_uv=False)[:6] ** 2
    ).sum()


def test_labelled_sample_is_capped_and_drawn_from_existing_documents(spark):
    docs = documents(*((n, str(n)) for n in range(30)))
    labels = make_labels(*((n, 1) for n in range(1000)))
    sample = count_rows(sample_labelled_examples(docs, labels, 10))
    assert len(sample) == 10 and sample == count_rows(
        sample_labelled_examples(docs.repartition(5), labels, 10)
    )


def test_edge_case_rows(spark):
    docs = odd_documents()
    edge_case_labels = make_labels(
        (1, 1), (4, 0), (5, 1), (5, 1), (5, 0), (6, 1), (3, None), (None, 0), (99, 0)
    )
    scores = docs.select(
        "doc_id", train_quality_model(docs, edge_case_labels).score("text")
    ).collect()
    assert Counter(doc_id for doc_id, score in scores if 0 <= score <= 1) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert [score for doc_id, score in scores if doc_id in (1, 2, 3)] == pytest.approx(
        [4 / 6] * 3
    )


def test_score_defaults_to_one_half_without_training_examples(spark):
    untrained = train_quality_model(documents(), make_labels())
    assert count_rows(
        documents((1, "some text")).select(untrained.score("text"))
    ) == Counter([(0.5,)])
    assert documents().select(untrained.score("text")).collect() == []
