"""Quality scoring with a k-nearest-neighbours classifier in a latent semantic space (Deerwester et al., 1990).

Each text is a TF-IDF vector with two equally weighted parts: hashed words, and word shapes, which capture all-caps
text, symbols, lists and repeated words. The space is spanned by the leading singular vectors of the whole corpus, found
by subspace iteration. A bounded set of labelled vectors is broadcast, and every text is compared with all of them.
"""

import unicodedata
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame

from reelworks.llm.arrays import (
    build_char_table,
    to_code_points,
    is_letter,
    to_lowercase,
    find_runs,
    shift_array,
    span_hashes,
)
from reelworks.llm.batches import map_texts, sum_over_texts
from reelworks.llm.corpus import sample_labelled_examples

MAX_EXAMPLES = 20_000
DIMENSIONS = 32
NEIGHBOURS = 15

# Of the TERMS features, the first SHAPE_TERMS are word shapes; words are hashed into the rest.
TERMS, SHAPE_TERMS = 4096, 512
# Boundaries of the length buckets used in word shapes.
LENGTH_STEPS = (3, 6, 12)
# Subspace iteration makes PASSES over the corpus and oversamples by SPARE_DIMENSIONS to converge faster.
PASSES, SPARE_DIMENSIONS = 2, 16
# Limit on the number of similarities held in memory at once.
BLOCK_PRODUCTS = 1 << 21
# Weight of the prior (the fraction of positive examples) in each vote; it sets the score when no neighbour is similar.
PRIOR_WEIGHT = 0.01


def _classify_char(character: str) -> int:
    """Return the character's class, from 0 to 7; 0 is whitespace."""
    class_matches = [
        character.isspace(),
        character.isupper(),
        is_letter(character),
        character.isdigit(),
        character in ".,;:",
        character in "!?",
        unicodedata.category(character)[0] == "P",
        True,
    ]
    return class_matches.index(True)


_CHAR_CLASSES = build_char_table(_classify_char, np.uint8)


class LatentSpace(NamedTuple):
    """Each term's inverse document frequency, and the projection ``basis`` with one column per dimension."""

    idf: np.ndarray
    basis: np.ndarray

    def weigh(self, texts: pa.Array) -> np.ndarray:
        """Return the TF-IDF matrix, with one row per text."""
        weights = np.sqrt(_count_terms(texts), dtype=np.float32)
        weights *= self.idf
        _l2_normalise(weights[:, :SHAPE_TERMS])
        _l2_normalise(weights[:, SHAPE_TERMS:])
        return weights

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return a unit-length embedding for each text, or a zero vector if it has no words."""
        return _l2_normalise(self.weigh(texts) @ self.basis)


class QualityModel(NamedTuple):
    """The latent space, and the broadcast embeddings and labels of the training ``examples``."""

    space: LatentSpace
    examples: Broadcast

    def score(self, text: Column | str, n_neighbours: int = NEIGHBOURS) -> Column:
        """Return the fraction of nearest neighbours with label 1, weighted by cosine similarity.

        All examples tied with the k-th neighbour are included. Null texts and texts without words get the prior: the
        smoothed fraction of all examples with label 1.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                predict_knn(self.space.embed(texts), *self.examples.value, n_neighbours)
            )

        return map_texts(text, score_batch, "double")


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = DIMENSIONS,
) -> QualityModel:
    """Fit the latent space on all rows and embed at most ``max_examples`` labelled documents.

    ``labels`` is interpreted as in ``sample_labelled_examples``. With no examples, every text scores 0.5.
    """
    space = fit_latent_space(docs, dimensions)
    vector = map_texts(
        "text", lambda texts: pa.array(list(space.embed(texts))), "array<float>"
    )
    examples = (
        sample_labelled_examples(docs, labels, max_examples)
        .select(vector.alias("vector"), "label")
        .toArrow()
    )
    vectors = (
        examples["vector"].combine_chunks().flatten().to_numpy().reshape(-1, dimensions)
    )
    return QualityModel(
        space,
        docs.sparkSession.sparkContext.broadcast(
            (vectors, examples["label"].to_numpy())
        ),
    )


def fit_latent_space(docs: DataFrame, dimensions: int = DIMENSIONS) -> LatentSpace:
    """Compute the IDF weights and the leading right singular vectors of the TF-IDF matrix of all rows."""
    counts = sum_over_texts(docs, _document_frequencies, TERMS + 1)
    idf = (1 + np.log((counts[-1] + 1) / (counts[:-1] + 1))).astype(np.float32)
    basis = np.random.default_rng(0).standard_normal(
        (TERMS, dimensions + SPARE_DIMENSIONS), np.float32
    )
    for _ in range(PASSES):
        product = sum_over_texts(
            docs, partial(_gram_product, LatentSpace(idf, basis)), basis.size
        )
        basis = np.linalg.svd(
            product.reshape(basis.shape), full_matrices=False
        ).U.astype(np.float32)
    return LatentSpace(idf, basis[:, :dimensions].copy())


def predict_knn(
    queries: np.ndarray, vectors: np.ndarray, labels: np.ndarray, n_neighbours: int
) -> np.ndarray:
    """Return the similarity-weighted mean label of each query's nearest neighbours.

    Expects unit vectors. The search is brute force and processes the queries in blocks.
    """
    votes = np.full(len(queries), PRIOR_WEIGHT * (labels.sum() + 1) / (len(labels) + 2))
    weights = np.full(len(queries), PRIOR_WEIGHT)
    block_size = BLOCK_PRODUCTS // (len(labels) + 1) + 1
    kth_index = max(len(labels) - n_neighbours, 0)
    for start in range(0, len(queries) if len(labels) else 0, block_size):
        similarities = queries[start : start + block_size] @ vectors.T
        thresholds = np.maximum(
            np.partition(similarities, kth_index, axis=1)[:, kth_index, None], 1e-6
        )
        rows, neighbours = np.divmod(
            np.flatnonzero(similarities >= thresholds), len(labels)
        )
        votes += np.bincount(
            start + rows,
            similarities[rows, neighbours] * labels[neighbours],
            len(queries),
        )
        weights += np.bincount(
            start + rows, similarities[rows, neighbours], len(queries)
        )
    return votes / weights


def _count_terms(texts: pa.Array) -> np.ndarray:
    code_points, text_starts, _ = to_code_points(texts)
    char_classes = _CHAR_CLASSES.take(code_points, mode="clip")
    starts, ends = find_runs(char_classes > 0)
    rows = np.repeat(
        np.arange(len(texts)),
        np.diff(np.searchsorted(starts, text_starts), append=len(starts)),
    )
    word_hashes = (
        span_hashes(to_lowercase(code_points), starts, ends) >> np.uint64(1)
    ).view(np.int64)
    is_repeat = (word_hashes == shift_array(word_hashes, 1)) & (
        rows == shift_array(rows, 1)
    )
    length_buckets = sum(ends - starts >= threshold for threshold in LENGTH_STEPS)
    shapes = (
        (length_buckets * 2 + is_repeat) * 8 + char_classes[starts]
    ) * 8 + char_classes[ends - 1]
    flat_indices = rows * TERMS + np.stack(
        [shapes, SHAPE_TERMS + word_hashes % (TERMS - SHAPE_TERMS)]
    )
    return np.bincount(flat_indices.ravel(), minlength=len(texts) * TERMS).reshape(
        len(texts), TERMS
    )


def _document_frequencies(texts: pa.Array) -> np.ndarray:
    return np.append(np.count_nonzero(_count_terms(texts), axis=0), len(texts))


def _gram_product(space: LatentSpace, texts: pa.Array) -> np.ndarray:
    weights = space.weigh(texts)
    return (weights.T @ (weights @ space.basis)).astype(np.float64)


def _l2_normalise(rows: np.ndarray) -> np.ndarray:
    rows /= np.maximum(np.sqrt(np.vecdot(rows, rows)), 1e-12)[:, None]
    return rows
