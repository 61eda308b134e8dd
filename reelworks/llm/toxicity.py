"""Score deobfuscated texts for toxicity.

The model is a sparse logistic regression on the terms and length of the deobfuscated text. Term weights are
non-negative, so friendly words cannot cancel out an insult. Each word contributes its exact form, its form with
repeated letters collapsed (an elongated letter may originally have been single or double), and its stems, which
generalize to unseen inflections.

Every term associated with toxic examples is used in training. The examples stay on the executors, which aggregate the
gradient.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelworks.llm.arrays import (
    build_char_table,
    is_letter,
    lengths_to_offsets,
    find_runs,
    shift_array,
    span_hashes,
)
from reelworks.llm.batches import map_texts, pieces
from reelworks.llm.corpus import sample_labelled_examples
from reelworks.llm.deobfuscation import Deobfuscator, train_deobfuscator
from reelworks.operators.bloom import narrowed_to
from reelworks.operators.relational import with_exclusive_prefix_sum
from reelworks.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

MAX_EXAMPLES = 50_000
THRESHOLD = 0.5

# Size of the weight vector. If more terms than this are selected, some share a weight.
WEIGHT_SLOTS = 1 << 18
# Prefix lengths used as word stems.
STEM_LENGTHS = (4, 5, 6, 7)
# Number of hash bits in the prefilter that rejects most terms before the vocabulary lookup.
FILTER_BITS = 20

# A weight's L1 penalty is PENALTY divided by its term's evidence, which drops terms that merely co-occur with insults.
PENALTY, BREVITY_EVIDENCE = 3, 10
FITTING_STEPS, TOLERANCE = 60, 1e-3

_IS_LETTER = build_char_table(is_letter, bool)


class ToxicityModel(NamedTuple):
    """A trained model: term hashes in ascending order (``terms``), their ``weights``, a length weight and a bias."""

    deobfuscator: Deobfuscator
    terms: np.ndarray
    weights: np.ndarray
    brevity_weight: float
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text as a whole is toxic.

        Null and empty texts score like short non-toxic ones. Long texts are processed in pieces with the same result.
        """
        return map_texts(text, self._scores, "double")

    def _scores(self, texts: pa.Array) -> pa.Array:
        prefilter = np.zeros(1 << FILTER_BITS, bool)
        hash_mask = (1 << FILTER_BITS) - 1
        prefilter[self.terms & hash_mask] = True
        hits, n_words = [], 0
        for piece in pieces(texts):
            terms, offsets, n_piece_words = _extract_terms(self.deobfuscator, piece)
            positions = np.flatnonzero(prefilter[terms & hash_mask])
            positions = positions[np.isin(terms[positions], self.terms)]
            rows = np.searchsorted(offsets, positions, "right") - 1
            hits.append(rows << 32 | np.searchsorted(self.terms, terms[positions]))
            n_words += n_piece_words
        pairs, term_counts = np.unique(np.concatenate(hits), return_counts=True)
        term_scores = np.bincount(
            pairs >> 32,
            self.weights[pairs & 0xFFFFFFFF] * _saturate_term_frequency(term_counts),
            len(texts),
        )
        return pa.array(
            _sigmoid(
                term_scores
                + self.brevity_weight * _brevity_feature(n_words)
                + self.bias
            )
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    weight_slots: int = WEIGHT_SLOTS,
) -> ToxicityModel:
    """Train the deobfuscator on all documents and the term weights on at most ``max_examples`` labelled ones.

    See ``sample_labelled_examples`` for the ``labels`` format. Without toxic examples, every text scores below 0.5.
    """
    deobfuscator = train_deobfuscator(docs)
    feature_schema = "struct<brevity double, terms array<struct<term long, uses int>>>"
    features = map_texts(
        "text", partial(_extract_features, deobfuscator), feature_schema
    ).alias("described")
    with scratch_scope():
        # Store one row per term so the examples can be read back in small batches.
        term_counts = materialize(
            sample_labelled_examples(docs, labels, max_examples)
            .select(F.monotonically_increasing_id().alias("example"), "label", features)
            .select(
                "example",
                "label",
                "described.brevity",
                F.inline_outer("described.terms"),
            )
        )
        examples, example_metrics = materialize_with_metrics(
            term_counts.drop("term", "uses").distinct(),
            n=F.count("*"),
            n_toxic=F.count_if(F.col("label") == 1),
        )
        base_rate = (example_metrics["n_toxic"] + 0.1) / (example_metrics["n"] + 1)
        if example_metrics["n_toxic"] in (0, example_metrics["n"]):
            bias = np.log(base_rate / (1 - base_rate))
            return ToxicityModel(
                deobfuscator, np.zeros(0, np.int64), np.zeros(0), 0, bias
            )

        indexed_terms = with_exclusive_prefix_sum(
            materialize(_select_toxic_terms(term_counts, base_rate)),
            [],
            ["term"],
            slot=F.lit(1),
        )
        toxic_terms, term_metrics = materialize_with_metrics(
            indexed_terms.withColumn("slot", F.col("slot") % weight_slots),
            n=F.count("*"),
        )
        toxic_term_counts = narrowed_to(term_counts, toxic_terms, ["term"]).join(
            toxic_terms, "term"
        )
        vectors = _build_feature_vectors(
            examples, toxic_term_counts, min(term_metrics["n"], weight_slots)
        )
        *weights, brevity_weight, bias = _fit_nonnegative_weights(
            vectors, example_metrics["n"]
        )
        nonzero_slots = docs.sparkSession.createDataFrame(
            pa.table({"slot": np.flatnonzero(weights)})
        )
        selected_terms = (
            toxic_terms.join(nonzero_slots, "slot").toArrow().sort_by("term")
        )
    weights = (
        np.take(weights, selected_terms["slot"].to_numpy())
        * selected_terms["evidence"].to_numpy()
    )
    return ToxicityModel(
        deobfuscator, selected_terms["term"].to_numpy(), weights, brevity_weight, bias
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving duplicates and all columns."""
    return docs.filter(model.score("text") < threshold)


def _select_toxic_terms(term_counts: DataFrame, base_rate: float) -> DataFrame:
    """Select terms whose toxicity rate is well above the base rate, with the log-likelihood ratio as ``evidence``."""
    n, n_toxic = F.col("n"), F.col("n_toxic")
    rate = (n_toxic + base_rate) / (n + 1)
    evidence = n_toxic * F.log(rate / base_rate) + (n - n_toxic) * F.log(
        (1 - rate) / (1 - base_rate)
    )
    return (
        term_counts.filter("term IS NOT NULL")
        .groupBy("term")
        .agg(F.count("*").alias("n"), F.sum("label").alias("n_toxic"))
        .filter((n_toxic > 1) & (rate > base_rate + (1 - base_rate) / 4))
        .select("term", evidence.alias("evidence"))
    )


def _build_feature_vectors(
    examples: DataFrame, term_counts: DataFrame, n_slots: int
) -> DataFrame:
    """Return each example's ``label`` and sparse ``features``, scaled by evidence to give per-feature penalties."""
    terms = term_counts.select(
        "example",
        "label",
        "slot",
        (_saturate_term_frequency(F.col("uses")) * F.col("evidence")).alias("value"),
    )
    brevity = examples.select(
        "example", "label", F.lit(n_slots), F.col("brevity") * BREVITY_EVIDENCE
    )
    # Match Spark's Parquet layout for sparse vectors so the column can be read back as VectorUDT.
    vector_expr = f"(0Y AS type, {n_slots + 1} AS size, entries.slot AS indices, entries.value AS values)"
    materialized = materialize(
        terms.union(brevity)
        .groupBy("example", "label", F.col("slot").cast("int").alias("slot"))
        .agg(F.sum("value").alias("value"))
        .groupBy("example", "label")
        .agg(F.sort_array(F.collect_list(F.struct("slot", "value"))).alias("entries"))
        .selectExpr("label", f"{vector_expr} AS features")
    )
    schema = StructType().add("label", "integer").add("features", VectorUDT())
    return materialized.sparkSession.read.schema(schema).parquet(
        *materialized.inputFiles()
    )


def _fit_nonnegative_weights(vectors: DataFrame, n_examples: int) -> np.ndarray:
    """Return non-negative weights followed by the bias, masking negatively weighted features and refitting."""
    lasso = LogisticRegression(
        regParam=PENALTY / n_examples,
        elasticNetParam=1,
        standardization=False,
        maxIter=FITTING_STEPS,
        tol=TOLERANCE,
    )
    model = lasso.fit(vectors)
    while (weights := model.coefficients.toArray()).min() < 0:
        mask = ElementwiseProduct(
            scalingVec=(weights > 0) * 1.0, inputCol="features", outputCol="masked"
        )
        model = lasso.setFeaturesCol("masked").fit(mask.transform(vectors))
    return np.append(weights, model.intercept)


def _saturate_term_frequency(term_counts: np.ndarray | Column) -> np.ndarray | Column:
    """Return the saturated term frequency: 1 for a single occurrence, with diminishing returns after that."""
    return 3 * term_counts / (term_counts + 2)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _brevity_feature(n_words: np.ndarray) -> np.ndarray:
    """Return a feature that decreases with length (0 at 100 words), as long texts match more terms by chance."""
    return -np.log((n_words + 50) / 150)


def _extract_terms(
    deobfuscator: Deobfuscator, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the term hashes of all deobfuscated words, each text's offsets into them, and its word count."""
    codes, text_starts, _ = deobfuscator.restore(texts)
    letter_mask = _IS_LETTER.take(codes, mode="clip")
    is_run_start = codes != shift_array(codes, 1)
    word_spans, (starts, ends) = find_runs(letter_mask), find_runs(
        letter_mask[is_run_start]
    )
    stem_ends = [np.minimum(starts + length, ends) for length in STEM_LENGTHS]
    exact = span_hashes(codes, *word_spans)
    collapsed, *stems = span_hashes(
        codes[is_run_start], starts, np.stack([ends, *stem_ends])
    )
    # Invert stem hashes so that a stem does not collide with a whole word of the same spelling.
    terms = np.column_stack([exact, collapsed, *(~stem for stem in stems)])
    term_mask = np.column_stack(
        [
            ends > starts,
            collapsed != exact,
            *(ends - starts >= length for length in STEM_LENGTHS),
        ]
    )
    word_offsets = np.searchsorted(word_spans[0], np.append(text_starts, len(codes)))
    return (
        terms[term_mask].view(np.int64),
        lengths_to_offsets(term_mask.sum(axis=1))[word_offsets],
        np.diff(word_offsets),
    )


def _extract_features(deobfuscator: Deobfuscator, texts: pa.Array) -> pa.Array:
    terms_by_piece, n_words = [], 0
    for piece in pieces(texts):
        terms, offsets, n_piece_words = _extract_terms(deobfuscator, piece)
        terms_by_piece.append(np.split(terms, offsets[1:-1]))
        n_words += n_piece_words
    counts_by_text = [
        pa.chunked_array(text_terms).value_counts()
        for text_terms in zip(*terms_by_piece)
    ]
    distinct_terms, term_counts = pa.concat_arrays(counts_by_text).flatten()
    entries = pa.StructArray.from_arrays(
        [distinct_terms, term_counts.cast(pa.int32())], ["term", "uses"]
    )
    term_lists = pa.ListArray.from_arrays(
        lengths_to_offsets(np.fromiter(map(len, counts_by_text), np.int64)), entries
    )
    return pa.StructArray.from_arrays(
        [_brevity_feature(n_words), term_lists], ["brevity", "terms"]
    )
