"""Logistic regression with predictions exposed as native column expressions."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.sources.scratch import materialize_with_metrics

# Just enough regularization to keep the weights finite when a feature perfectly separates the classes.
REGULARIZATION = 1e-3


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression with an intercept and one weight per feature column."""

    intercept: float
    weights: dict[str, float]

    def log_odds(self) -> Column:
        return sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )

    def probability(self) -> Column:
        return 1 / (1 + F.exp(-self.log_odds()))


def fit_logistic(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> LogisticModel:
    """Fit a model to a boolean label. Duplicate examples become one weighted row to speed up solver iterations."""
    weighted_examples, class_counts = materialize_with_metrics(
        examples.groupBy(label_col, *feature_cols).count(),
        positive=F.zeroifnull(F.sum(F.when(F.col(label_col), F.col("count")))),
        negative=F.zeroifnull(F.sum(F.when(~F.col(label_col), F.col("count")))),
    )
    if not (class_counts["positive"] and class_counts["negative"]):
        return LogisticModel(
            math.log((class_counts["positive"] + 1) / (class_counts["negative"] + 1)),
            dict.fromkeys(feature_cols, 0.0),
        )

    vectors = weighted_examples.select(
        array_to_vector(F.array(*feature_cols).cast("array<double>")).alias("features"),
        F.col(label_col).cast("double").alias("label"),
        "count",
    )
    model = LogisticRegression(
        weightCol="count", regParam=REGULARIZATION, tol=1e-4
    ).fit(vectors)
    return LogisticModel(
        model.intercept, dict(zip(feature_cols, model.coefficients.toArray().tolist()))
    )
