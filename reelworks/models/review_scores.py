"""Predict review scores with a linear regression on the film's stored rating, plus film and user biases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.operators.relational import join_skew_aware
from reelworks.sources.scratch import materialize, materialize_with_metrics

# Each bias is shrunk towards 0 by adding this many pseudo-reviews with zero residual.
FILM_SHRINKAGE = 3
USER_SHRINKAGE = 1


def predict_scores(pairs: DataFrame, reviews: DataFrame, films: DataFrame) -> DataFrame:
    """Add a ``predicted`` score from 0 to 10 to each ``film_id`` and ``user_id`` pair. Either id may be unknown."""
    ratings = films.select("film_id", "rating")
    valid_reviews = (
        reviews.filter(F.col("score").between(0, 10))
        .select("film_id", "user_id", "score")
        .distinct()
    )
    training, metrics = materialize_with_metrics(
        valid_reviews.join(ratings, "film_id", "left"),
        mean=F.avg("score"),
        intercept=F.regr_intercept("score", "rating"),
        slope=F.regr_slope("score", "rating"),
    )
    linear_prediction = F.lit(metrics["intercept"]) + F.lit(metrics["slope"]) * F.col(
        "rating"
    )
    prior = F.coalesce(linear_prediction, F.lit(metrics["mean"]), F.lit(5.0))

    film_bias = materialize(
        _estimate_bias(training, "film_id", prior, FILM_SHRINKAGE, "film_bias")
    )
    film_baseline = prior + F.zeroifnull("film_bias")
    user_bias = _estimate_bias(
        join_skew_aware(training, film_bias, ["film_id"]),
        "user_id",
        film_baseline,
        USER_SHRINKAGE,
        "user_bias",
    )

    with_biases = join_skew_aware(
        join_skew_aware(pairs.join(ratings, "film_id", "left"), film_bias, ["film_id"]),
        user_bias,
        ["user_id"],
    )
    predicted = F.greatest(
        F.lit(0.0), F.least(F.lit(10.0), film_baseline + F.zeroifnull("user_bias"))
    )
    return with_biases.select(*pairs.columns, predicted.alias("predicted"))


def _estimate_bias(
    training: DataFrame, key: str, baseline: Column, shrinkage: int, output_col: str
) -> DataFrame:
    return training.groupBy(key).agg(
        (F.sum(F.col("score") - baseline) / (F.count("*") + shrinkage)).alias(
            output_col
        )
    )
