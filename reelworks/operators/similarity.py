"""Find pairs of films with similar audiences.

This is an exact set-similarity join using prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection", 2008). Each audience is sorted from least to most active viewer. Two similar audiences must share a viewer
in their prefixes, so candidate pairs are generated by joining on the prefixes only. Viewers who watch nearly
everything, and would otherwise cause a near-Cartesian join, sort last and generate no candidates.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.operators.relational import (
    join_skew_aware,
    repartition_evenly,
    with_exclusive_prefix_sum,
)
from reelworks.sources.scratch import materialize

MIN_AUDIENCE = 5
MIN_SIMILARITY = Fraction(3, 10)


def find_similar_films(
    facts: DataFrame,
    threshold: Fraction = MIN_SIMILARITY,
    min_audience: int = MIN_AUDIENCE,
) -> DataFrame:
    """Return all pairs of films whose audiences have a Jaccard ``similarity`` of at least ``threshold``."""
    audiences = materialize(_build_ordered_audiences(facts, min_audience))
    similar_pairs = (
        _generate_candidate_pairs(audiences, threshold)
        .join(audiences.selectExpr("film_id AS small", "user_id"), "small")
        .join(
            audiences.selectExpr("film_id AS large", "user_id"),
            ["large", "user_id"],
            "left_semi",
        )
        .groupBy("small", "n_small", "large", "n_large")
        .agg(F.count("*").alias("n_shared"))
        .filter(F.col("n_shared") >= _min_required_overlap(threshold))
    )
    film_structs = [
        F.struct(F.col(side).alias("id"), F.col(f"n_{side}").alias("viewers"))
        for side in ("small", "large")
    ]
    return similar_pairs.withColumns(
        {"a": F.least(*film_structs), "b": F.greatest(*film_structs)}
    ).selectExpr(
        "a.id AS film_a",
        "b.id AS film_b",
        "n_shared / (n_small + n_large - n_shared) AS similarity",
        "a.viewers AS viewers_a",
        "b.viewers AS viewers_b",
    )


def _build_ordered_audiences(facts: DataFrame, min_audience: int) -> DataFrame:
    """Return the viewers of each film that meets ``min_audience``, with ``n_viewers`` and a zero-based rank (``place``)."""
    film_users = materialize(facts.select("film_id", "user_id").distinct())
    audience_sizes = (
        film_users.groupBy("film_id")
        .agg(F.count("*").alias("n_viewers"))
        .filter(F.col("n_viewers") >= min_audience)
    )
    user_activity = film_users.groupBy("user_id").agg(F.count("*").alias("n_films"))
    viewers = join_skew_aware(
        join_skew_aware(film_users, audience_sizes, ["film_id"], "inner"),
        user_activity,
        ["user_id"],
        "inner",
    )
    return with_exclusive_prefix_sum(
        viewers, ["film_id"], ["n_films", "user_id"], place=F.lit(1)
    ).drop("n_films")


def _generate_candidate_pairs(audiences: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the (``small``, ``large``) audience pairs that can still reach the threshold given their prefix overlap."""

    def get_prefixes(side: str, min_overlap_ratio: Fraction) -> DataFrame:
        suffix_length = _ceil_fraction(F.col("n_viewers"), min_overlap_ratio) - 1
        return audiences.filter(
            F.col("place") < F.col("n_viewers") - suffix_length
        ).select(
            "user_id",
            F.col("film_id").alias(side),
            F.col("n_viewers").alias(f"n_{side}"),
            suffix_length.alias(f"rest_{side}"),
            (F.col("n_viewers") - F.col("place") - 1).alias(f"after_{side}"),
        )

    # Any additional shared viewer must be in at least one suffix, and after the last prefix match in both audiences.
    max_extra_overlap = F.min(
        F.least(F.greatest("rest_small", "rest_large"), "after_small", "after_large")
    )
    return (
        repartition_evenly(get_prefixes("large", threshold))
        .join(get_prefixes("small", 2 * threshold / (1 + threshold)), "user_id")
        .filter("n_small < n_large OR (n_small = n_large AND small < large)")
        .filter(F.col("n_small") >= _ceil_fraction(F.col("n_large"), threshold))
        .groupBy("small", "n_small", "large", "n_large")
        .agg((F.count("*") + max_extra_overlap).alias("most_shared"))
        .filter(F.col("most_shared") >= _min_required_overlap(threshold))
    )


def _min_required_overlap(threshold: Fraction) -> Column:
    return _ceil_fraction(
        F.col("n_small") + F.col("n_large"), threshold / (1 + threshold)
    )


def _ceil_fraction(count: Column, fraction: Fraction) -> Column:
    """Return ``count * fraction`` rounded up to an integer."""
    return F.ceil(count * fraction.numerator / fraction.denominator)
