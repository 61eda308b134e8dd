"""Compute film ratings from vote-weighted reviews and award wins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.functions.values import map_values
from reelworks.operators.relational import union_all, semi_join
from reelworks.policy import AWARD_BONUS, MAX_AWARD_BONUS, REVIEW_WEIGHT

# Decimal sums do not depend on row order, so reruns and streaming jobs give identical ratings and chart positions.
EXACT_DECIMAL_TYPE = "decimal(38,18)"


def weight_valid_reviews(reviews: DataFrame) -> DataFrame:
    """Keep reviews with a valid score and add ``weight``: the net votes, or ``1 / abs(net votes)`` if negative."""
    net_votes = F.col("upvotes").cast("bigint") - F.col("downvotes")
    weight = F.when(net_votes >= 0, net_votes).otherwise(-1 / net_votes)
    return reviews.filter(F.col("score").between(0, 10)).select(
        "film_id", "user_id", "score", weight.alias("weight")
    )


def weight_distinct_reviews(reviews: DataFrame) -> DataFrame:
    """Return the deduplicated valid reviews with their ``weight``."""
    return weight_valid_reviews(reviews).distinct()


def aggregate_review_sums(
    weighted_reviews: DataFrame, *previous_sums: DataFrame
) -> DataFrame:
    """Aggregate ``n_reviews``, ``weight_sum`` and ``score_sum`` per film, merging in any previous sums."""
    measures = {
        "n_reviews": F.lit(1),
        "weight_sum": F.col("weight").cast(EXACT_DECIMAL_TYPE),
        "score_sum": (F.col("weight") * F.col("score")).cast(EXACT_DECIMAL_TYPE),
    }
    partial_sums = union_all(
        [
            weighted_reviews.withColumns(measures).select("film_id", *measures),
            *previous_sums,
        ]
    )
    return partial_sums.groupBy("film_id").agg(
        *(F.sum(name).alias(name) for name in measures)
    )


def compute_review_totals(review_sums: DataFrame) -> DataFrame:
    """Return ``n_reviews``, ``total_weight`` and ``review_score`` (null if the weight is zero) per reviewed film."""
    total_weight = F.col("weight_sum").cast("double")
    total_score = F.col("score_sum").cast("double")
    review_score = REVIEW_WEIGHT * F.try_divide(total_score, total_weight)
    return review_sums.select(
        "film_id",
        "n_reviews",
        total_weight.alias("total_weight"),
        review_score.alias("review_score"),
    )


def compute_award_bonus(wins: DataFrame, single_award: bool = False) -> DataFrame:
    """Compute each awarded film's capped ``bonus``. ``single_award`` counts only wins of its last award by name."""
    uncapped_bonus = (
        wins.filter(F.col("award").isin(list(AWARD_BONUS)))
        .groupBy("film_id", *(["award"] if single_award else []))
        .agg(F.sum(map_values("award", AWARD_BONUS)).alias("earned"))
    )
    if single_award:
        uncapped_bonus = uncapped_bonus.groupBy("film_id").agg(
            F.max_by("earned", "award").alias("earned")
        )
    return uncapped_bonus.select(
        "film_id",
        F.least("earned", F.lit(MAX_AWARD_BONUS)).cast("double").alias("bonus"),
    )


def rate_films(
    films: DataFrame, review_totals: DataFrame, award_bonus: DataFrame
) -> DataFrame:
    """Return each film's review totals, ``bonus`` and ``rating``, which is unchanged if it has no review score."""
    return (
        films.select("film_id", F.col("rating").alias("stored_rating"))
        .join(review_totals, "film_id", "left")
        .join(award_bonus, "film_id", "left")
        .fillna(0.0, "bonus")
        .withColumn(
            "rating",
            F.coalesce(F.col("review_score") + F.col("bonus"), "stored_rating"),
        )
        .drop("stored_rating")
    )


def compute_film_ratings(
    films: DataFrame, reviews: DataFrame, wins: DataFrame, single_award: bool = False
) -> DataFrame:
    """Compute every film's ``review_score``, ``bonus`` and ``rating``."""
    rated = rate_films(
        films,
        compute_review_totals(aggregate_review_sums(weight_distinct_reviews(reviews))),
        compute_award_bonus(wins, single_award),
    )
    return rated.select("film_id", "review_score", "bonus", "rating")


def compute_rating_changes(
    films: DataFrame,
    reviews: DataFrame,
    wins: DataFrame,
    new_reviews: DataFrame,
    new_wins: DataFrame,
) -> DataFrame:
    """Count new reviews and wins per film and compute its rating before and after. Unaffected films are skipped."""
    new_counts = (
        union_all(
            [
                new_reviews.select("film_id", "user_id"),
                new_wins.select("film_id", "win_id"),
            ]
        )
        .groupBy("film_id")
        .agg(
            F.count("user_id").alias("n_new_reviews"),
            F.count("win_id").alias("n_new_wins"),
        )
    )
    affected_film_ids = new_reviews.select("film_id").union(new_wins.select("film_id"))
    films, reviews, wins = (
        semi_join(df, affected_film_ids, ["film_id"]) for df in (films, reviews, wins)
    )
    before = compute_film_ratings(films, reviews, wins)
    after = compute_film_ratings(
        films, reviews.unionByName(new_reviews), wins.unionByName(new_wins)
    )
    return new_counts.join(
        before.select("film_id", F.col("rating").alias("rating_before")), "film_id"
    ).join(after.select("film_id", F.col("rating").alias("rating_after")), "film_id")
