"""Learn the weights of the recommendation score from users' subsequent views.

Each newly watched film is a positive example, paired with a few negatives sampled uniformly from the catalogue. A
logistic regression is fitted on the score components, and its weights are rescaled to match the current points.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelworks.models.logistic import fit_logistic
from reelworks.operators import tastes
from reelworks.operators.history import filter_known_films
from reelworks.operators.relational import (
    with_exclusive_prefix_sum,
    union_all,
    semi_join,
)
from reelworks.operators.tastes import USER_FILM_KEY, TASTE_SCORE_COMPONENTS
from reelworks.policy import POINTS_PER_STAR
from reelworks.sources.scratch import materialize, materialize_all

SAMPLES_PER_VIEW = 4
# One in this many users is held out for evaluation.
HOLDOUT_MODULUS = 5

# Maps each score component to its current points per unit and a SQL expression for the number of units.
SCORE_COMPONENTS = TASTE_SCORE_COMPONENTS | {
    "rating": (POINTS_PER_STAR, f"rating_points / {POINTS_PER_STAR}")
}


def build_choice_examples(
    past_views: DataFrame,
    future_views: DataFrame,
    films: DataFrame,
    samples_per_view: int,
) -> DataFrame:
    """Build newly watched and sampled examples, with a ``chosen`` label and score components based on past views."""
    past_views, catalogue = materialize_all(
        semi_join(past_views, future_views, ["user_id"]), tastes.film_profiles(films)
    )
    positives = filter_known_films(
        tastes.unseen(future_views.select(USER_FILM_KEY), past_views), films
    )
    indexed_films = with_exclusive_prefix_sum(
        films.select("film_id"), [], ["film_id"], number=F.lit(1)
    )
    sample_index = F.pmod(
        F.xxhash64(*USER_FILM_KEY, "draw"), films.agg(F.count("*")).scalar()
    )
    draws = positives.withColumn(
        "draw", F.explode(F.sequence(F.lit(1), F.lit(samples_per_view)))
    )
    samples = (
        draws.select("user_id", sample_index.alias("number"))
        .join(indexed_films, "number")
        .select(USER_FILM_KEY)
    )
    negatives = tastes.unseen(samples, past_views.unionByName(future_views))
    pairs = union_all(
        [
            positives.withColumn("chosen", F.lit(True)),
            negatives.withColumn("chosen", F.lit(False)),
        ]
    )
    enriched = tastes.with_profiles(
        pairs, tastes.compute_favourites(past_views, catalogue), catalogue
    )
    return enriched.selectExpr(
        "user_id",
        "chosen",
        *(
            f"{expr} AS {component}"
            for component, (_, expr) in SCORE_COMPONENTS.items()
        ),
    )


def tune_weights(
    past_views: DataFrame,
    future_views: DataFrame,
    films: DataFrame,
    samples_per_view: int = SAMPLES_PER_VIEW,
) -> DataFrame:
    """Return one row per score component (``part``), with its ``current_points`` and ``learned_points``.

    ``current_auc`` and ``learned_auc`` measure how often each full set of points ranks a positive above a negative
    among the holdout users. ``samples_per_view`` negatives are sampled for each watched film.
    """
    is_holdout = F.pmod(F.xxhash64("user_id"), HOLDOUT_MODULUS) == 0
    examples = build_choice_examples(past_views, future_views, films, samples_per_view)
    examples = materialize(examples.withColumn("held_out", is_holdout).drop("user_id"))
    weights = fit_logistic(
        examples.filter("NOT held_out"), list(SCORE_COMPONENTS), "chosen"
    ).weights

    current_points = {
        component: float(points) for component, (points, _) in SCORE_COMPONENTS.items()
    }
    scale = sum(current_points.values()) / (sum(map(abs, weights.values())) or 1)
    learned_points = {
        component: round(weight * scale, 1) for component, weight in weights.items()
    }

    holdout_counts = materialize(
        examples.filter("held_out").groupBy("chosen", *SCORE_COMPONENTS).count()
    )
    stack_args = ", ".join(
        f"'{component}', {current_points[component]}D, {learned_points[component]}D"
        for component in SCORE_COMPONENTS
    )
    return films.sparkSession.range(1).select(
        F.expr(
            f"stack({len(SCORE_COMPONENTS)}, {stack_args}) AS (part, current_points, learned_points)"
        ),
        _compute_auc(holdout_counts, current_points).alias("current_auc"),
        _compute_auc(holdout_counts, learned_points).alias("learned_auc"),
    )


def _compute_auc(holdout_counts: DataFrame, points: dict[str, float]) -> Column:
    """Compute ROC AUC. Scores are rounded to integers, as in recommendations, leaving a few hundred distinct values."""
    score = F.round(
        sum(F.col(component) * value for component, value in points.items())
    ).alias("score")
    counts_by_score = holdout_counts.groupBy(score).agg(
        F.expr("sum(if(chosen, count, 0)) AS hits"),
        F.expr("sum(if(chosen, 0, count)) AS misses"),
    )
    negatives_below = (
        F.sum("misses").over(Window.orderBy("score")) - F.col("misses") / 2
    )
    auc = F.expr("try_divide(sum(hits * beaten), double(sum(hits)) * sum(misses))")
    return counts_by_score.withColumn("beaten", negatives_below).agg(auc).scalar()
