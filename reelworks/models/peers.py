"""Recommend films based on the watch history of users with similar tastes.

Users are clustered into taste segments. A film's score in a segment is the share of members who watched it, smoothed
towards the share among all users. Every film is ranked per segment, and each user takes just enough of that ranking to
allow for already watched films, so no candidate is missed and no per-user scoring is needed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.models.segments import N_SEGMENTS, segment_users_by_taste
from reelworks.operators.recommend import best_unseen, read_to_depth
from reelworks.operators.relational import join_skew_aware, top_per_group
from reelworks.policy import RECOMMENDATIONS_PER_USER
from reelworks.sources.scratch import materialize, materialize_with_metrics

# Smoothing prior: the number of pseudo-members with average taste added to each segment.
PRIOR_SEGMENT_SIZE = 20
# Fallback segment for users who have not watched any film with a genre.
UNKNOWN_SEGMENT = -1


def recommend_from_peers(
    watched: DataFrame,
    films: DataFrame,
    k: int = RECOMMENDATIONS_PER_USER,
    n_segments: int = N_SEGMENTS,
) -> DataFrame:
    """For each user with watch history, recommend ``k`` films watched only by others, with ``pos`` and ``score``."""
    watched = materialize(watched)
    depths = watched.groupBy("user_id").agg((F.count("*") + k).alias("depth"))
    users, metrics = materialize_with_metrics(
        depths.join(
            segment_users_by_taste(watched, films, n_segments), "user_id", "left"
        ).fillna(UNKNOWN_SEGMENT, "segment"),
        deepest=F.max("depth"),
        n_users=F.count("*"),
    )
    prior_viewers = F.col("n_viewers") * PRIOR_SEGMENT_SIZE / max(metrics["n_users"], 1)
    segment_sizes = users.groupBy("segment").agg(F.count("*").alias("n_members"))
    peer_counts = (
        watched.join(users, "user_id")
        .groupBy("segment", "film_id")
        .agg(F.count("*").alias("n_peers"))
    )
    candidates = (
        watched.groupBy("film_id")
        .agg(F.count("*").alias("n_viewers"))
        .withColumn(
            "segment", F.explode(F.lit(list(range(UNKNOWN_SEGMENT, n_segments))))
        )
        .join(peer_counts, ["segment", "film_id"], "left")
    )
    score = (
        (F.zeroifnull("n_peers") + prior_viewers)
        / (F.col("n_members") + PRIOR_SEGMENT_SIZE)
    ).alias("score")
    scored = join_skew_aware(candidates, segment_sizes, ["segment"], "inner").select(
        "segment", "film_id", score
    )
    rankings = materialize(
        top_per_group(
            scored, ["segment"], [F.desc("score"), "film_id"], metrics["deepest"] or k
        )
    )
    return best_unseen(read_to_depth(users, rankings, "segment"), watched, k)
