"""Segment the audience with k-means on each user's share of views by genre, using one dimension per genre."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelworks.operators.relational import join_skew_aware, with_exclusive_prefix_sum
from reelworks.sources.scratch import materialize, materialize_with_metrics

N_SEGMENTS = 8


def segment_users_by_taste(
    watched: DataFrame, films: DataFrame, n_segments: int = N_SEGMENTS
) -> DataFrame:
    """Return the zero-based ``segment`` and the ``top_genre`` of each user who watched a film with a genre."""
    genre_counts = materialize(
        watched.join(
            films.select(
                "film_id", F.explode(F.array_distinct("genres")).alias("genre")
            ),
            "film_id",
        )
        .groupBy("user_id", "genre")
        .agg(F.sum("n_views").alias("n_views"))
    )
    genre_index, genre_metrics = materialize_with_metrics(
        with_exclusive_prefix_sum(
            genre_counts.select("genre").distinct(), [], ["genre"], dimension=F.lit(1)
        ),
        n_genres=F.count("*"),
    )
    by_user = join_skew_aware(genre_counts, genre_index, ["genre"]).groupBy("user_id")
    profiles, profile_metrics = materialize_with_metrics(
        by_user.agg(
            F.expr("sort_array(collect_list(struct(dimension, n_views))) AS views"),
            F.sum("n_views").alias("total"),
            F.expr("min_by(genre, struct(-n_views, genre)) AS top_genre"),
        ).selectExpr(
            "user_id",
            "top_genre",
            "struct(views.dimension AS indices, transform(views.n_views, n -> n / total) AS values) AS shares",
        ),
        differ=F.min("shares") < F.max("shares"),
    )
    if not profile_metrics["differ"]:
        return profiles.select("user_id", F.lit(0).alias("segment"), "top_genre")

    vectors = materialize(
        profiles.withColumn(
            "features", _sparse_vector("shares", genre_metrics["n_genres"])
        )
    )
    model = KMeans(
        k=n_segments, seed=1, initSteps=4, maxIter=50, tol=2e-3, predictionCol="segment"
    ).fit(vectors)
    return model.transform(vectors).select("user_id", "segment", "top_genre")


def _sparse_vector(struct_col: str, size: int) -> Column:
    """Build an MLlib sparse vector from ``indices`` and ``values``. A JSON round trip is the only way to avoid a UDF."""
    udt_struct = F.struct(
        F.lit(0).alias("type"), F.lit(size).alias("size"), f"{struct_col}.*"
    )
    return F.from_json(
        F.to_json(F.struct(udt_struct.alias("v"))), StructType().add("v", VectorUDT())
    )["v"]
