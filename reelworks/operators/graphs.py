"""Graph algorithms over films and accounts. Input views must be deduplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.functions.calendar import day_of
from reelworks.operators.history import filter_known_films, filter_known_subscribers
from reelworks.operators.relational import (
    join_skew_aware,
    with_running_aggregate,
    union_all,
)
from reelworks.sources.schemas import CONNECTION_KEY, VIEW_KEY
from reelworks.sources.scratch import materialize, materialize_with_metrics, release

DAMPING = 0.85
PAGERANK_ITERATIONS = 15


def build_film_edges(
    viewings: DataFrame, files: DataFrame, films: DataFrame
) -> DataFrame:
    """Build ``film_id`` -> ``next_film`` edges, where ``weight`` counts consecutive views on the same connection."""
    known_files = filter_known_films(files.select("file_id", "film_id"), films)
    views = materialize(
        viewings.join(known_files, "file_id").select(*VIEW_KEY, "film_id")
    )
    views_with_previous = with_running_aggregate(
        views,
        CONNECTION_KEY,
        ["view_ts"],
        day_of("view_ts"),
        F.max,
        previous=F.struct("view_ts", "film_id"),
    )
    return (
        views_with_previous.selectExpr("previous.film_id", "film_id AS next_film")
        .filter("film_id <> next_film")
        .groupBy("film_id", "next_film")
        .agg(F.count("*").alias("weight"))
    )


def compute_film_influence(
    edges: DataFrame, films: DataFrame, steps: int = PAGERANK_ITERATIONS
) -> DataFrame:
    """Compute each film's weighted PageRank (``influence``) and weighted in-degree (``n_inbound``).

    A film's rank is the mass ``received`` over its inbound edges plus a uniform base rank: an equal share of whatever
    part of the total mass of 1 was not propagated. Each iteration therefore takes one join and one aggregation, and
    isolated films add no cost.
    """
    films, metrics = materialize_with_metrics(
        films.select("film_id"), n_films=F.count("*")
    )
    n_films = max(metrics["n_films"], 1)
    edges = materialize(edges)
    outbound = edges.groupBy("film_id").agg(F.sum("weight").alias("outbound"))
    # Partition by destination so that contributions are aggregated map-side before each iteration's shuffle.
    transitions = materialize(
        join_skew_aware(edges, outbound, ["film_id"])
        .select(
            "film_id",
            "next_film",
            (DAMPING * F.col("weight") / F.col("outbound")).alias("share"),
        )
        .hint("rebalance", "next_film")
    )

    received = films.limit(0).withColumn("received", F.lit(0.0))
    base_rank = 1 / n_films
    for step in range(steps):
        # Keep the base rank outside the sums so that every iteration reuses the same generated code over the edges.
        contribution_sum = (
            F.expr("sum(zeroifnull(received) * share)") + base_rank * F.sum("share")
        ).alias("received")
        contributions = (
            join_skew_aware(transitions, received, ["film_id"])
            .groupBy(F.col("next_film").alias("film_id"))
            .agg(contribution_sum)
        )
        previous, (received, metrics) = received, materialize_with_metrics(
            contributions, travelled=F.sum("received")
        )
        if step:
            release(previous)
        base_rank = (1 - (metrics["travelled"] or 0)) / n_films

    inbound = edges.groupBy(F.col("next_film").alias("film_id")).agg(
        F.sum("weight").alias("n_inbound")
    )
    return (
        films.join(received, "film_id", "left")
        .join(inbound, "film_id", "left")
        .fillna(0)
        .select(
            "film_id", (F.col("received") + base_rank).alias("influence"), "n_inbound"
        )
    )


def build_account_edges(
    subscribers: DataFrame, payments: DataFrame, connections: DataFrame
) -> DataFrame:
    """Build edges from each user of a shared card or device (``node``) to the lowest user id sharing it (``parent``)."""
    user_tokens = union_all(
        [
            payments.filter("card_id IS NOT NULL").selectExpr(
                "user_id", "'card:' || card_id AS token"
            ),
            connections.selectExpr("user_id", "'device:' || device_id AS token"),
        ]
    )
    user_tokens = materialize(
        filter_known_subscribers(user_tokens.distinct(), subscribers)
    )
    token_stats = user_tokens.groupBy("token").agg(
        F.min("user_id").alias("parent"), F.count("*").alias("n_users")
    )
    edges = join_skew_aware(
        user_tokens, token_stats.filter("n_users > 1"), ["token"], "inner"
    ).filter("user_id <> parent")
    return edges.select(F.col("user_id").alias("node"), "parent")


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the lowest id in its component (``parent``). Edges must point from higher to lower ids.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), which collapse even long chains in a logarithmic number of rounds without increasing the edge count.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        previous_edges = edges
        large_star_edges = materialize(_large_star(edges))
        edges = materialize(_small_star(large_star_edges))
        release(previous_edges, large_star_edges)
    return edges


def assign_households(subscribers: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each subscriber's connected component as ``group_id`` (its lowest user id) and ``group_size``."""
    components = find_connected_components(edges).selectExpr(
        "node AS user_id", "parent AS group_id"
    )
    group_sizes = components.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    members = subscribers.select("user_id").join(components, "user_id", "left")
    assignments = members.withColumn("group_id", F.coalesce("group_id", "user_id"))
    return (
        join_skew_aware(assignments, group_sizes, ["group_id"])
        .fillna(1, "group_size")
        .select("user_id", "group_id", "group_size")
    )


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    joined = join_skew_aware(
        edges, _get_min_parents(edges).withColumnRenamed("node", "parent"), ["parent"]
    )
    return joined.select("node", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    joined = join_skew_aware(edges, _get_min_parents(edges), ["node"])
    return joined.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (id, is_child)"
    )
    degrees = endpoints.groupBy("id").agg(
        F.bool_or("is_child").alias("is_child"), F.count("*").alias("n_links")
    )
    return degrees.filter("is_child AND n_links > 1").isEmpty()
