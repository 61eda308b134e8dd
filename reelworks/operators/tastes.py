"""Build user taste profiles and score films against them.

A *trait* is a genre, actor or director, encoded as ``kind:item``. A film's score is its rating points plus points for
each trait that matches one of the user's favourites. ``catalogue`` arguments expect the output of ``film_profiles``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.functions.values import round_half_up, map_values
from reelworks.operators.relational import join_skew_aware, top_per_group
from reelworks.policy import (
    ACTOR_POINTS,
    DIRECTOR_POINTS,
    FAVOURITES_PER_KIND,
    GENRE_POINTS,
    POINTS_PER_STAR,
)
from reelworks.sources.scratch import materialize

USER_FILM_KEY = ["user_id", "film_id"]

# Users with up to this many views have their traits counted in single-row arrays.
MAX_SHORT_HISTORY = 1000

# Maps each taste score component to its points per match and a SQL expression that counts the matches between a taste
# profile and a film profile.
TASTE_SCORE_COMPONENTS = {
    **{
        f"genre_{index + 1}": (
            points,
            f"if(array_contains(genres, get(top_genres, {index})), 1, 0)",
        )
        for index, points in enumerate(GENRE_POINTS)
    },
    "actor": (
        ACTOR_POINTS,
        "zeroifnull(array_size(array_intersect(top_actors, actor_ids)))",
    ),
    "director": (
        DIRECTOR_POINTS,
        "if(array_contains(top_directors, director_id), 1, 0)",
    ),
}


def film_profiles(films: DataFrame) -> DataFrame:
    """Return each film's ``genres``, ``actor_ids``, ``director_id``, combined ``traits`` and ``rating_points``."""
    traits = F.expr("""array_distinct(array_compact(concat(
        transform(genres, genre -> 'genre:' || genre),
        transform(actors.actor_id, actor -> 'actor:' || actor),
        array('director:' || director_id))))""")
    return films.select(
        "film_id",
        "genres",
        F.col("actors.actor_id").alias("actor_ids"),
        "director_id",
        traits.alias("traits"),
        round_half_up(F.round(POINTS_PER_STAR * F.col("rating"), 6)).alias(
            "rating_points"
        ),
    )


def get_watched_films(facts: DataFrame) -> DataFrame:
    """Return one row per user and watched film, with the view count as ``n_views``."""
    return facts.groupBy(USER_FILM_KEY).agg(F.count("*").alias("n_views"))


def split_watched(facts: DataFrame, is_later: Column) -> tuple[DataFrame, DataFrame]:
    """Split watched films into ``(earlier, later)`` by ``is_later``, scanning the facts only once."""
    view_counts = materialize(
        facts.groupBy(*USER_FILM_KEY, is_later.alias("is_later")).agg(
            F.count("*").alias("n_views")
        )
    )
    return view_counts.filter("NOT is_later").drop("is_later"), view_counts.filter(
        "is_later"
    ).drop("is_later")


def unseen(pairs: DataFrame, watched: DataFrame) -> DataFrame:
    """Return the user-film pairs where the user has not watched the film."""
    return pairs.join(watched, USER_FILM_KEY, "left_anti")


def compute_favourites(watched: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return each user's most viewed traits as ``user_id, kind, pos, item, n_views, trait, points``.

    Nearly all histories are short and are counted in arrays, which avoids a row per user and trait. Long histories are
    exploded into rows to distribute the work across tasks. ``watched`` is scanned three times.
    """
    totals = watched.groupBy("user_id").agg(F.sum("n_views").alias("n_views"))
    heavy_users = materialize(
        totals.filter(F.col("n_views") > MAX_SHORT_HISTORY).selectExpr(
            "user_id AS avid_id"
        )
    )
    short_histories, long_histories = (
        watched.join(heavy_users, F.expr("user_id <=> avid_id"), how)
        for how in ("left_anti", "left_semi")
    )
    top_traits = _get_top_traits_from_arrays(short_histories, catalogue).unionByName(
        _get_top_traits_from_rows(long_histories, catalogue)
    )
    points = {
        "genre": F.lit(list(GENRE_POINTS))[F.col("pos") - 1],
        "actor": ACTOR_POINTS,
        "director": DIRECTOR_POINTS,
    }
    return top_traits.select(
        "user_id",
        "kind",
        "pos",
        F.substr("trait", F.length("kind") + 2).alias("item"),
        "n_views",
        "trait",
        map_values("kind", points).alias("points"),
    )


def _get_top_traits_from_arrays(watched: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Find the top traits per user and kind by sorting the viewed traits and taking the longest runs of equal values."""
    items_by_kind_exprs = [
        f"transform(filter(traits, t -> startswith(t, '{kind}:')), t -> substr(t, {len(kind) + 2})) AS {kind}"
        for kind in FAVOURITES_PER_KIND
    ]
    repeat_per_view_exprs = [
        f"if(n_views = 1, {kind}, flatten(array_repeat({kind}, int(n_views)))) AS {kind}"
        for kind in FAVOURITES_PER_KIND
    ]
    stack_args = ", ".join(
        f"'{kind}', {n}, sort_array(flatten(films.{kind}))"
        for kind, n in FAVOURITES_PER_KIND.items()
    )
    # Pack each run into a bigint sort key: negated length in the high 32 bits, start offset in the low 32 bits.
    packed_runs = "transform(starts, (at, n) -> shiftleft(bigint(at - nvl(get(starts, n + 1), size(items))), 32) + at)"
    run_starts = "filter(sequence(0, size(items)), at -> get(items, at) IS DISTINCT FROM get(items, at - 1))"
    # A sort-merge join keeps each film's rows adjacent, so its traits compress well in the shuffle by user.
    return (
        watched.join(
            catalogue.selectExpr("film_id", *items_by_kind_exprs).hint("merge"),
            "film_id",
        )
        .repartition("user_id")
        .selectExpr("user_id", *repeat_per_view_exprs)
        .groupBy("user_id")
        .agg(F.collect_list(F.struct(*FAVOURITES_PER_KIND)).alias("films"))
        .selectExpr(
            "user_id",
            f"stack({len(FAVOURITES_PER_KIND)}, {stack_args}) AS (kind, n_wanted, items)",
        )
        .withColumn("starts", F.expr(run_starts))
        .selectExpr(
            "user_id",
            "kind",
            "items",
            f"posexplode(slice(sort_array({packed_runs}), 1, n_wanted)) AS (place, run)",
        )
        .filter("run < 0")
        .selectExpr(
            "user_id",
            "kind",
            "place + 1 AS pos",
            "-shiftright(run, 32) AS n_views",
            f"kind || ':' || items[int(run & {(1 << 32) - 1})] AS trait",
        )
    )


def _get_top_traits_from_rows(watched: DataFrame, catalogue: DataFrame) -> DataFrame:
    counts = (
        watched.join(catalogue, "film_id")
        .select("user_id", F.explode("traits").alias("trait"), "n_views")
        .groupBy("user_id", "trait")
        .agg(F.sum("n_views").alias("n_views"))
        .withColumn("kind", F.substring_index("trait", ":", 1))
    )
    top_traits = top_per_group(
        counts,
        ["user_id", "kind"],
        [F.desc("n_views"), "trait"],
        max(FAVOURITES_PER_KIND.values()),
    )
    return top_traits.filter(F.col("pos") <= map_values("kind", FAVOURITES_PER_KIND))


def build_taste_profiles(favourites: DataFrame, *extra: Column) -> DataFrame:
    """Return each user's ranked ``top_genres``, ``top_actors`` and ``top_directors``, plus ``extra`` aggregates."""
    top_item_aggs = [
        F.expr(
            f"sort_array(collect_list(if(kind = '{kind}', struct(pos, item), NULL))).item AS top_{kind}s"
        )
        for kind in FAVOURITES_PER_KIND
    ]
    return favourites.groupBy("user_id").agg(*top_item_aggs, *extra)


def compute_taste_points(kind: str = "") -> Column:
    """Return a column that scores a film profile against a taste profile, optionally for one trait ``kind`` only."""
    terms = [
        f"{points} * {matches}"
        for name, (points, matches) in TASTE_SCORE_COMPONENTS.items()
        if name.startswith(kind)
    ]
    return F.expr(" + ".join(terms))


def with_profiles(
    pairs: DataFrame, favourites: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Join taste and film profiles to user-film pairs, dropping films that are not in the catalogue."""
    return join_skew_aware(
        pairs.join(catalogue, "film_id"), build_taste_profiles(favourites), ["user_id"]
    )


def score_pairs(
    pairs: DataFrame, favourites: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Compute the recommendation ``score`` and its four components for each pair whose film is in the catalogue."""
    components = with_profiles(pairs, favourites, catalogue).select(
        *USER_FILM_KEY,
        compute_taste_points("genre").alias("genre_points"),
        compute_taste_points("actor").alias("cast_points"),
        compute_taste_points("director").alias("director_points"),
        "rating_points",
    )
    return components.withColumn(
        "score", F.expr("genre_points + cast_points + director_points + rating_points")
    )
