"""Compute each user's exact top-k unseen films without scoring every user-film pair.

Every film is a candidate for every user, but most can be pruned:

* Most films match only some subset S of a user's *common* favourites. The *subset posting list* for S (``shelf``) holds
  the films that have all of S, ordered by rating and id. Every earlier film in that list scores at least as much, so
  such a film can reach the user's top k only from the first ``k + films seen`` positions. The list for every subset of
  the user's common favourites, including the empty set, is read to that depth. The results set a *score threshold*
  (``bar``) that any other film must reach. This is done once per *cohort*: all users with the same common favourites
  and read depth.
* A *rare* trait has few films. Its posting list is bucketed by an *upper bound*: the film's rating plus its maximum
  genre points. The list for a rare favourite is read only while the score threshold is still reachable (the threshold
  algorithm of Fagin, Lotem and Naor, 2003). The cutoff assumes no second rare favourite, since each pair of rare traits
  has its own list, and nearly all of those are empty. A retrieved film is scored only if it can reach the threshold
  with the traits that its bitmasks suggest it shares with the user.
* Most rare traits are *niche*: their lists are short enough to read in full, so they need no pair lists.

The cutoff between rare and common affects performance only, never the result. It is set near the square root of the
catalogue size, so that rare traits are cheap to score and common ones are few enough for users to share subset lists.
A genre, actor or director that appears in most films costs no more than any other.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.operators.bloom import narrowed_to
from reelworks.operators.relational import (
    MAX_GROUP_LIMIT,
    join_skew_aware,
    repartition_evenly,
    top_per_group,
    union_all,
)
from reelworks.operators.tastes import USER_FILM_KEY, unseen
from reelworks.policy import (
    ACTOR_POINTS,
    DIRECTOR_POINTS,
    FAVOURITES_PER_KIND,
    GENRE_POINTS,
    RECOMMENDATIONS_PER_USER,
)
from reelworks.sources.scratch import (
    materialize,
    materialize_all,
    materialize_with_metrics,
    run_concurrently,
)

# Sentinel trait that every film has. It ends every subset key, and on its own is the key for the whole catalogue.
WILDCARD_TRAIT = "film:"

# Number of entries on the first page of a posting list.
FIRST_PAGE = 16

# Length of the head of a subset list. The reduced read depth counts only watched films that are in some list's head.
HEAD_POSITIONS = 32

# Films with up to this many common traits enumerate all their subsets. Others have too many and use a containment check.
MAX_NAMED_TRAITS = 7

# Films with up to this many rare traits are indexed by each pair. Others pair each trait with WILDCARD_TRAIT.
MAX_PAIRED_TRAITS = 12
# Rare posting lists are joined in pages that each span this many points of the score upper bound.
POINTS_PER_PAGE = 10
# A rare trait with up to this many films is classified as niche.
MAX_NICHE_FILMS = 32

COHORT_KEY = ["depth", "common"]

# Points for a user's favourites of each kind, in rank order.
POINTS_BY_KIND = {
    "genre": GENRE_POINTS,
    "actor": (ACTOR_POINTS,) * FAVOURITES_PER_KIND["actor"],
    "director": (DIRECTOR_POINTS,) * FAVOURITES_PER_KIND["director"],
}
# Columns per kind: a film's trait bitmask, and the bit indexes of a user's favourites, packed one per byte.
BITS = [f"{kind}_bits" for kind in POINTS_BY_KIND]
LIKED = [f"liked_{kind}s" for kind in POINTS_BY_KIND]


def recommend(
    users: DataFrame,
    watched: DataFrame,
    favourites: DataFrame,
    catalogue: DataFrame,
    k: int = RECOMMENDATIONS_PER_USER,
    max_rare_films: int | None = None,
) -> DataFrame:
    """Return each user's ``k`` highest-scoring unseen films that have a genre, as ``user_id, film_id, pos, score``."""
    if max_rare_films is None:
        max_rare_films = 2 * math.isqrt(catalogue.count())
    eligible_films = catalogue.filter(F.size("genres") > 0).select(
        "film_id", "rating_points", "traits"
    )
    film_traits = eligible_films.select(
        "film_id",
        "rating_points",
        F.explode(_with_wildcard_trait("traits")).alias("trait"),
    )
    trait_counts = film_traits.groupBy("trait").agg(F.count("*").alias("n_films"))
    non_niche_counts = trait_counts.filter(
        F.col("n_films") > min(max_rare_films, MAX_NICHE_FILMS)
    )
    trait_counts = materialize(
        non_niche_counts.withColumn("is_common", F.col("n_films") > max_rare_films)
    )

    (viewers, metrics), films = run_concurrently(
        users.sparkSession,
        lambda: materialize_with_metrics(
            _build_viewer_profiles(users, watched, favourites, trait_counts, k),
            deepest=F.max("depth"),
        ),
        lambda: materialize(_split_traits(film_traits, trait_counts)),
    )
    deepest = metrics["deepest"] or k
    trait_set_depths = viewers.groupBy("common").agg(F.max("depth").alias("depth"))
    subset_postings, rare_postings = materialize_all(
        _build_subset_postings(
            _explode_trait_subsets(trait_set_depths), films, deepest
        ),
        _build_rare_postings(films),
    )
    viewers, metrics = materialize_with_metrics(
        _with_least_depth(viewers, watched, subset_postings, k), deepest=F.max("depth")
    )
    cohort_top_films = materialize(
        _get_top_films_per_cohort(
            viewers.select(COHORT_KEY).distinct(),
            subset_postings,
            metrics["deepest"] or k,
        )
    )

    # A cohort's top ``depth`` films include k unseen ones, so no film scoring below the last can reach the top k.
    thresholds = cohort_top_films.filter("pos = depth").select(
        *COHORT_KEY, F.col("score").alias("bar")
    )
    rare_candidates = _read_to_threshold(
        viewers.join(thresholds, COHORT_KEY, "left"),
        rare_postings,
        _build_niche_postings(films),
    )
    rare_scores = (
        _prune_candidates(rare_candidates)
        .join(eligible_films, "film_id")
        .join(viewers, "user_id")
        .withColumn("score", _compute_score())
    )

    # Subset lists underestimate the score of a film that matches rare favourites. A film's maximum score is exact.
    candidate_dfs = [viewers.join(cohort_top_films, COHORT_KEY), rare_scores]
    candidates = union_all(df.select(*USER_FILM_KEY, "score") for df in candidate_dfs)
    return best_unseen(
        candidates.groupBy(USER_FILM_KEY).agg(F.max("score").alias("score")), watched, k
    )


def best_unseen(scored: DataFrame, watched: DataFrame, k: int) -> DataFrame:
    """Return each user's ``k`` unseen films with the highest ``score``."""
    top_films = top_per_group(
        unseen(scored, watched), ["user_id"], [F.desc("score"), "film_id"], k
    )
    return top_films.select(*USER_FILM_KEY, "pos", "score")


def read_to_depth(queries: DataFrame, lists: DataFrame, *key: str) -> DataFrame:
    """Join each query to the entries of its posting list with ``pos`` up to the query's ``depth``.

    The page is part of the join key, so a query never scans the tail of a long list. Page size grows with the square
    root of the position, which keeps both page size and page count small for the deepest query.
    """

    def get_page(pos_col: str) -> Column:
        return F.floor(F.sqrt((F.col(pos_col) - 1) / FIRST_PAGE))

    query_pages = queries.withColumn(
        "page", F.explode(F.sequence(F.lit(0), get_page("depth")))
    )
    return (
        query_pages.join(lists.withColumn("page", get_page("pos")), [*key, "page"])
        .filter("pos <= depth")
        .drop("page")
    )


def _with_wildcard_trait(traits_col: str) -> Column:
    return F.array_append(traits_col, WILDCARD_TRAIT)


def _build_viewer_profiles(
    users: DataFrame,
    watched: DataFrame,
    favourites: DataFrame,
    trait_counts: DataFrame,
    k: int,
) -> DataFrame:
    """Return each user's ``niche``, ``rare`` and ``common`` (rarest first) favourites, bit indexes and ``depth``."""
    is_common = F.col("is_common")
    entry = F.struct("trait", "points")
    packed_bit_exprs = [
        f"bit_or(if(kind = '{kind}', shiftleft(bigint({_trait_bit_sql('trait')}), 8 * (pos - 1)), 0))"
        for kind in POINTS_BY_KIND
    ]
    profiles = (
        join_skew_aware(favourites, trait_counts, ["trait"])
        .groupBy("user_id")
        .agg(
            F.collect_list(F.when(is_common.isNull(), entry)).alias("niche"),
            F.sort_array(F.collect_list(F.when(~is_common, entry))).alias("rare"),
            F.sort_array(
                F.collect_list(
                    F.when(is_common, F.struct("n_films", "trait", "points"))
                )
            ).alias("common"),
            *(F.expr(expr).alias(name) for name, expr in zip(LIKED, packed_bit_exprs)),
        )
    )
    return (
        users.select("user_id")
        .join(profiles, "user_id", "left")
        .join(
            watched.groupBy("user_id").agg((F.count("*") + k).alias("depth")),
            "user_id",
            "left",
        )
        .fillna({"depth": k} | dict.fromkeys(LIKED, 0))
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("niche", "rare", "common")}
        )
    )


def _with_least_depth(
    viewers: DataFrame, watched: DataFrame, subset_postings: DataFrame, k: int
) -> DataFrame:
    """Reduce ``depth`` for users with k unseen films in every list head. Heads cover little of a large catalogue."""
    watched_in_heads = narrowed_to(
        watched, subset_postings.filter(F.col("pos") <= HEAD_POSITIONS), ["film_id"]
    )
    watched_counts = watched_in_heads.groupBy("user_id").agg(
        F.count("*").alias("n_in_the_way")
    )
    min_depth = F.zeroifnull("n_in_the_way") + k
    depth = F.when(min_depth <= HEAD_POSITIONS, min_depth).otherwise(F.col("depth"))
    return (
        viewers.join(watched_counts, "user_id", "left")
        .withColumn("depth", depth)
        .drop("n_in_the_way")
    )


def _get_top_films_per_cohort(
    cohorts: DataFrame, subset_postings: DataFrame, deepest: int
) -> DataFrame:
    """Return each cohort's top ``depth`` films, with a ``score`` based on rating and common favourites."""
    score = (F.col("points") + F.col("rating_points")).alias("score")
    # Any one list's score at position ``depth`` is a lower bound, so drop films below it before the shuffle.
    cutoff_entries = _get_cohort_subsets(cohorts).join(
        subset_postings.withColumnRenamed("pos", "depth"), ["shelf", "depth"], "left"
    )
    lower_bounds = repartition_evenly(
        cutoff_entries.groupBy(COHORT_KEY).agg(F.max(score).alias("floor"))
    )
    candidates = read_to_depth(
        _get_cohort_subsets(lower_bounds), subset_postings, "shelf"
    ).select(*COHORT_KEY, "film_id", "floor", score)
    grouped = candidates.filter("floor IS NULL OR score >= floor").groupBy(
        *COHORT_KEY, "film_id"
    )
    return _limit_to_depth(
        grouped.agg(F.max("score").alias("score")), COHORT_KEY, "score", deepest
    )


def _build_posting_keys(paired_traits_sql: str) -> Column:
    """Hash each sorted ``rare`` trait, at index ``place``, with each of its paired traits to get posting list keys.

    A single-trait list pairs the trait with itself. A hash collision only causes a few extra films to be scored.
    """
    return F.expr(
        f"flatten(transform(rare, (trait, place) -> transform({paired_traits_sql}, other -> xxhash64(trait, other))))"
    )


def _build_rare_postings(films: DataFrame) -> DataFrame:
    """Build one row per film and rare-trait ``list``, with a ``page`` based on the film's score upper bound."""
    max_genre_points = F.lit(list(accumulate(GENRE_POINTS, initial=0)))[
        F.least("n_genres", F.lit(len(GENRE_POINTS)))
    ]
    page = F.floor((F.col("rating_points") + max_genre_points) / POINTS_PER_PAGE)
    paired_traits_sql = f"if(size(rare) > {MAX_PAIRED_TRAITS}, array('{WILDCARD_TRAIT}'), slice(rare, place + 1, size(rare)))"
    posting_keys = F.explode(_build_posting_keys(paired_traits_sql)).alias("list")
    return films.select(
        "film_id", "rating_points", *BITS, page.alias("page"), posting_keys
    )


def _build_niche_postings(films: DataFrame) -> DataFrame:
    """Build one row per film and niche-trait ``list``."""
    postings = films.select(
        "film_id", "rating_points", *BITS, F.explode("niche").alias("list")
    )
    return postings.withColumn("list", F.xxhash64("list"))


def _read_to_threshold(
    viewers: DataFrame, lists: DataFrame, niche_lists: DataFrame
) -> DataFrame:
    """Retrieve each user's candidates: all niche matches, plus films on rare-list pages that may reach the threshold.

    Pages are selected from each list's page index, so films on other pages are never joined to the user.
    ``needed`` is the minimum that a film must score from its rating and genres.
    """
    # Upper bounds on actor and director points, for single-trait lists and for pair lists.
    common_points = _compute_people_points("common.trait")
    single_lookup = _build_posting_keys("array(trait)"), common_points + max(
        ACTOR_POINTS, DIRECTOR_POINTS
    )
    pair_lookup = _build_posting_keys(
        f"slice(rare, place + 2, size(rare)) || array('{WILDCARD_TRAIT}')"
    ), common_points + _compute_people_points("rare")
    viewer_cols = ["user_id", "bar", *LIKED]
    rare_queries = (
        viewers.filter(F.size("rare") > 0)
        .withColumn("rare", F.col("rare.trait"))
        .select(
            *viewer_cols,
            F.stack(F.lit(2), *single_lookup, *pair_lookup).alias("lists", "bonus"),
        )
        .selectExpr(*viewer_cols, "bar - bonus AS needed", "explode(lists) AS list")
    )
    page_index = lists.groupBy("list").agg(F.collect_set("page").alias("pages"))
    pages_sql = (
        f"filter(pages, page -> (page < floor(needed / {POINTS_PER_PAGE})) IS NOT TRUE)"
    )
    query_pages = join_skew_aware(
        rare_queries, page_index, ["list"], "inner"
    ).withColumn("page", F.explode(F.expr(pages_sql)))
    niche_queries = viewers.select(
        *viewer_cols, F.explode("niche.trait").alias("list")
    ).withColumn("list", F.xxhash64("list"))
    candidate_dfs = [
        query_pages.join(lists, ["list", "page"]),
        niche_queries.join(niche_lists, "list"),
    ]
    return union_all(
        df.select(*viewer_cols, "film_id", "rating_points", *BITS)
        for df in candidate_dfs
    )


def _prune_candidates(candidates: DataFrame) -> DataFrame:
    """Return the distinct user-film pairs that may reach the threshold. Bit collisions allow a few false positives."""
    score_terms = (
        f"{points} * getbit({bitmask_col}, int(shiftright({liked_col}, {8 * index}) & 63))"
        for bitmask_col, liked_col, points_by_rank in zip(
            BITS, LIKED, POINTS_BY_KIND.values()
        )
        for index, points in enumerate(points_by_rank)
    )
    return (
        candidates.filter(
            f"(bigint(rating_points) + {' + '.join(score_terms)} < bar) IS NOT TRUE"
        )
        .select(USER_FILM_KEY)
        .distinct()
    )


def _compute_score() -> Column:
    """Compute a film's exact score for a viewer from its rating and ``traits``."""
    favourites_sql = (
        "niche || rare || transform(common, entry -> struct(entry.trait, entry.points))"
    )
    matches_sql = (
        f"filter({favourites_sql}, entry -> array_contains(traits, entry.trait))"
    )
    return F.expr(
        f"rating_points + aggregate({matches_sql}, 0, (total, entry) -> total + entry.points)"
    )


def _trait_bit_sql(trait_col: str) -> str:
    """Return SQL that hashes a trait to a bit index. Bit 0 is reserved for a missing favourite."""
    return f"(1 + pmod(hash({trait_col}), 63))"


def _compute_people_points(traits_col: str) -> Column:
    actor_count, director_count = (
        f"size(filter({traits_col}, trait -> trait LIKE '{kind}:%'))"
        for kind in ("actor", "director")
    )
    return F.expr(
        f"{ACTOR_POINTS} * {actor_count} + {DIRECTOR_POINTS} * {director_count}"
    )


def _split_traits(film_traits: DataFrame, trait_counts: DataFrame) -> DataFrame:
    """Split film traits into ``common`` (rarest first), ``rare`` and ``niche``, adding ``n_genres`` and bitmasks."""
    is_common = F.col("is_common")
    is_not_wildcard = F.col("trait") != WILDCARD_TRAIT
    bitmask_exprs = [
        f"bit_or(if(trait LIKE '{kind}:%', shiftleft(1L, {_trait_bit_sql('trait')}), 0))"
        for kind in POINTS_BY_KIND
    ]
    films = join_skew_aware(film_traits, trait_counts, ["trait"]).groupBy(
        "film_id", "rating_points"
    )
    return films.agg(
        F.expr("int(count_if(trait LIKE 'genre:%'))").alias("n_genres"),
        *(F.expr(expr).alias(name) for name, expr in zip(BITS, bitmask_exprs)),
        F.sort_array(
            F.collect_list(
                F.when(is_not_wildcard & is_common, F.struct("n_films", "trait"))
            )
        ).alias("common"),
        F.sort_array(
            F.collect_list(F.when(is_not_wildcard & ~is_common, F.col("trait")))
        ).alias("rare"),
        F.collect_list(
            F.when(is_not_wildcard & is_common.isNull(), F.col("trait"))
        ).alias("niche"),
    )


def _explode_trait_subsets(rows: DataFrame) -> DataFrame:
    """Explode each row into one row per ``subset`` of its ``common`` traits, with the subset key in ``shelf``."""
    return (
        rows.withColumn(
            "subset", F.expr("explode(sequence(0, shiftleft(1, size(common)) - 1))")
        )
        .withColumn(
            "subset",
            F.expr("filter(common, (entry, place) -> getbit(subset, place) = 1)"),
        )
        .withColumn("shelf", _with_wildcard_trait("subset.trait"))
    )


def _get_cohort_subsets(cohorts: DataFrame) -> DataFrame:
    """Return one row per cohort and subset of its common favourites, with its key (``shelf``) and total ``points``."""
    return _explode_trait_subsets(cohorts).withColumn(
        "points", F.expr("aggregate(subset.points, 0, (total, n) -> total + n)")
    )


def _build_subset_postings(
    requested_subsets: DataFrame, films: DataFrame, deepest: int
) -> DataFrame:
    """Build the posting list for each requested subset, truncated to its maximum read depth.

    Films are equi-joined on the subset key, so cost scales with the catalogue and no joined row is discarded. Only the
    few films with very many common traits need a containment check, against each subset that starts with one of them.
    """
    subsets = requested_subsets.groupBy("shelf").agg(F.max("depth").alias("depth"))
    can_enumerate = F.size("common") <= MAX_NAMED_TRAITS
    key_matches = _explode_trait_subsets(films.filter(can_enumerate)).join(
        subsets, "shelf"
    )
    containment_matches = (
        films.filter(~can_enumerate)
        .withColumn("traits", _with_wildcard_trait("common.trait"))
        .withColumn("trait", F.explode("traits"))
        .join(subsets.withColumn("trait", F.col("shelf")[0]), "trait")
        .filter(F.size(F.array_except("shelf", "traits")) == 0)
    )
    postings = union_all(
        df.select("shelf", "depth", "film_id", "rating_points")
        for df in (key_matches, containment_matches)
    )
    return _limit_to_depth(postings, ["shelf"], "rating_points", deepest).drop("depth")


def _limit_to_depth(
    candidates: DataFrame, group: list[str], score_col: str, deepest: int
) -> DataFrame:
    """Return each group's top ``depth`` films by ``score_col``, ranked in ``pos``."""
    # Only groups for very long watch histories are too deep for the limit to be applied before the shuffle.
    order = [F.desc(score_col), "film_id"]
    is_shallow = F.col("depth") <= MAX_GROUP_LIMIT
    if deepest <= MAX_GROUP_LIMIT:
        ranked = top_per_group(candidates, group, order, deepest)
    else:
        candidates = materialize(candidates)
        splits = [
            (candidates.filter(is_shallow), MAX_GROUP_LIMIT),
            (candidates.filter(~is_shallow), deepest),
        ]
        ranked = union_all(
            top_per_group(df, group, order, depth) for df, depth in splits
        )
    return ranked.filter("pos <= depth")


def get_user_recommendations(
    recommendations: DataFrame, subscribers: DataFrame, requested_users: DataFrame
) -> DataFrame:
    """Return each requested user's stored rows with ``status`` ``ok``, or one ``empty`` or ``unknown_user`` row."""
    subscriber_recs = subscribers.select("user_id", F.lit(True).alias("known")).join(
        recommendations, "user_id", "left"
    )
    status = (
        F.when(F.col("known").isNull(), "unknown_user")
        .when(F.col("film_id").isNull(), "empty")
        .otherwise("ok")
    )
    users = requested_users.select("user_id").dropna().distinct()
    return users.join(subscriber_recs, "user_id", "left").select(
        *USER_FILM_KEY, "score", status.alias("status")
    )


def diff_recommendations(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the films ``added`` to, ``removed`` from or ``rescored`` in each user's recommendations."""
    old_score = F.col("old_score")
    new_score = F.col("new_score")
    return (
        old.select(*USER_FILM_KEY, F.col("score").alias("old_score"))
        .join(
            new.select(*USER_FILM_KEY, F.col("score").alias("new_score")),
            USER_FILM_KEY,
            "full",
        )
        .filter(~old_score.eqNullSafe(new_score))
        .withColumn(
            "change",
            F.when(old_score.isNull(), "added")
            .when(new_score.isNull(), "removed")
            .otherwise("rescored"),
        )
    )


def compute_hit_rates(lists: DataFrame, watched_later: DataFrame) -> DataFrame:
    """Compute the hit rate per ``method`` and ``pos``: the share of users who later watched the recommended film."""
    return (
        lists.join(
            watched_later.select(*USER_FILM_KEY, F.lit(True).alias("hit")),
            USER_FILM_KEY,
            "left",
        )
        .groupBy("method", "pos")
        .agg(F.count("*").alias("n_users"), F.count("hit").alias("n_hits"))
        .withColumn("hit_rate", F.col("n_hits") / F.col("n_users"))
    )
