"""Brute-force DuckDB SQL for recommendations, using the default run date. Only suitable for small exports."""

from reelworks.plans.audience_sql import VIEW_FACTS

FILM_ITEMS = """
SELECT film_id, 'genre' AS kind, unnest(genres) AS item FROM films
UNION SELECT film_id, 'actor', unnest(actors).actor_id FROM films
UNION SELECT film_id, 'director', director_id FROM films WHERE director_id IS NOT NULL
"""

RATING_POINTS = "floor(round(50 * rating, 6) + 0.5)::INT"


def _user_tastes_sql(facts_sql: str) -> str:
    return f"""
    SELECT user_id, kind, row_number() OVER (PARTITION BY user_id, kind ORDER BY count(*) DESC, item)::INT AS pos,
           item, count(*) AS n_views
    FROM ({facts_sql}) JOIN subscribers USING (user_id) JOIN ({FILM_ITEMS}) USING (film_id)
    GROUP BY user_id, kind, item
    QUALIFY pos <= CASE kind WHEN 'actor' THEN 5 ELSE 3 END
    """


def _taste_points_sql(facts_sql: str) -> str:
    return f"""
    SELECT user_id, film_id, sum(CASE kind WHEN 'genre' THEN 115 - 15 * pos ELSE 0 END)::INT AS for_genres,
           sum(CASE kind WHEN 'actor' THEN 25 ELSE 0 END)::INT AS for_cast,
           sum(CASE kind WHEN 'director' THEN 35 ELSE 0 END)::INT AS for_director
    FROM ({_user_tastes_sql(facts_sql)}) JOIN ({FILM_ITEMS}) USING (kind, item) GROUP BY user_id, film_id
    """


def recommendations_sql(
    facts_sql: str = VIEW_FACTS, ratings: str = "FROM films", by_taste: bool = True
) -> str:
    """Build SQL that generates recommendations from the given view facts and ratings."""
    taste_points = (
        "coalesce(for_genres + for_cast + for_director, 0)" if by_taste else "0"
    )
    return f"""
    SELECT user_id, film_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, film_id)::INT AS pos, score
    FROM (SELECT user_id, film_id, {RATING_POINTS} + {taste_points} AS score
          FROM (SELECT user_id, film_id, rating FROM subscribers, ({ratings})
                WHERE film_id IN (SELECT film_id FROM films WHERE len(genres) > 0))
          ANTI JOIN ({facts_sql}) USING (user_id, film_id)
          LEFT JOIN ({_taste_points_sql(facts_sql)}) USING (user_id, film_id))
    QUALIFY pos <= 5
    """


USER_TASTES = _user_tastes_sql(VIEW_FACTS)

RECOMMENDATIONS = recommendations_sql()

SHOW_RECOMMENDATIONS = f"""
SELECT user_id, film_id, score,
       CASE WHEN user_id NOT IN (SELECT user_id FROM subscribers) THEN 'unknown_user'
            WHEN film_id IS NULL THEN 'empty' ELSE 'ok' END AS status
FROM (SELECT DISTINCT user_id FROM play_requests WHERE user_id IS NOT NULL)
LEFT JOIN ({RECOMMENDATIONS}) USING (user_id)
"""

SCORE_REQUESTED_FILMS = f"""
SELECT user_id, film_id, coalesce(for_genres, 0) AS genre_points, coalesce(for_cast, 0) AS cast_points,
       coalesce(for_director, 0) AS director_points, {RATING_POINTS} AS rating_points,
       genre_points + cast_points + director_points + rating_points AS score
FROM (SELECT DISTINCT user_id, film_id FROM play_requests)
JOIN subscribers USING (user_id) JOIN films USING (film_id)
ANTI JOIN ({VIEW_FACTS}) USING (user_id, film_id)
LEFT JOIN ({_taste_points_sql(VIEW_FACTS)}) USING (user_id, film_id)
"""

_LOGGED_EARLIER = f"{VIEW_FACTS} WHERE logged_at < TIMESTAMP '2024-03-29'"

INCREMENTAL_RECOMMENDATIONS = f"""
WITH earlier AS ({recommendations_sql(_LOGGED_EARLIER)}), later AS ({RECOMMENDATIONS})
SELECT user_id, film_id, earlier.score AS old_score, later.score AS new_score,
       CASE WHEN old_score IS NULL THEN 'added' WHEN new_score IS NULL THEN 'removed' ELSE 'rescored' END AS change
FROM earlier FULL JOIN later USING (user_id, film_id)
WHERE old_score IS DISTINCT FROM new_score
"""

_BEFORE_MARCH = f"{VIEW_FACTS} WHERE view_ts < TIMESTAMP '2024-03-01'"

RECOMMENDATION_BACKTEST = f"""
WITH later AS (SELECT DISTINCT user_id, film_id, 1 AS hit FROM ({VIEW_FACTS}) WHERE view_ts >= TIMESTAMP '2024-03-01'),
lists AS (
    SELECT 'taste' AS method, * FROM ({recommendations_sql(_BEFORE_MARCH)})
    UNION ALL SELECT 'rating', * FROM ({recommendations_sql(_BEFORE_MARCH, by_taste=False)}))
SELECT method, pos, count(*) AS n_users, count(hit) AS n_hits, count(hit) / count(*) AS hit_rate
FROM lists LEFT JOIN later USING (user_id, film_id)
WHERE user_id IN (SELECT user_id FROM later) GROUP BY method, pos
"""
