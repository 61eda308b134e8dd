"""DuckDB SQL for film ratings, using the default run date."""

from reelworks.plans.loading_sql import VALIDATED_REVIEWS, VALIDATED_WINS

AWARD_WINS = "SELECT film_id, unnest(wins).win_id AS win_id, unnest(wins).award AS award FROM films"


def _review_weights_sql(reviews: str) -> str:
    return f"""
    SELECT DISTINCT film_id, user_id, score,
           CASE WHEN upvotes >= downvotes THEN upvotes::DOUBLE - downvotes
                ELSE 1 / (downvotes::DOUBLE - upvotes) END AS weight
    FROM {reviews} WHERE score BETWEEN 0 AND 10
    """


def _film_ratings_sql(reviews: str, wins: str) -> str:
    return f"""
    SELECT film_id, review_score, coalesce(earned, 0) AS bonus,
           coalesce(review_score + coalesce(earned, 0), films.rating) AS rating
    FROM films
    LEFT JOIN (SELECT film_id, 0.9 * fsum(score * weight) / nullif(fsum(weight), 0) AS review_score
               FROM ({_review_weights_sql(reviews)}) GROUP BY film_id) USING (film_id)
    LEFT JOIN (SELECT film_id, least(1, sum(
                   CASE award WHEN 'Oscar' THEN 0.20 WHEN 'Cannes Film Festival Awards' THEN 0.19
                              WHEN 'Venice Film Festival Awards' THEN 0.19 WHEN 'Golden Globe Awards' THEN 0.18
                              WHEN 'BAFTA' THEN 0.16 ELSE 0 END))::DOUBLE AS earned
               FROM {wins} GROUP BY film_id) USING (film_id)
    """


REVIEW_WEIGHTS = _review_weights_sql("reviews")

FILM_RATINGS = _film_ratings_sql("reviews", f"({AWARD_WINS})")

INCREMENTAL_RATINGS = f"""
WITH stored_wins AS ({AWARD_WINS}),
new_reviews AS (
    SELECT * FROM ({VALIDATED_REVIEWS}) SEMI JOIN films USING (film_id) ANTI JOIN reviews USING (film_id, user_id)
    WHERE status = 'ok' QUALIFY msg_id = min(msg_id) OVER (PARTITION BY film_id, user_id)),
new_wins AS (
    SELECT * FROM ({VALIDATED_WINS}) SEMI JOIN films USING (film_id) ANTI JOIN stored_wins USING (win_id)
    WHERE status = 'ok' QUALIFY msg_id = min(msg_id) OVER (PARTITION BY win_id)),
all_reviews AS (FROM reviews UNION ALL BY NAME FROM new_reviews),
all_wins AS (FROM stored_wins UNION ALL BY NAME FROM new_wins)
SELECT * FROM (
    SELECT film_id,
           (SELECT count(*) FROM new_reviews n WHERE n.film_id = earlier.film_id) AS n_new_reviews,
           (SELECT count(*) FROM new_wins n WHERE n.film_id = earlier.film_id) AS n_new_wins,
           earlier.rating AS rating_before, later.rating AS rating_after
    FROM ({FILM_RATINGS}) earlier JOIN ({_film_ratings_sql("all_reviews", "all_wins")}) later USING (film_id))
WHERE n_new_reviews + n_new_wins > 0
"""
