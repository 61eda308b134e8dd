"""DuckDB SQL equivalents of the film ingestion jobs for the default run date."""

from reelworks.plans.loading_sql import VALIDATED_FILMS

ACCEPTED_FILMS = f"""
SELECT * FROM ({VALIDATED_FILMS}) WHERE status = 'ok' AND film_id NOT IN (SELECT film_id FROM films)
QUALIFY msg_id = min(msg_id) OVER (PARTITION BY film_id)
"""

INSERT_NEW_ACTORS = f"""
SELECT actor_id, first_name, last_name, msg_id
FROM (SELECT msg_id, unnest(actor_ids) AS actor_id, unnest(first_names) AS first_name, unnest(last_names) AS last_name,
             generate_subscripts(actor_ids, 1) AS place FROM ({ACCEPTED_FILMS}))
WHERE actor_id NOT IN (SELECT unnest(actors).actor_id FROM films)
QUALIFY row_number() OVER (PARTITION BY actor_id ORDER BY msg_id, place) = 1
"""

INGEST_FILMS = f"""
WITH accepted AS ({ACCEPTED_FILMS}),
named AS (
    SELECT msg_id, 'actor' AS part, unnest(actor_ids) AS id FROM accepted
    UNION ALL SELECT msg_id, 'win', unnest(win_ids) FROM accepted
    UNION ALL SELECT msg_id, 'file', unnest(file_ids) FROM accepted),
known AS (
    SELECT 'actor' AS part, unnest(actors).actor_id AS id FROM films
    UNION ALL SELECT 'win', unnest(wins).win_id FROM films
    UNION ALL SELECT 'file', file_id FROM film_files),
added AS (SELECT part, min(msg_id) AS first_msg FROM named ANTI JOIN known USING (part, id) GROUP BY part, id)
SELECT msg_id, sound.film_id,
       CASE WHEN sound.film_id IS NULL THEN 'invalid' WHEN accepted.film_id IS NULL THEN 'duplicate'
            ELSE 'ok' END AS status,
       coalesce(list_unique(accepted.genres), 0)::INT AS n_genres,
       coalesce(list_unique(accepted.actor_ids), 0)::INT AS n_cast,
       (SELECT count(*) FROM added WHERE first_msg = m.msg_id AND part = 'actor')::INT AS n_new_actors,
       (SELECT count(*) FROM added WHERE first_msg = m.msg_id AND part = 'win')::INT AS n_wins,
       (SELECT count(*) FROM added WHERE first_msg = m.msg_id AND part = 'file')::INT AS n_files
FROM (SELECT DISTINCT msg_id FROM inbox WHERE kind = 'film') m
LEFT JOIN (SELECT msg_id, film_id FROM ({VALIDATED_FILMS}) WHERE status = 'ok') sound USING (msg_id)
LEFT JOIN accepted USING (msg_id)
"""

RESET_PREVIEWS = f"""
WITH accepted AS ({ACCEPTED_FILMS})
SELECT film_id, false AS is_new, f.is_preview AS was_preview, f.is_preview AND NOT EXISTS (FROM accepted) AS is_preview
FROM films f
UNION ALL
SELECT film_id, true, is_preview, is_preview AND msg_id = max(msg_id) OVER () FROM accepted
"""
