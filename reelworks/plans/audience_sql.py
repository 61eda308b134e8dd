"""DuckDB reference queries for the audience reports, using the default run date."""

BITRATE = "CASE resolution WHEN '720p' THEN 3 WHEN '1080p' THEN 5 WHEN '4k' THEN 15 ELSE 0 END"

COUNTRY_POINTS = "SELECT * FROM countries QUALIFY country = min(country) OVER (PARTITION BY lon, lat)"

LOCATE_CONNECTIONS = f"""
SELECT DISTINCT conn_ts, device_id, user_id, country, first_language
FROM connections LEFT JOIN ({COUNTRY_POINTS}) USING (lon, lat)
"""

VIEW_FACTS = f"""
SELECT DISTINCT view_ts, conn_ts, device_id, view_end, user_id, file_id, film_id, container_id,
       {BITRATE} AS bitrate, country, server_id
FROM viewings JOIN ({LOCATE_CONNECTIONS}) USING (conn_ts, device_id) JOIN film_files USING (file_id)
"""

VIEW_RETENTION = """
SELECT film_id,
       CASE WHEN view_end >= view_ts AND duration > 0
            THEN date_sub('minute', view_ts, view_end) * 95 / duration END AS retention
FROM (SELECT DISTINCT * FROM viewings) JOIN film_files USING (file_id) JOIN films USING (film_id)
"""

FILM_RETENTION = f"""
SELECT film_id, count(*) AS n_views, count(retention) AS n_measured, avg(retention) AS avg_retention
FROM ({VIEW_RETENTION}) GROUP BY film_id
"""

ACTIVITY_EXTREMES = """
WITH season AS (SELECT DISTINCT * FROM viewings WHERE month(view_ts) <= 6),
buckets AS (
    SELECT 'hour' AS unit, hour(view_ts)::INT AS bucket, count(*) AS n_views FROM season GROUP BY 2
    UNION ALL SELECT 'weekday', (dayofweek(view_ts) + 1)::INT, count(*) FROM season GROUP BY 2
    UNION ALL SELECT 'month', month(view_ts)::INT, count(*) FROM season GROUP BY 2)
SELECT 'busiest_' || unit AS metric, bucket, n_views FROM buckets
QUALIFY row_number() OVER (PARTITION BY unit ORDER BY n_views DESC, bucket) = 1
UNION ALL
SELECT 'quietest_' || unit, bucket, n_views FROM buckets
QUALIFY row_number() OVER (PARTITION BY unit ORDER BY n_views, bucket) = 1
"""

RETENTION_EXTREMES = f"""
WITH retention AS ({FILM_RETENTION}),
ranked AS (
    SELECT 'highest_retention' AS metric, film_id, avg_retention,
           row_number() OVER (ORDER BY round(avg_retention, 6) DESC NULLS LAST, film_id)::INT AS pos FROM retention
    UNION ALL
    SELECT 'lowest_retention', film_id, avg_retention,
           row_number() OVER (ORDER BY round(avg_retention, 6) NULLS FIRST, film_id)::INT FROM retention)
SELECT film_id, metric, pos, avg_retention, films.* EXCLUDE (film_id, genres, actors, wins)
FROM ranked JOIN films USING (film_id) WHERE pos <= 20
"""

AUDIENCE_REPORT = f"""
SELECT metric, 1 AS pos, bucket::VARCHAR AS item, n_views::DOUBLE AS value FROM ({ACTIVITY_EXTREMES})
UNION ALL SELECT metric, pos, film_id, avg_retention FROM ({RETENTION_EXTREMES})
"""

AUDIENCE_CUBE = f"""
SELECT country, month_no, weekday, hour_no, count(*) AS n_views, count(DISTINCT user_id) AS n_viewers
FROM (SELECT coalesce(country, 'unknown') AS country, month(view_ts)::INT AS month_no,
             (dayofweek(view_ts) + 1)::INT AS weekday, hour(view_ts)::INT AS hour_no, user_id FROM ({VIEW_FACTS}))
GROUP BY CUBE (country, month_no, weekday, hour_no) HAVING count(*) > 0
"""

EXACT_UNIQUE_VIEWERS = f"""
SELECT film_id, week_start, count(*) AS n_views, count(DISTINCT user_id) AS n_viewers
FROM (SELECT *, conn_ts::DATE - dayofweek(conn_ts)::INT AS week_start FROM ({VIEW_FACTS}))
GROUP BY CUBE (film_id, week_start) HAVING count(*) > 0
"""

SIMILAR_FILMS = f"""
WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY film_id) AS viewers
    FROM (SELECT DISTINCT film_id, user_id FROM ({VIEW_FACTS}) JOIN films USING (film_id))
    QUALIFY viewers >= 5)
SELECT a.film_id AS film_a, b.film_id AS film_b, count(*) / (a.viewers + b.viewers - count(*)) AS similarity,
       a.viewers AS viewers_a, b.viewers AS viewers_b
FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.film_id < b.film_id
GROUP BY a.film_id, b.film_id, a.viewers, b.viewers
HAVING 10 * count(*) >= 3 * (a.viewers + b.viewers - count(*))
"""

SHARED_ACCOUNT_VIEWS = f"""
WITH taken AS (SELECT * FROM ({VIEW_FACTS}) WHERE country IS NOT NULL AND view_end > view_ts),
clashes AS (
    SELECT a.user_id, min(CASE WHEN b.user_id IS NOT NULL THEN greatest(a.view_ts, b.view_ts) END) AS clash_at
    FROM taken a LEFT JOIN taken b
      ON a.user_id = b.user_id AND a.country <> b.country AND a.view_ts < b.view_end AND b.view_ts < a.view_end
    GROUP BY a.user_id, a.view_ts, a.conn_ts, a.device_id)
SELECT user_id, count(*) AS n_views, count(clash_at) AS n_clashing, min(clash_at) AS first_clash_at
FROM clashes GROUP BY user_id HAVING count(clash_at) > 0
"""

FILM_LINKS = """
SELECT film_id, next_film, count(*) AS weight
FROM (SELECT film_id, lead(film_id) OVER (PARTITION BY conn_ts, device_id ORDER BY view_ts) AS next_film
      FROM (SELECT DISTINCT * FROM viewings) JOIN film_files USING (file_id) JOIN films USING (film_id))
WHERE film_id <> next_film GROUP BY ALL
"""
