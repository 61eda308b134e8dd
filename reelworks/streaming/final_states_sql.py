"""DuckDB reference queries for the final state of the streaming jobs after all input has been processed."""

from reelworks.plans.loading_sql import LOAD_INBOX
from reelworks.plans.playback_sql import (
    CONNECTION_CONFLICTS,
    FILE_BITRATES,
    SERVERS,
    routes_sql,
)
from reelworks.plans.ratings_sql import FILM_RATINGS, REVIEW_WEIGHTS

HOURLY_MESSAGES = f"""
SELECT date_trunc('hour', received_at) AS hour_start, kind, status, count(DISTINCT msg_id) AS n_messages
FROM inbox JOIN ({LOAD_INBOX}) USING (msg_id, kind) GROUP BY ALL
"""

LIVE_RATINGS = f"""
SELECT film_id, count(*) AS n_reviews, sum(weight) AS total_weight, rating
FROM ({REVIEW_WEIGHTS}) JOIN ({FILM_RATINGS}) USING (film_id) GROUP BY film_id, rating
"""

ROUTE_DECISIONS = f"""
SELECT request_id, status, server_id, file_id FROM ({routes_sql(conflicts=f"{CONNECTION_CONFLICTS} AND is_stored")})
"""

BANDWIDTH_LEDGER = f"""
WITH reports AS (
    SELECT DISTINCT view_ts, conn_ts, device_id, e.server_id, e.file_id, kind
    FROM playback_events e LEFT JOIN viewings USING (view_ts, conn_ts, device_id)
    WHERE kind = 'start' OR (kind = 'end' AND event_ts >= view_ts AND view_end IS NULL))
SELECT server_id, coalesce(sum(bitrate) FILTER (kind = 'start'), 0)::BIGINT AS reserved,
       coalesce(sum(bitrate) FILTER (kind = 'end'), 0)::BIGINT AS released,
       s.free_bandwidth - reserved + released AS free_bandwidth
FROM ({SERVERS}) s LEFT JOIN reports USING (server_id) LEFT JOIN ({FILE_BITRATES}) USING (file_id)
GROUP BY server_id, s.free_bandwidth
"""

ASSEMBLED_VIEWS = """
SELECT view_ts, conn_ts, device_id,
       CASE WHEN count(DISTINCT kind) = 2 THEN 'closed' WHEN min(kind) = 'start' THEN 'open'
            ELSE 'end_only' END AS state,
       first(file_id ORDER BY event_id) AS file_id, first(server_id ORDER BY event_id) AS server_id,
       arg_max(event_ts, event_id) FILTER (kind = 'end') AS view_end, date_sub('second', view_ts, view_end) AS seconds
FROM playback_events WHERE kind = 'start' OR (kind = 'end' AND event_ts >= view_ts)
GROUP BY view_ts, conn_ts, device_id
"""

TRENDING_FILMS = """
SELECT period_start, film_id, row_number() OVER (PARTITION BY period_start ORDER BY count(*) DESC, film_id)::INT AS pos,
       count(*) AS n_starts
FROM (SELECT time_bucket(INTERVAL 15 MINUTE, view_ts) - to_minutes(unnest([0, 15, 30, 45])) AS period_start, film_id
      FROM (SELECT DISTINCT view_ts, conn_ts, device_id, file_id FROM playback_events WHERE kind = 'start')
      JOIN film_files USING (file_id) JOIN films USING (film_id))
GROUP BY period_start, film_id QUALIFY pos <= 10
"""

VIEWING_SESSIONS = """
WITH spans AS (SELECT DISTINCT device_id, conn_ts, view_ts, greatest(view_ts, view_end) AS until FROM viewings),
marked AS (
    SELECT *, view_ts > INTERVAL 30 MINUTE + max(until) OVER (
               PARTITION BY device_id ORDER BY view_ts, conn_ts
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS opens
    FROM spans)
SELECT device_id, min(view_ts) AS started_at, max(until) AS ended_at, count(*) AS n_views
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY device_id ORDER BY view_ts, conn_ts) AS sitting FROM marked)
GROUP BY device_id, sitting
"""
