"""DuckDB SQL for playback request routing and view tracking."""

from reelworks.plans.audience_sql import BITRATE, COUNTRY_POINTS
from reelworks.plans.billing_sql import CURRENT_PLAN

SERVERS = """
SELECT country AS site, lon AS site_lon, lat AS site_lat, unnest(servers, recursive := true) FROM countries
"""

SERVER_CACHE = "SELECT DISTINCT file_id, unnest(cached_on) AS server_id FROM film_files"

KM_TO_SITE = """(2 * 6370.986 * asin(sqrt(least(1, pow(sin(radians(site_lat - lat) / 2), 2)
    + cos(radians(lat)) * cos(radians(site_lat)) * pow(sin(radians(site_lon - lon) / 2), 2)))))"""

FILE_BITRATES = f"SELECT file_id, film_id, container_id, resolution, {BITRATE} AS bitrate FROM film_files"

LOCATED_REQUESTS = f"""
SELECT r.*, country, first_language, blocked_containers, p.resolution AS granted
FROM (SELECT DISTINCT * FROM play_requests) r
LEFT JOIN ({COUNTRY_POINTS}) USING (lon, lat) LEFT JOIN ({CURRENT_PLAN}) p USING (user_id)
"""

_RESOLUTION_LEVELS = "['SD', '720p', '1080p', '4k']"
_SAME_RESOLUTION = "resolution = granted"
_SAME_OR_LOWER_RESOLUTION = f"(resolution = granted OR list_position({_RESOLUTION_LEVELS}, resolution) < list_position({_RESOLUTION_LEVELS}, granted))"


def _eligible_files_sql(fits: str) -> str:
    return f"""
    WITH same_film AS MATERIALIZED (FROM ({LOCATED_REQUESTS}) JOIN film_files USING (film_id))
    SELECT request_id, file_id, country, {BITRATE} AS bitrate, resolution, lon, lat FROM same_film
    WHERE {fits} AND list_contains(audio_languages, first_language)
      AND NOT list_contains(blocked_containers, container_id)
    """


def cached_options_sql(
    cache_sql: str = SERVER_CACHE, fits: str = _SAME_RESOLUTION
) -> str:
    """Build SQL that lists all cached copies of each request's eligible files."""
    return f"""
    WITH eligible AS MATERIALIZED ({_eligible_files_sql(fits)})
    SELECT *, greatest(1, floor({KM_TO_SITE} + 0.5))::INT AS km
    FROM eligible JOIN ({cache_sql}) USING (file_id) JOIN ({SERVERS}) USING (server_id)
    """


ELIGIBLE_FILES = f"SELECT request_id, file_id, country, bitrate FROM ({_eligible_files_sql(_SAME_RESOLUTION)})"

_SERVER_SCORE = "(1 - total_bandwidth / free_bandwidth) / (km * km)"

SCORE_SERVERS = f"""
SELECT DISTINCT request_id, server_id, km, {_SERVER_SCORE} AS idx FROM ({cached_options_sql()}) WHERE free_bandwidth > 0
"""

CONNECTION_CONFLICTS = """
SELECT DISTINCT request_id, r.user_id,
       coalesce(c.user_id, first(r.user_id) OVER (PARTITION BY conn_ts, device_id ORDER BY request_id)) AS owner_id,
       c.user_id IS NOT NULL AS is_stored
FROM play_requests r LEFT JOIN connections c USING (conn_ts, device_id)
WHERE r.user_id IS NOT NULL QUALIFY r.user_id <> owner_id
"""


def routes_sql(
    options_sql: str = cached_options_sql(),
    order_by: str = f"{_SERVER_SCORE}, server_id",
    conflicts: str = CONNECTION_CONFLICTS,
) -> str:
    """Build SQL that returns each request's status and top-ranked server and file."""
    return f"""
    WITH options AS MATERIALIZED ({options_sql}), conflicts AS MATERIALIZED ({conflicts})
    SELECT request_id, CASE WHEN owner_id IS NOT NULL THEN 'connection_conflict'
                            WHEN server_id IS NULL THEN 'unavailable' ELSE 'ok' END AS status,
           server_id, file_id, resolution, bitrate, km
    FROM (SELECT DISTINCT request_id FROM play_requests) LEFT JOIN conflicts USING (request_id)
    LEFT JOIN (FROM options ANTI JOIN conflicts USING (request_id) WHERE free_bandwidth > 0
               QUALIFY rank() OVER (PARTITION BY request_id ORDER BY {order_by}, file_id) = 1) USING (request_id)
    """


SERVE_PLAY_REQUESTS = (
    f"SELECT request_id, status, server_id, file_id FROM ({routes_sql()})"
)

_IDLE_ROUTES = routes_sql(
    f"{cached_options_sql(fits=_SAME_OR_LOWER_RESOLUTION)} WHERE total_bandwidth > 0",
    f"(free_bandwidth / total_bandwidth) / (km * km) DESC, server_id, list_position({_RESOLUTION_LEVELS}, resolution) DESC",
)

ROUTE_TO_IDLE_SERVERS = (
    f"SELECT request_id, status, server_id, file_id, resolution FROM ({_IDLE_ROUTES})"
)

OPEN_SESSIONS = f"""
SELECT view_ts, conn_ts, device_id, request_id, user_id, file_id, server_id,
       request_id = min(request_id) OVER (PARTITION BY conn_ts, device_id)
           AND (conn_ts, device_id) NOT IN (SELECT (conn_ts, device_id) FROM connections) AS new_connection
FROM (FROM ({SERVE_PLAY_REQUESTS}) JOIN (SELECT DISTINCT * FROM play_requests) USING (request_id)
      ANTI JOIN viewings USING (view_ts, conn_ts, device_id)
      WHERE status = 'ok' QUALIFY request_id = min(request_id) OVER (PARTITION BY view_ts, conn_ts, device_id)) o
"""

RESERVE_BANDWIDTH = f"""
SELECT server_id, count(request_id) AS n_opened, coalesce(sum(bitrate), 0)::BIGINT AS reserved,
       s.free_bandwidth - reserved AS free_bandwidth
FROM ({SERVERS}) s LEFT JOIN ({OPEN_SESSIONS}) USING (server_id) LEFT JOIN ({FILE_BITRATES}) USING (file_id)
GROUP BY server_id, s.free_bandwidth
"""

REPORTED_ENDS = """
SELECT view_ts, conn_ts, device_id, arg_max(event_ts, event_id) AS reported_end
FROM playback_events WHERE kind = 'end' AND event_ts >= view_ts GROUP BY ALL
"""

CLOSE_VIEWS = f"""
SELECT server_id, count(view_ts) AS n_closed, coalesce(sum(bitrate), 0)::BIGINT AS released,
       s.free_bandwidth + released AS free_bandwidth
FROM ({SERVERS}) s
LEFT JOIN (SELECT DISTINCT * FROM viewings JOIN ({REPORTED_ENDS}) USING (view_ts, conn_ts, device_id)
           WHERE view_end IS NULL) USING (server_id)
LEFT JOIN ({FILE_BITRATES}) USING (file_id)
GROUP BY server_id, s.free_bandwidth
"""

MERGE_PLAYBACK_EVENTS = f"""
SELECT DISTINCT view_ts, conn_ts, device_id, file_id, server_id, coalesce(reported_end, v.view_end) AS view_end,
       if(coalesce(reported_end, v.view_end) IS DISTINCT FROM v.view_end, 'updated', 'unchanged') AS change
FROM viewings v LEFT JOIN ({REPORTED_ENDS}) USING (view_ts, conn_ts, device_id)
UNION ALL
SELECT view_ts, conn_ts, device_id, file_id, server_id, reported_end, 'inserted'
FROM playback_events ANTI JOIN viewings USING (view_ts, conn_ts, device_id)
LEFT JOIN ({REPORTED_ENDS}) USING (view_ts, conn_ts, device_id)
WHERE kind = 'start' QUALIFY row_number() OVER (PARTITION BY view_ts, conn_ts, device_id ORDER BY event_id) = 1
"""

UNSERVED_DEMAND = f"""
WITH narrowed AS (
    SELECT request_id, resolution = granted AS right_resolution,
           right_resolution AND list_contains(audio_languages, first_language) AS dubbed,
           dubbed AND NOT list_contains(blocked_containers, container_id) AS allowed,
           allowed AND list_has_any(cached_on, ARRAY(SELECT server_id FROM ({SERVERS}))) AS cached
    FROM ({LOCATED_REQUESTS}) JOIN film_files USING (film_id))
SELECT coalesce(r.country, 'unknown') AS country,
       CASE WHEN r.country IS NULL THEN 'no_country' WHEN granted IS NULL THEN 'no_plan'
            WHEN request_id NOT IN (SELECT request_id FROM narrowed) THEN 'no_file'
            WHEN request_id NOT IN (SELECT request_id FROM narrowed WHERE right_resolution) THEN 'no_resolution'
            WHEN request_id NOT IN (SELECT request_id FROM narrowed WHERE dubbed) THEN 'no_audio'
            WHEN request_id NOT IN (SELECT request_id FROM narrowed WHERE allowed) THEN 'blocked'
            WHEN request_id NOT IN (SELECT request_id FROM narrowed WHERE cached) THEN 'not_cached'
            ELSE 'no_bandwidth' END AS reason,
       count(*) AS n_requests, count(DISTINCT user_id) AS n_users, count(DISTINCT film_id) AS n_films
FROM ({LOCATED_REQUESTS}) r JOIN ({SERVE_PLAY_REQUESTS}) USING (request_id)
WHERE status = 'unavailable' GROUP BY 1, 2
"""

RECONCILE_BANDWIDTH = f"""
SELECT server_id, count(view_ts) AS n_open, coalesce(sum(bitrate), 0)::BIGINT AS in_use, min(view_ts) AS oldest_open,
       total_bandwidth - in_use AS free_bandwidth, s.free_bandwidth - (total_bandwidth - in_use) AS drift
FROM ({SERVERS}) s LEFT JOIN (SELECT DISTINCT * FROM viewings WHERE view_end IS NULL) USING (server_id)
LEFT JOIN ({FILE_BITRATES}) USING (file_id)
GROUP BY server_id, total_bandwidth, s.free_bandwidth
"""
