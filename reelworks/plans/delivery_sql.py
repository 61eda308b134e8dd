"""DuckDB SQL equivalents of the delivery planning jobs for the default run date."""

from reelworks.plans.audience_sql import LOCATE_CONNECTIONS
from reelworks.plans.billing_sql import CURRENT_PLAN
from reelworks.plans.charts_sql import CHART_COUNTRY
from reelworks.plans.playback_sql import (
    FILE_BITRATES,
    KM_TO_SITE,
    LOCATED_REQUESTS,
    SERVER_CACHE,
    SERVERS,
    cached_options_sql,
    routes_sql,
)
from reelworks.plans.recommendations_sql import RECOMMENDATIONS

NEAREST_SERVERS = f"""
SELECT country, server_id, km, server_id = min(server_id) OVER (PARTITION BY country) AS is_first
FROM (SELECT country, server_id, round({KM_TO_SITE}, 6) AS km FROM countries, ({SERVERS})
      QUALIFY km = min(km) OVER (PARTITION BY country))
"""

SERVED_VIEWS = f"SELECT DISTINCT viewings.*, total_bandwidth FROM viewings JOIN ({SERVERS}) USING (server_id)"

SERVER_HOURLY_LOAD = f"""
SELECT server_id, (dayofweek(view_ts) + 1)::INT AS weekday, hour(view_ts)::INT AS hour_no,
       count(*) AS n_views, sum(bitrate)::BIGINT AS bandwidth
FROM ({SERVED_VIEWS}) JOIN ({FILE_BITRATES}) USING (file_id)
WHERE view_ts::DATE BETWEEN DATE '2024-03-24' AND DATE '2024-03-30' GROUP BY ALL
"""

SERVER_ROLES = f"""
SELECT *, CASE WHEN pos <= 5 AND avg_load > 0 THEN 'source' ELSE 'destination' END AS role
FROM (SELECT server_id, coalesce(avg(bandwidth), 0) AS avg_load,
             row_number() OVER (ORDER BY avg_load DESC, server_id)::INT AS pos
      FROM ({SERVERS}) LEFT JOIN ({SERVER_HOURLY_LOAD}) USING (server_id) GROUP BY server_id)
"""

_SOURCE_SERVER_IDS = f"(SELECT server_id FROM ({SERVER_ROLES}) WHERE role = 'source')"

HOT_FILES = f"""
SELECT server_id, file_id, row_number() OVER (PARTITION BY server_id ORDER BY count(*) DESC, file_id)::INT AS pos,
       count(*) AS n_views
FROM ({SERVED_VIEWS}) WHERE server_id IN {_SOURCE_SERVER_IDS} GROUP BY server_id, file_id QUALIFY pos <= 3
"""

HEAVY_FILES = f"""
SELECT server_id, file_id, count(*) AS est_views, (sum(count(*)) OVER (PARTITION BY server_id))::BIGINT AS server_views
FROM ({SERVED_VIEWS}) GROUP BY server_id, file_id QUALIFY 100 * est_views >= server_views
"""

DEMAND_MOVES = f"""
SELECT * FROM (
    SELECT v.server_id AS source_id, file_id, n.server_id AS destination_id, count(*) AS n_votes
    FROM ({SERVED_VIEWS}) v SEMI JOIN ({HOT_FILES}) USING (server_id, file_id)
    JOIN ({LOCATE_CONNECTIONS}) USING (conn_ts, device_id) JOIN ({NEAREST_SERVERS}) n USING (country)
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY source_id, file_id ORDER BY n_votes DESC, destination_id) = 1)
WHERE destination_id NOT IN {_SOURCE_SERVER_IDS}
"""

CHART_MOVES = f"""
SELECT c.server_id AS source_id, file_id, n.server_id AS destination_id, count(DISTINCT country)::INT AS n_countries
FROM ({SERVER_CACHE}) c JOIN film_files USING (file_id) JOIN ({CHART_COUNTRY}) USING (film_id)
JOIN ({NEAREST_SERVERS}) n USING (country)
WHERE c.server_id IN {_SOURCE_SERVER_IDS} AND is_first AND n.server_id <> c.server_id GROUP BY ALL
"""

REBALANCE_PLAN = f"""
SELECT source_id, file_id, destination_id, n_votes IS NOT NULL AS by_demand, n_countries IS NOT NULL AS by_chart
FROM ({DEMAND_MOVES}) FULL JOIN ({CHART_MOVES}) USING (source_id, file_id, destination_id)
"""

HOME_COUNTRY = f"""
SELECT user_id, country, count(*) AS n_connections
FROM ({LOCATE_CONNECTIONS}) JOIN subscribers USING (user_id)
WHERE month(conn_ts) = 3 AND country IS NOT NULL GROUP BY user_id, country
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n_connections DESC, country) = 1
"""


def prefetch_sql(recommendations_query: str) -> str:
    """Build the SQL query for the new cache entries to prefetch for the given recommendations."""
    return f"""
    SELECT server_id, file_id, count(DISTINCT user_id) AS n_users
    FROM ({recommendations_query}) JOIN ({HOME_COUNTRY}) USING (user_id) JOIN ({CURRENT_PLAN}) USING (user_id)
    JOIN countries USING (country) JOIN film_files USING (film_id, resolution) JOIN ({NEAREST_SERVERS}) USING (country)
    WHERE is_first AND list_contains(audio_languages, first_language)
      AND NOT list_contains(blocked_containers, container_id) AND NOT list_contains(cached_on, server_id)
    GROUP BY server_id, file_id
    """


REFRESH_CACHE = prefetch_sql(RECOMMENDATIONS)

PREFETCH_GAIN = f"""
WITH refreshed AS MATERIALIZED ({SERVER_CACHE} UNION ALL SELECT file_id, server_id FROM ({REFRESH_CACHE}))
SELECT country, count(*) AS n_requests,
       count(*) FILTER (earlier.status = 'ok') AS ok_before, count(*) FILTER (later.status = 'ok') AS ok_after,
       coalesce(sum(earlier.km), 0)::BIGINT AS km_before, coalesce(sum(later.km), 0)::BIGINT AS km_after
FROM ({LOCATED_REQUESTS}) JOIN ({routes_sql()}) earlier USING (request_id)
JOIN ({routes_sql(cached_options_sql("FROM refreshed"))}) later USING (request_id)
WHERE country IS NOT NULL GROUP BY country
"""

SERVER_PEAK_BANDWIDTH = f"""
WITH spans AS (FROM ({SERVED_VIEWS}) JOIN ({FILE_BITRATES}) USING (file_id) WHERE view_end > view_ts),
levels AS (
    SELECT i.server_id, i.view_ts, i.total_bandwidth, sum(s.bitrate)::BIGINT AS in_use
    FROM (SELECT DISTINCT server_id, view_ts, total_bandwidth FROM spans) i
    JOIN spans s ON s.server_id = i.server_id AND s.view_ts <= i.view_ts AND i.view_ts < s.view_end GROUP BY ALL)
SELECT server_id, view_ts::DATE AS view_date, in_use AS peak_bandwidth, view_ts AS peak_at,
       in_use > total_bandwidth AS overloaded
FROM levels QUALIFY row_number() OVER (PARTITION BY server_id, view_date ORDER BY in_use DESC, view_ts) = 1
"""

COLD_CACHE_ENTRIES = f"""
SELECT server_id, file_id, max(view_ts) AS last_view_ts, size_mb,
       count(*) OVER (PARTITION BY file_id) = 1 AS is_only_copy
FROM ({SERVER_CACHE}) JOIN ({SERVERS}) USING (server_id) JOIN film_files USING (file_id)
LEFT JOIN viewings USING (server_id, file_id)
GROUP BY server_id, file_id, size_mb QUALIFY last_view_ts IS NULL OR last_view_ts < TIMESTAMP '2024-01-01'
"""

DELIVERY_COUNTS = f"""
WITH views AS (
    SELECT server_id, file_id, coalesce(country, 'unknown') AS country, logged_at < DATE '2024-03-24' AS is_early,
           greatest(conn_ts, conn_end) < DATE '2024-03-24' AS connected_early
    FROM (SELECT DISTINCT * FROM viewings WHERE server_id IS NOT NULL)
    LEFT JOIN (SELECT DISTINCT conn_ts, device_id, conn_end FROM connections) USING (conn_ts, device_id)
    LEFT JOIN ({LOCATE_CONNECTIONS}) USING (conn_ts, device_id))
SELECT server_id, file_id, country, count(*) FILTER (run = 1) AS n_before, count(*) FILTER (run = 2) AS n_after
FROM (SELECT server_id, file_id, if(connected_early, country, 'unknown') AS country, 1 AS run FROM views WHERE is_early
      UNION ALL SELECT server_id, file_id, country, 2 FROM views)
GROUP BY ALL
"""
