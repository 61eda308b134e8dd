"""DuckDB SQL equivalents of the chart (leaderboard) jobs for the default run date."""

from reelworks.plans.audience_sql import VIEW_FACTS
from reelworks.plans.billing_sql import CURRENT_PLAN

WEEK_FACTS = f"""
SELECT * FROM ({VIEW_FACTS}) JOIN films USING (film_id)
WHERE conn_ts::DATE BETWEEN DATE '2024-03-24' AND DATE '2024-03-30'
"""


def _top_ten_sql(partition_cols: str, item_col: str, from_clause: str) -> str:
    return f"""
    SELECT {partition_cols}, {item_col}, row_number() OVER (PARTITION BY {partition_cols} ORDER BY count(*) DESC, {item_col})::INT AS pos,
           count(*) AS n_views
    FROM {from_clause} GROUP BY {partition_cols}, {item_col} QUALIFY pos <= 10
    """


CHART_RATING = (
    "SELECT film_id, rank() OVER (ORDER BY rating DESC)::INT AS pos, rating FROM films"
)

CHART_COUNTRY = _top_ten_sql(
    "country", "film_id", f"({WEEK_FACTS}) WHERE country IS NOT NULL"
)

CHART_ORIGIN = _top_ten_sql(
    "origin_country",
    "film_id",
    f"({WEEK_FACTS}) WHERE country IS NOT NULL AND origin_country IS NOT NULL",
)

CHART_PLAN = _top_ten_sql(
    "plan_name",
    "film_id",
    f"({WEEK_FACTS}) JOIN subscribers USING (user_id) JOIN ({CURRENT_PLAN}) USING (user_id)",
)

CHART_CONTAINER = _top_ten_sql(
    "film_id",
    "container_id",
    f"({WEEK_FACTS}) WHERE file_id IN (SELECT file_id FROM film_files WHERE video_codec IS NOT NULL)",
)

ALL_CHARTS = f"""
SELECT 'rating' AS chart, 'all' AS segment, film_id, pos, rating AS metric FROM ({CHART_RATING})
UNION ALL SELECT 'country', country, film_id, pos, n_views FROM ({CHART_COUNTRY})
UNION ALL SELECT 'origin', origin_country, film_id, pos, n_views FROM ({CHART_ORIGIN})
UNION ALL SELECT 'plan', plan_name, film_id, pos, n_views FROM ({CHART_PLAN})
UNION ALL SELECT 'container', container_id, film_id, pos, n_views FROM ({CHART_CONTAINER})
"""

WEEKLY_CHARTS = _top_ten_sql(
    "week_start, country",
    "film_id",
    f"""(SELECT *, conn_ts::DATE - dayofweek(conn_ts)::INT AS week_start FROM ({VIEW_FACTS}))
    JOIN films USING (film_id) WHERE country IS NOT NULL""",
)

CHART_HISTORY = f"""
WITH charts AS ({WEEKLY_CHARTS})
SELECT c.*, max(e.pos) FILTER (e.week_start = c.week_start - 7) AS previous_pos, count(*)::INT AS weeks_in_chart
FROM charts c JOIN charts e ON e.country = c.country AND e.film_id = c.film_id AND e.week_start <= c.week_start
GROUP BY ALL
"""
