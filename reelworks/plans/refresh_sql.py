"""DuckDB SQL for the daily and weekly pipeline outputs, using the default run date."""

from reelworks.plans.delivery_sql import REBALANCE_PLAN, prefetch_sql
from reelworks.plans.ratings_sql import FILM_RATINGS
from reelworks.plans.recommendations_sql import recommendations_sql

DAILY_REFRESH = f"""
SELECT user_id, film_id, pos, score, rating
FROM ({recommendations_sql(ratings=FILM_RATINGS)}) JOIN ({FILM_RATINGS}) USING (film_id)
"""

WEEKLY_REFRESH = f"""
SELECT 'move' AS action, source_id, file_id, destination_id FROM ({REBALANCE_PLAN})
UNION ALL SELECT 'prefetch', 'origin', file_id, server_id FROM ({prefetch_sql(DAILY_REFRESH)})
"""
