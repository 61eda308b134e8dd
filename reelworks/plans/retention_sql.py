"""DuckDB SQL for the dormant account erasure report, using the default cut-off date."""

DORMANT_USERS = """
SELECT user_id FROM subscribers WHERE (due_on >= DATE '2023-10-01') IS NOT TRUE
EXCEPT SELECT user_id FROM payments WHERE paid_on >= DATE '2023-10-01'
EXCEPT SELECT user_id FROM connections WHERE conn_ts >= DATE '2023-10-01'
"""

ERASED_ACCOUNTS = f"""
WITH dormant AS MATERIALIZED ({DORMANT_USERS}),
listed AS (
    SELECT user_id, 'card' AS kind, unnest(cards).card_id AS id FROM subscribers
    UNION SELECT user_id, 'device', unnest(devices).device_id FROM subscribers),
named AS (
    FROM listed
    UNION SELECT user_id, 'card', default_card_id FROM subscribers
    UNION SELECT user_id, 'card', card_id FROM payments
    UNION SELECT user_id, 'device', device_id FROM connections),
owned AS (
    SELECT user_id, kind FROM listed ANTI JOIN (FROM named ANTI JOIN dormant USING (user_id)) USING (kind, id)
    UNION ALL SELECT user_id, 'payment' FROM (SELECT DISTINCT * FROM payments)
    UNION ALL SELECT user_id, 'review' FROM (SELECT DISTINCT * FROM reviews)
    UNION ALL SELECT user_id, 'connection' FROM (SELECT DISTINCT * FROM connections)
    UNION ALL SELECT user_id, 'view' FROM (SELECT DISTINCT * FROM connections JOIN viewings USING (conn_ts, device_id)))
SELECT user_id, count(*) FILTER (kind = 'payment') AS n_payments, count(*) FILTER (kind = 'review') AS n_reviews,
       count(*) FILTER (kind = 'connection') AS n_connections, count(*) FILTER (kind = 'view') AS n_views,
       count(*) FILTER (kind = 'card') AS n_cards, count(*) FILTER (kind = 'device') AS n_devices
FROM dormant LEFT JOIN owned USING (user_id) GROUP BY user_id
"""
