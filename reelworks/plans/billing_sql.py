"""DuckDB SQL equivalents of the billing jobs and reports for the default run date."""

from reelworks.plans.audience_sql import VIEW_FACTS

CURRENT_PLAN = """
SELECT DISTINCT user_id, paid_on, plan_name, resolution FROM payments WHERE resolution IS NOT NULL
QUALIFY paid_on = max(paid_on) OVER (PARTITION BY user_id)
"""

VALIDATED_PURCHASES = """
WITH checked AS (
    SELECT DISTINCT *,
           user_id IS NULL OR card_id IS NULL OR expiry_year IS NULL OR expiry_month IS NULL
               OR expiry_month < 0 OR expiry_month > 12 AS invalid,
           expiry_year < 2024 OR (expiry_year = 2024 AND expiry_month < 3) AS expired,
           (CASE plan_name WHEN 'wisp' THEN 5 WHEN 'glow' THEN 10 WHEN 'halo' THEN 12.5 WHEN 'flare' THEN 15
                           WHEN 'nova' THEN 20 END)::DECIMAL(10,2) AS price
    FROM purchases)
SELECT *, CASE WHEN invalid THEN 'invalid'
               WHEN user_id IN (SELECT user_id FROM payments WHERE paid_on > DATE '2024-02-29')
                    OR EXISTS (FROM checked e WHERE e.user_id = p.user_id AND e.purchase_id < p.purchase_id
                                              AND NOT e.invalid AND NOT e.expired AND e.price IS NOT NULL)
               THEN 'active_subscription'
               WHEN expired THEN 'card_expired' WHEN price IS NULL THEN 'unknown_plan' ELSE 'ok' END AS status
FROM checked p
"""

PROCESS_PURCHASES = f"""
SELECT purchase_id, user_id, status, CASE WHEN status = 'ok' THEN price END AS amount,
       CASE WHEN status = 'ok' THEN DATE '2024-04-29' END AS due_on
FROM ({VALIDATED_PURCHASES})
"""

UPSERT_ACCOUNTS = f"""
WITH accepted AS (
    SELECT *, CASE WHEN purchase_id = min(purchase_id) OVER (PARTITION BY card_id)
                        AND card_id NOT IN (SELECT unnest(cards).card_id FROM subscribers)
                   THEN card_id END AS added_card_id
    FROM ({VALIDATED_PURCHASES}) WHERE status = 'ok')
SELECT user_id, s.first_name, s.last_name, s.email, coalesce(a.default_card_id, s.default_card_id) AS default_card_id,
       CASE WHEN a.default_card_id <> s.default_card_id THEN 'updated' ELSE 'unchanged' END AS change, added_card_id
FROM subscribers s LEFT JOIN accepted a USING (user_id)
UNION ALL
SELECT user_id, first_name, last_name, email, card_id, 'inserted', added_card_id
FROM accepted ANTI JOIN subscribers USING (user_id)
"""

POST_PAYMENTS = f"""
WITH accepted AS (FROM ({VALIDATED_PURCHASES}) WHERE status = 'ok')
SELECT DISTINCT 'paid' AS ledger, user_id, paid_on AS booked_for, amount, plan_name, card_id, false AS is_new
FROM payments
UNION ALL SELECT 'paid', user_id, DATE '2024-03-30', price, plan_name, card_id, true FROM accepted
UNION ALL SELECT 'due', user_id, DATE '2024-04-29', price, plan_name, NULL, true FROM accepted
UNION ALL SELECT 'due', user_id, due_on, due_amount, due_plan, NULL, false
FROM subscribers ANTI JOIN accepted USING (user_id) WHERE due_on IS NOT NULL
"""

PAYMENTS_WITH_PREVIOUS = """
SELECT *, paid_on - lag(paid_on) OVER in_turn AS gap, lag(plan_name) OVER in_turn AS previous_plan
FROM (SELECT DISTINCT * FROM payments WHERE paid_on <= DATE '2024-03-30')
WINDOW in_turn AS (PARTITION BY user_id ORDER BY paid_on)
"""

MONTHLY_REVENUE = f"""
SELECT date_trunc('month', paid_on)::DATE AS month_start, plan_name, sum(amount)::DECIMAL(20,2) AS revenue,
       count(*) AS n_payments, count(DISTINCT user_id) AS n_payers, count(*) FILTER (gap IS NULL) AS n_first,
       count(*) FILTER (gap > 45) AS n_returning, count(*) FILTER (previous_plan <> plan_name) AS n_switched
FROM ({PAYMENTS_WITH_PREVIOUS}) GROUP BY 1, 2
"""

SUBSCRIPTION_PERIODS = f"""
SELECT user_id, min(paid_on) AS first_day, max(paid_on) + 29 AS last_day, count(*) AS n_payments,
       sum(amount)::DECIMAL(20,2) AS total_paid, arg_max(plan_name, paid_on) AS last_plan,
       max(paid_on) + 29 >= DATE '2024-03-30' AS is_active
FROM (SELECT *, count(*) FILTER (gap > 30) OVER (PARTITION BY user_id ORDER BY paid_on) AS spell
      FROM ({PAYMENTS_WITH_PREVIOUS}))
GROUP BY user_id, spell
"""

RENEWALS_AT_RISK = """
WITH expiries AS (
    SELECT card.card_id AS default_card_id, max([card.expiry_year, card.expiry_month]) AS expiry
    FROM (SELECT unnest(cards) AS card FROM subscribers)
    WHERE card.expiry_year IS NOT NULL AND card.expiry_month IS NOT NULL GROUP BY 1)
SELECT user_id, due_on, due_amount, default_card_id,
       CASE WHEN expiry IS NULL THEN 'unknown_card' ELSE 'card_expired' END AS reason
FROM subscribers LEFT JOIN expiries USING (default_card_id)
WHERE due_on > DATE '2024-03-30' AND (expiry IS NULL OR expiry < [year(due_on), month(due_on)])
"""

VIEWS_BY_ACTIVE_PLAN = f"""
SELECT date_trunc('month', view_ts)::DATE AS month_start,
       CASE WHEN view_ts::DATE - paid_on <= 29 THEN p.plan_name ELSE 'unpaid' END AS plan_name,
       count(*) AS n_views, count(DISTINCT f.user_id) AS n_users,
       sum(CASE WHEN view_end >= view_ts THEN date_sub('minute', view_ts, view_end) ELSE 0 END)::BIGINT AS minutes
FROM ({VIEW_FACTS}) f ASOF LEFT JOIN payments p ON f.user_id = p.user_id AND f.view_ts::DATE >= p.paid_on
GROUP BY 1, 2
"""

AUDIT_DELIVERIES = f"""
WITH paid AS (
    SELECT f.*, if(view_ts::DATE - paid_on <= 29, p.plan_name, 'unpaid') AS plan_name,
           if(view_ts::DATE - paid_on <= 29, p.resolution, NULL) AS granted
    FROM ({VIEW_FACTS}) f ASOF LEFT JOIN payments p ON f.user_id = p.user_id AND f.view_ts::DATE >= p.paid_on),
broken AS (
    SELECT coalesce(country, 'unknown') AS country, plan_name, user_id,
           unnest([if(list_contains(blocked_containers, paid.container_id), 'blocked', NULL),
                   if(NOT list_contains(audio_languages, first_language), 'language', NULL),
                   if(resolution <> granted, 'resolution', NULL),
                   if(is_preview AND plan_name NOT IN ('flare', 'nova'), 'preview', NULL),
                   if(is_exclusive AND plan_name <> 'nova', 'exclusive', NULL)]) AS rule
    FROM paid LEFT JOIN countries USING (country) LEFT JOIN films USING (film_id) JOIN film_files USING (file_id))
SELECT country, plan_name, rule, count(*) AS n_views, count(DISTINCT user_id) AS n_users
FROM broken WHERE rule IS NOT NULL GROUP BY ALL
"""
