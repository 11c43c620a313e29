"""DuckDB reference queries for the fact table jobs."""

from shoptally.plans.tables_sql import (
    EVENTS,
    GATEWAY_CLICKS,
    GATEWAY_PURCHASES,
    GATEWAY_VIEWS,
    MIDNIGHT,
    NIL,
    VIEWS,
    day_key,
)

WRITE_FACT_TABLES = f"""
SELECT kind, {day_key("event_time")} AS day_key, count(*) AS fact_rows,
    min(event_time) AS first_event, max(event_time) AS last_event,
    count(DISTINCT user_id) AS distinct_users, sum(amount)::BIGINT AS amount
FROM {EVENTS} GROUP BY ALL
"""

TRUNCATE_FACTS_KEEP_ROLLUP = f"""
SELECT {day_key("event_time")} AS day_key,
    count(*) FILTER (stored_at >= {MIDNIGHT} - INTERVAL 1 DAY) AS fact_rows, count(*) AS rollup_views
FROM {VIEWS} GROUP BY ALL
"""

PURGE_USERS_FROM_STORE = f"""
WITH facts AS (
    FROM {EVENTS}
    UNION ALL BY NAME SELECT 'view' AS kind, * FROM {GATEWAY_VIEWS}
    UNION ALL BY NAME SELECT 'click' AS kind, * FROM {GATEWAY_CLICKS}
    UNION ALL BY NAME SELECT 'purchase' AS kind, quantity * price_cents AS amount, * FROM {GATEWAY_PURCHASES}
), verdicts AS (
    SELECT user_id, last(looks_automated ORDER BY reviewed_at, review_id) AS purged
    FROM visitor_reviews WHERE looks_automated IS NOT NULL AND user_id <> {NIL} GROUP BY user_id
)
SELECT kind, {day_key("event_time")} AS day_key, count(*) FILTER (purged) AS removed_rows,
    count(*) FILTER (purged IS NOT TRUE) AS fact_rows, count(*) FILTER (purged IS NOT TRUE) AS rollup_events,
    count(DISTINCT (date_trunc('minute', event_time), CASE WHEN kind = 'view' THEN product_id END))
        FILTER (purged IS NOT TRUE) AS rollup_keys,
    sum(CASE WHEN purged THEN 0 ELSE amount END) FILTER (kind = 'purchase')::BIGINT AS rollup_revenue_cents
FROM facts LEFT JOIN verdicts USING (user_id) GROUP BY ALL
"""
