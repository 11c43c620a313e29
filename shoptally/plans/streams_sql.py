"""DuckDB reference queries that compute the streaming jobs' final results in a single batch."""

from shoptally.plans.rollups_sql import FACTS_AS_PARTIALS, MINUTE_MEASURES
from shoptally.plans.tables_sql import CLICKS, NIL, PURCHASES, REQUEST_LOG, VIEWS

MAINTAIN_ROLLUPS_STREAM = (
    f"SELECT minute_start, {MINUTE_MEASURES} FROM {FACTS_AS_PARTIALS} GROUP BY ALL"
)

STREAM_LATE_VIEWS = f"""
SELECT date_trunc('minute', event_time) AS minute_start, product_id, count(*) AS view_count,
    count(*) FILTER (stored_at >= date_trunc('minute', event_time) + INTERVAL 10 MINUTE) AS late_count,
    max(stored_at) AS last_stored_at
FROM {VIEWS} GROUP BY ALL
"""

STREAM_UNIQUE_PURCHASES = f"SELECT DISTINCT * EXCLUDE (stored_at) FROM {PURCHASES}"

STREAM_CLICK_PURCHASE_MATCHES = f"""
SELECT c.user_id, c.product_id, c.event_time AS click_time, list_position,
    order_id, p.event_time AS purchase_time, quantity * price_cents AS revenue_cents
FROM {CLICKS} AS c LEFT JOIN {PURCHASES} AS p
    ON p.user_id = c.user_id AND p.product_id = c.product_id AND p.user_id <> {NIL} AND p.product_id <> {NIL}
    AND p.event_time BETWEEN c.event_time AND c.event_time + INTERVAL 30 MINUTE
"""

STREAM_USER_VISITS = f"""
WITH gaps AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) + INTERVAL 30 MINUTE AS pause
    FROM {VIEWS} WHERE user_id <> {NIL}
)
SELECT user_id, min(event_time) AS started_at, max(event_time) AS ended_at,
    count(*) AS view_count, sum(duration_ms)::BIGINT AS view_ms
FROM (SELECT *, count(*) FILTER (pause) OVER (PARTITION BY user_id ORDER BY event_time) AS visit FROM gaps)
GROUP BY user_id, visit
"""

STREAM_ERROR_ALERTS = f"""
WITH bad AS (
    SELECT job, endpoint, date_trunc('minute', finished_at) AS minute_start,
        count(*) AS requests, count(*) FILTER (status >= 500) AS failures
    FROM {REQUEST_LOG} GROUP BY ALL HAVING failures * 20 > requests
), gaps AS (
    SELECT *, minute_start - lag(minute_start) OVER (PARTITION BY job, endpoint ORDER BY minute_start)
        > INTERVAL 1 MINUTE AS pause
    FROM bad
)
SELECT job, endpoint, min(minute_start) AS first_minute, max(minute_start) AS last_minute,
    sum(requests)::BIGINT AS request_count, sum(failures)::BIGINT AS failed_count
FROM (SELECT *, count(*) FILTER (pause) OVER (PARTITION BY job, endpoint ORDER BY minute_start) AS run FROM gaps)
GROUP BY job, endpoint, run
"""
