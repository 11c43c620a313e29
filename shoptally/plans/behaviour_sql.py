"""DuckDB reference queries for the user behaviour reports."""

from string import ascii_lowercase, ascii_uppercase

from shoptally.plans.tables_sql import (
    CLICKS,
    EVENTS,
    MIDNIGHT,
    NIL,
    NOW,
    PURCHASES,
    VIEWS,
    day_key,
)

PRODUCT_FUNNEL = f"""
WITH viewed AS (
    SELECT session_id, product_id, min(event_time) AS viewed_at FROM view_events
    WHERE session_id <> {NIL} AND product_id <> {NIL} GROUP BY ALL
), clicked AS (
    SELECT *, (
        SELECT min(event_time) FROM click_events AS c
        WHERE c.session_id = v.session_id AND c.product_id = v.product_id AND event_time >= viewed_at
    ) AS clicked_at FROM viewed AS v
), bought AS (
    SELECT *, EXISTS (
        FROM purchase_events AS p
        WHERE p.session_id = c.session_id AND p.product_id = c.product_id AND event_time >= clicked_at
    ) AS purchased FROM clicked AS c
)
SELECT product_id, count(*) AS viewed_sessions, count(clicked_at) AS clicked_sessions,
    count(*) FILTER (purchased) AS purchased_sessions, purchased_sessions / viewed_sessions AS conversion
FROM bought GROUP BY product_id
"""

LAST_CLICK_ATTRIBUTION = f"""
SELECT order_id, p.user_id, p.product_id, p.event_time AS purchase_time, currency,
    quantity * price_cents AS revenue_cents, c.event_time AS click_time, source, list_position, category
FROM (SELECT *, row_number() OVER () AS line FROM {PURCHASES}) AS p LEFT JOIN {CLICKS} AS c
    ON c.user_id = p.user_id AND c.product_id = p.product_id AND c.user_id <> {NIL} AND c.product_id <> {NIL}
    AND c.event_time BETWEEN p.event_time - INTERVAL 24 HOUR AND p.event_time
QUALIFY row_number() OVER (PARTITION BY line ORDER BY c.event_time DESC, list_position, source, category) = 1
"""

SESSION_SUMMARY = f"""
SELECT session_id, min(event_time) AS started_at, max(event_time) AS ended_at,
    count(DISTINCT nullif(user_id, {NIL})) AS user_count, count(*) FILTER (kind = 'view') AS view_count,
    count(*) FILTER (kind = 'click') AS click_count, count(*) FILTER (kind = 'purchase') AS purchase_count,
    coalesce(sum(duration_ms), 0)::BIGINT AS view_ms,
    coalesce(sum(quantity * price_cents), 0)::BIGINT AS revenue_cents,
    first(product_id ORDER BY event_time, product_id) FILTER (kind = 'view') AS entry_product,
    first(product_id ORDER BY event_time DESC, product_id) FILTER (kind = 'view') AS exit_product
FROM {EVENTS} WHERE session_id <> {NIL} GROUP BY session_id
"""

CLICK_POSITION_CONVERSION = f"""
WITH judged AS (
    SELECT *, session_id <> {NIL} AND product_id <> {NIL} AND EXISTS (
        FROM purchase_events AS p
        WHERE p.session_id = c.session_id AND p.product_id = c.product_id AND p.event_time >= c.event_time
    ) AS converted FROM click_events AS c
)
SELECT category, list_position, count(*) AS click_count, count(*) FILTER (converted) AS converted_count,
    converted_count / click_count AS conversion,
    sum(count(*)) OVER (PARTITION BY category ORDER BY list_position) / sum(count(*)) OVER (PARTITION BY category)
        AS cumulative_share
FROM judged GROUP BY category, list_position
"""

RETENTION_COHORTS = f"""
WITH cohorts AS (
    SELECT user_id, min(event_time::DATE) AS cohort_day, count(*) OVER (PARTITION BY cohort_day) AS cohort_users
    FROM {EVENTS} WHERE user_id <> {NIL} GROUP BY user_id
)
SELECT cohort_day, (event_time::DATE - cohort_day)::INTEGER AS day_offset, count(DISTINCT user_id) AS active_users,
    cohort_users, active_users / cohort_users AS retention
FROM {EVENTS} JOIN cohorts USING (user_id) GROUP BY cohort_day, day_offset, cohort_users
"""

LINKED_USER_GROUPS = f"""
WITH RECURSIVE members AS (SELECT DISTINCT user_id, session_id FROM {EVENTS} WHERE user_id <> {NIL}), links AS (
    SELECT DISTINCT a.user_id, b.user_id AS other FROM members AS a JOIN members AS b USING (session_id)
    WHERE session_id <> {NIL}
), reached(user_id, origin) AS (
    SELECT user_id, user_id FROM members
    UNION SELECT other, origin FROM reached JOIN links USING (user_id) WHERE origin < other
)
SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM reached GROUP BY user_id
"""

ORDER_TOTALS = f"""
WITH sent AS (SELECT * EXCLUDE (stored_at) FROM {PURCHASES} WHERE order_id <> {NIL}), counted AS (
    SELECT order_id, currency, sum(quantity * price_cents)::BIGINT AS all_cents FROM sent GROUP BY ALL
)
SELECT order_id, currency, min(event_time) AS placed_at, count(*) AS line_count,
    count(DISTINCT product_id) AS product_count, sum(quantity)::BIGINT AS units,
    sum(quantity * price_cents)::BIGINT AS order_cents, all_cents - order_cents AS resent_cents
FROM (SELECT DISTINCT * FROM sent) JOIN counted USING (order_id, currency) GROUP BY order_id, currency, all_cents
"""

REVENUE_BY_CURRENCY = f"""
SELECT currency, {day_key("event_time")} AS day_key, payment_method, count(*) AS line_count,
    sum(quantity)::BIGINT AS units, sum(quantity * price_cents)::BIGINT AS revenue_cents,
    count(DISTINCT nullif(order_id, {NIL})) AS order_count, count(DISTINCT nullif(user_id, {NIL})) AS buyer_count
FROM {PURCHASES} GROUP BY currency, CUBE (day_key, payment_method)
"""

REFERRER_HOST_TRAFFIC = f"""
WITH hosts AS (
    SELECT *, string_split(regexp_extract(referrer, '^[A-Za-z][-A-Za-z0-9+.]*://([^/?#]*)', 1), '@')[-1] AS address,
        session_id IN (SELECT session_id FROM purchase_events) AS bought
    FROM view_events
)
SELECT nullif(translate(regexp_replace(address, ':[0-9]+$', ''), '{ascii_uppercase}', '{ascii_lowercase}'), '') AS host,
    count(*) AS view_count, sum(duration_ms)::BIGINT AS view_ms,
    count(DISTINCT nullif(session_id, {NIL})) AS session_count,
    count(DISTINCT nullif(session_id, {NIL})) FILTER (bought) AS buying_sessions
FROM hosts GROUP BY ALL
"""

VIEW_DURATION_PERCENTILES = """
SELECT product_id, n AS view_count, durations[ceil(50 * n / 100)::BIGINT] AS p50_ms,
    durations[ceil(95 * n / 100)::BIGINT] AS p95_ms, durations[ceil(99 * n / 100)::BIGINT] AS p99_ms,
    durations[n] AS max_ms, list_avg(durations) AS mean_ms
FROM (SELECT product_id, count(*) AS n, list(duration_ms ORDER BY duration_ms) AS durations FROM view_events GROUP BY 1)
"""

VIEW_TRAFFIC_ANOMALIES = f"""
WITH counts AS (SELECT source, date_trunc('hour', event_time) AS hour_start, count(*) AS n FROM {VIEWS} GROUP BY ALL),
grid AS (
    SELECT source, unnest(range({MIDNIGHT} - INTERVAL 14 DAY, date_trunc('hour', {NOW}), INTERVAL 1 HOUR)) AS hour_start
    FROM (SELECT DISTINCT source FROM view_events)
), history AS (
    SELECT source, hour_start, coalesce(n, 0) AS view_count, list(coalesce(n, 0)) OVER (
        PARTITION BY source, hour(hour_start) ORDER BY hour_start ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    ) AS earlier
    FROM grid LEFT JOIN counts USING (source, hour_start)
), expected AS (SELECT *, list_median(earlier)::BIGINT AS expected_count FROM history WHERE len(earlier) = 7)
SELECT * EXCLUDE (earlier), list_median([abs(n - expected_count) FOR n IN earlier])::BIGINT AS spread,
    CASE WHEN view_count > expected_count + 5 * greatest(spread, 1) THEN 'spike'
        WHEN view_count < expected_count - 5 * greatest(spread, 1) THEN 'drop' ELSE 'normal' END AS verdict
FROM expected
"""
