"""DuckDB reference queries for the ranking jobs."""

from shoptally.plans.models_sql import AUTOMATED_VISITOR_SCORES
from shoptally.plans.tables_sql import EVENTS, NOW, RANKING_CALLS, VIEW_PARTIALS, VIEWS

_IN_LAST_DAY = f"date_trunc('minute', event_time) >= {NOW} - INTERVAL 24 HOUR"


def place(measure: str, per: str = "1") -> str:
    """Return SQL for the ``place`` column: the rank by descending ``measure``, partitioned by ``per``."""
    return f"(row_number() OVER (PARTITION BY {per} ORDER BY {measure} DESC, product_id))::INTEGER AS place"


TOP_PRODUCTS = f"""
SELECT {place("sum(view_count)")}, product_id, sum(view_count)::BIGINT AS view_count
FROM {VIEW_PARTIALS} WHERE minute_start >= {NOW} - INTERVAL 1 HOUR
GROUP BY product_id QUALIFY place <= 20
"""

PRODUCT_TOTALS = f"""
SELECT product_id, sum(view_count)::BIGINT AS view_count
FROM {VIEW_PARTIALS} WHERE minute_start >= {NOW} - INTERVAL 24 HOUR GROUP BY product_id
"""

TOP_PRODUCTS_WITHOUT_CRAWLERS = f"""
SELECT {place("count(*)")}, product_id, count(*) AS view_count FROM {VIEWS}
WHERE {_IN_LAST_DAY} AND user_id NOT IN (SELECT user_id FROM ({AUTOMATED_VISITOR_SCORES}) WHERE automated)
GROUP BY product_id QUALIFY place <= 20
"""

VALIDATE_RANKING_REQUESTS = f"""
WITH numbers AS (
    SELECT *,
        try_cast(regexp_extract(limit_text, '^[+]?0*([0-9]+)$', 1) AS BIGINT) AS asked_limit,
        try_cast(regexp_extract(period_text, '^[+]?0*([0-9]+)h$', 1) AS UINTEGER) AS asked_hours
    FROM {RANKING_CALLS}
), checked AS (
    SELECT request_id, requested_at,
        CASE WHEN asked_limit BETWEEN 1 AND 100 THEN asked_limit::INTEGER END AS limit_value,
        CASE WHEN asked_hours BETWEEN 1 AND 24 THEN asked_hours::INTEGER END AS period_hours,
        CASE WHEN period_text IS NULL THEN 'missing' WHEN asked_hours IS NULL THEN 'invalid_format'
            WHEN asked_hours NOT BETWEEN 1 AND 24 THEN 'out_of_range' END AS period_error,
        metric_text IS NOT DISTINCT FROM 'views' AS metric_ok
    FROM numbers
)
SELECT request_id, limit_value IS NOT NULL AND period_hours IS NOT NULL AND metric_ok AS accepted,
    limit_value, period_hours, period_error, metric_ok,
    CASE WHEN accepted THEN date_trunc('second', requested_at) - to_hours(period_hours) END AS cutoff
FROM checked
"""

ANSWER_RANKING_REQUESTS = f"""
WITH calls AS ({VALIDATE_RANKING_REQUESTS}), boards AS (
    SELECT cutoff, {place("sum(view_count)", "cutoff")},
        '{{"product_id":"' || product_id || '","count":' || sum(view_count) || '}}' AS entry
    FROM (SELECT DISTINCT cutoff FROM calls) JOIN {VIEW_PARTIALS} ON minute_start >= cutoff
    GROUP BY cutoff, product_id QUALIFY place <= 100
)
SELECT request_id, CASE WHEN accepted THEN 200 ELSE 400 END AS status,
    CASE WHEN accepted THEN '[' || coalesce(string_agg(entry, ',' ORDER BY place), '') || ']' END AS response
FROM calls LEFT JOIN boards ON calls.cutoff = boards.cutoff AND place <= limit_value
GROUP BY request_id, accepted
"""

TOP_PRODUCTS_ALL_PERIODS = f"""
SELECT hours::INTEGER AS period_hours, {place("sum(view_count)", "hours")}, product_id,
    sum(view_count)::BIGINT AS view_count, (sum(sum(view_count)) OVER (PARTITION BY hours))::BIGINT AS period_views
FROM range(1, 25) AS periods(hours) JOIN {VIEW_PARTIALS} ON minute_start >= {NOW} - to_hours(hours)
GROUP BY hours, product_id QUALIFY place <= 100
"""

TOP_PRODUCTS_BY_METRIC = f"""
WITH recent AS (SELECT * FROM {EVENTS} WHERE {_IN_LAST_DAY}), totals AS (
    SELECT kind || 's' AS metric, product_id, count(*) AS total FROM recent GROUP BY ALL
    UNION ALL SELECT 'revenue', product_id, sum(amount)::BIGINT FROM recent WHERE kind = 'purchase' GROUP BY ALL
)
SELECT metric, {place("total", "metric")}, product_id, total FROM totals WHERE total > 0 QUALIFY place <= 20
"""

TOP_PRODUCTS_HOURLY_HISTORY = f"""
WITH spread AS (
    SELECT product_id, date_trunc('hour', event_time) + to_hours(unnest(range(1, 25))) AS window_end FROM {VIEWS}
), boards AS (
    SELECT window_end, {place("count(*)", "window_end")}, product_id, count(*) AS view_count
    FROM spread GROUP BY window_end, product_id QUALIFY place <= 20
)
SELECT boards.*, earlier.place AS previous_place
FROM boards LEFT JOIN boards AS earlier
    ON earlier.product_id = boards.product_id AND earlier.window_end = boards.window_end - INTERVAL 1 HOUR
"""

TOP_PRODUCTS_PER_CATEGORY = f"""
WITH categories AS (
    SELECT product_id, category FROM click_events WHERE category <> '' GROUP BY product_id, category
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, category) = 1
)
SELECT category, {place("count(*)", "category")}, product_id, count(*) AS view_count
FROM {VIEWS} LEFT JOIN categories USING (product_id) WHERE {_IN_LAST_DAY}
GROUP BY category, product_id QUALIFY place <= 20
"""

TRENDING_PRODUCTS = f"""
WITH hours AS (
    SELECT product_id,
        coalesce(sum(view_count) FILTER (date_diff('hour', minute_start, {NOW}) = 1), 0)::BIGINT AS recent_views,
        coalesce(sum(view_count) FILTER (date_diff('hour', minute_start, {NOW}) = 2), 0)::BIGINT AS earlier_views,
        recent_views - earlier_views AS gain
    FROM {VIEW_PARTIALS} GROUP BY product_id
)
SELECT {place("gain")}, *, gain / nullif(earlier_views, 0) AS growth FROM hours WHERE gain > 0 QUALIFY place <= 20
"""
