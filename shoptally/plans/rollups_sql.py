"""DuckDB reference queries for the rollup jobs."""

from shoptally.plans.tables_sql import (
    CONVERSION_PARTIALS,
    EVENTS,
    MIDNIGHT,
    NOW,
    PURCHASES,
    REVENUE_PARTIALS,
    VIEW_PARTIALS,
    VIEWS,
)

_PARTIALS = f"""(
    SELECT 'views_per_minute' AS rollup_name, * FROM {VIEW_PARTIALS}
    UNION ALL BY NAME SELECT 'revenue_by_minute' AS rollup_name, * FROM {REVENUE_PARTIALS}
    UNION ALL BY NAME SELECT 'conversions_per_minute' AS rollup_name, * FROM {CONVERSION_PARTIALS}
)"""

FACTS_AS_PARTIALS = f"""(
    SELECT date_trunc('minute', event_time) AS minute_start,
        CASE WHEN kind = 'view' THEN product_id END AS product_id,
        (kind = 'view')::BIGINT AS view_count,
        (kind = 'click')::BIGINT AS click_count,
        (kind = 'purchase')::BIGINT AS purchase_count,
        quantity * price_cents AS revenue_cents
    FROM {EVENTS}
)"""

MINUTE_MEASURES = """
    coalesce(sum(view_count), 0)::BIGINT AS view_count,
    count(DISTINCT product_id) AS viewed_products,
    coalesce(sum(click_count), 0)::BIGINT AS click_count,
    coalesce(sum(purchase_count), 0)::BIGINT AS purchase_count,
    coalesce(sum(revenue_cents), 0)::BIGINT AS revenue_cents
"""

VIEWS_PER_MINUTE = f"""
SELECT date_trunc('minute', event_time) AS minute_start, product_id, count(*) AS view_count
FROM {VIEWS} GROUP BY ALL
"""

REVENUE_BY_MINUTE = f"""
SELECT date_trunc('minute', event_time) AS minute_start, sum(quantity * price_cents)::BIGINT AS revenue_cents
FROM {PURCHASES} GROUP BY ALL
"""

CONVERSIONS_PER_MINUTE = f"""
SELECT date_trunc('minute', event_time) AS minute_start,
    count(*) FILTER (kind = 'click') AS click_count,
    count(*) FILTER (kind = 'purchase') AS purchase_count
FROM {EVENTS} WHERE kind <> 'view' GROUP BY ALL
"""

CLICKS_PER_MINUTE = f"""
SELECT * REPLACE (0::BIGINT AS purchase_count) FROM ({CONVERSIONS_PER_MINUTE}) WHERE click_count > 0
"""

PURCHASES_PER_MINUTE = f"""
SELECT * REPLACE (0::BIGINT AS click_count) FROM ({CONVERSIONS_PER_MINUTE}) WHERE purchase_count > 0
"""

HOURLY_OVERVIEW_FROM_ROLLUPS = f"""
WITH hours AS (
    SELECT date_trunc('hour', minute_start) AS hour_start, {MINUTE_MEASURES}
    FROM {_PARTIALS} WHERE minute_start >= {NOW} - INTERVAL 24 HOUR GROUP BY ALL
)
SELECT * EXCLUDE (viewed_products),
    purchase_count / nullif(click_count, 0) AS purchases_per_click,
    revenue_cents / nullif(purchase_count, 0) AS cents_per_purchase,
    (sum(revenue_cents) OVER (ORDER BY hour_start))::BIGINT AS running_revenue_cents
FROM hours
"""

MERGE_VIEWS_INTO_ROLLUP = f"""
WITH present AS (SELECT minute_start, product_id, sum(view_count)::BIGINT AS before FROM {VIEW_PARTIALS} GROUP BY ALL)
SELECT minute_start, product_id,
    coalesce(before, 0) AS previous_count,
    coalesce(before, 0) + coalesce(added.view_count, 0) AS view_count,
    CASE WHEN before IS NULL THEN 'inserted' WHEN added.view_count IS NULL THEN 'unchanged' ELSE 'updated' END
        AS outcome
FROM present FULL JOIN ({VIEWS_PER_MINUTE}) AS added USING (minute_start, product_id)
"""

COMPACT_AND_EXPIRE_ROLLUPS = f"""
SELECT * FROM (
    SELECT rollup_name, minute_start, product_id,
        sum(view_count)::BIGINT AS view_count, sum(revenue_cents)::BIGINT AS revenue_cents,
        sum(click_count)::BIGINT AS click_count, sum(purchase_count)::BIGINT AS purchase_count
    FROM {_PARTIALS} WHERE minute_start >= {NOW} - INTERVAL 24 HOUR GROUP BY ALL
) WHERE view_count > 0 OR revenue_cents > 0 OR click_count > 0 OR purchase_count > 0
"""

_IN_REBUILD_RANGE = f"(minute_start >= {MIDNIGHT} + INTERVAL 6 HOUR AND minute_start < {MIDNIGHT} + INTERVAL 10 HOUR)"

REBUILD_ROLLUPS_FROM_FACTS = f"""
SELECT * FROM (
    SELECT minute_start, {_IN_REBUILD_RANGE} AS rebuilt, {MINUTE_MEASURES}
    FROM (
        SELECT * FROM {_PARTIALS} WHERE NOT {_IN_REBUILD_RANGE}
        UNION ALL BY NAME SELECT * FROM {FACTS_AS_PARTIALS} WHERE {_IN_REBUILD_RANGE}
    ) GROUP BY minute_start
) WHERE view_count > 0 OR revenue_cents > 0 OR click_count > 0 OR purchase_count > 0
"""
