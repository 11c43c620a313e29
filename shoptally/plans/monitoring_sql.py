"""DuckDB reference queries for the monitoring jobs."""

from shoptally.operators.latency import BUCKET_BOUNDS
from shoptally.operators.monitoring import (
    DURATION_BUCKET_METRIC,
    PROCESSED_METRIC,
    REQUESTS_METRIC,
    SERVICES,
)
from shoptally.plans.tables_sql import NOW, REQUEST_LOG, SAMPLES

_LABELS = "job, instance, endpoint, http_method, status"
_SERIES_KEYS = f"metric, {_LABELS}, le"
_IN_DASHBOARD_RANGE = f"tick_time > {NOW} - INTERVAL 15 MINUTE AND tick_time <= {NOW}"


def ticks_sql(num_ticks: int) -> str:
    """Return a subquery that generates the last ``num_ticks`` scrape timestamps."""
    return (
        f"(SELECT {NOW} - to_seconds(15 * range) AS tick_time FROM range({num_ticks}))"
    )


def _sliding_windows_sql(source: str, time_col: str, window_s: int, step_s: int) -> str:
    """Return a subquery that assigns each row to every sliding window containing its timestamp."""
    return f"""(
        SELECT * FROM (
            SELECT *, time_bucket(INTERVAL {step_s} SECOND, {time_col})
                + to_seconds({step_s} * unnest(range({window_s // step_s + 1}))) AS tick_time
            FROM {source}
        ) WHERE {time_col} <= tick_time AND {time_col} > tick_time - INTERVAL {window_s} SECOND
    )"""


def _rates_sql(condition: str, window_s: int, step_s: int) -> str:
    return f"""(
        WITH steps AS (
            SELECT *, epoch_us(scraped_at) AS micros,
                lag(sample_value) OVER (PARTITION BY {_SERIES_KEYS}, tick_time ORDER BY scraped_at) AS before
            FROM {_sliding_windows_sql(f"{SAMPLES} WHERE {condition}", "scraped_at", window_s, step_s)}
        ), ranges AS (
            SELECT {_SERIES_KEYS}, tick_time, count(*) - 1 AS gaps, max(micros) - min(micros) AS span,
                sum(CASE WHEN sample_value < before THEN sample_value ELSE sample_value - before END) AS increase,
                arg_min(sample_value, micros) AS opening,
                min(micros) - epoch_us(tick_time) + {window_s}000000 AS head, epoch_us(tick_time) - max(micros) AS tail
            FROM steps GROUP BY {_SERIES_KEYS}, tick_time HAVING count(*) > 1
        ), edges AS (
            SELECT *,
                CASE WHEN 10 * head * gaps >= 11 * span THEN span / gaps / 2 ELSE head END AS lead_in,
                CASE WHEN 10 * tail * gaps >= 11 * span THEN span / gaps / 2 ELSE tail END AS lead_out
            FROM ranges
        )
        SELECT {_SERIES_KEYS}, tick_time,
            CASE WHEN increase > 0
                THEN increase * (span + least(lead_in, span * opening / increase) + lead_out) / span / {window_s}
                ELSE 0 END AS rate
        FROM edges
    )"""


def _quantiles_sql(buckets: str, keys: str, count_col: str, **quantiles: float) -> str:
    def quantile_expr(q: float) -> str:
        rank = f"{q}::DOUBLE * total"
        interpolated = f"coalesce(lower, 0) + (bound - coalesce(lower, 0)) * ({rank} - below) / (reached - below)"
        value = f"CASE WHEN isinf(bound) THEN lower ELSE {interpolated} END"
        return f"first({value} ORDER BY bound) FILTER (total > 0 AND reached >= {rank})"

    return f"""
        WITH raised AS (
            SELECT {keys}, le::DOUBLE AS bound, max({count_col}) OVER (PARTITION BY {keys} ORDER BY le::DOUBLE) AS reached
            FROM {buckets}
        ), steps AS (
            SELECT *, lag(bound) OVER up AS lower, lag(reached, 1, 0) OVER up AS below,
                max(reached) FILTER (isinf(bound)) OVER (PARTITION BY {keys}) AS total
            FROM raised WINDOW up AS (PARTITION BY {keys} ORDER BY bound)
        )
        SELECT {keys}, {", ".join(f"{quantile_expr(q)} AS {name}" for name, q in quantiles.items())}
        FROM steps GROUP BY {keys}
    """


REQUEST_RATE_PANEL = f"""
SELECT {_LABELS}, tick_time, rate
FROM {_rates_sql(f"metric = '{REQUESTS_METRIC}' AND job IN {SERVICES}", 60, 15)} WHERE {_IN_DASHBOARD_RANGE}
"""

PROCESSED_RATE_PANEL = f"""
SELECT {_LABELS}, tick_time, rate FROM {_rates_sql(f"metric = '{PROCESSED_METRIC}'", 60, 15)} WHERE {_IN_DASHBOARD_RANGE}
"""

COUNTER_RATE = "SELECT * FROM " + _rates_sql("metric <> 'up'", 300, 60)

BUCKET_RATES_BY_ENDPOINT = f"""
SELECT job, endpoint, le, tick_time, sum(rate) AS rate_sum, count(*) AS series_count
FROM {_rates_sql(f"metric = '{DURATION_BUCKET_METRIC}'", 300, 15)} WHERE {_IN_DASHBOARD_RANGE} GROUP BY ALL
"""

LATENCY_P95_PANEL = _quantiles_sql(
    f"({BUCKET_RATES_BY_ENDPOINT}) WHERE job IN {SERVICES}",
    "job, endpoint, tick_time",
    "rate_sum",
    p95_s=0.95,
)

HISTOGRAM_QUANTILES = _quantiles_sql(
    f"{SAMPLES} WHERE metric = '{DURATION_BUCKET_METRIC}'",
    f"{_LABELS}, scraped_at",
    "sample_value",
    p50_s=0.5,
    p95_s=0.95,
    p99_s=0.99,
)

ERROR_SHARE_BY_ENDPOINT = f"""
SELECT job, endpoint, tick_time, sum(rate) AS total_rate,
    coalesce(sum(rate) FILTER (status // 100 = 4), 0) / nullif(total_rate, 0) AS rejected_share,
    coalesce(sum(rate) FILTER (status // 100 = 5), 0) / nullif(total_rate, 0) AS failed_share
FROM {_rates_sql(f"metric = '{REQUESTS_METRIC}'", 300, 15)} WHERE {_IN_DASHBOARD_RANGE} GROUP BY job, endpoint, tick_time
"""

_WITH_PREVIOUS = f"""(
    SELECT *, lag(sample_value) OVER (PARTITION BY {_SERIES_KEYS} ORDER BY scraped_at) AS before FROM {SAMPLES}
)"""

DOWNSAMPLE_COUNTERS = f"""
SELECT {_SERIES_KEYS}, time_bucket(INTERVAL 5 MINUTE, scraped_at) AS interval_start,
    count(*) AS sample_count, count(*) FILTER (sample_value < before) AS reset_count,
    coalesce(sum(CASE WHEN sample_value < before THEN sample_value ELSE sample_value - before END), 0) AS increase,
    arg_max(sample_value, scraped_at) AS closing_value
FROM {_WITH_PREVIOUS} WHERE metric <> 'up' GROUP BY ALL
"""

SERVER_OUTAGES_AND_RESTARTS = f"""
WITH scrapes AS (
    SELECT job, instance, scraped_at, bool_and(sample_value = 0) AS failed
    FROM {SAMPLES} WHERE metric = 'up' GROUP BY ALL
), runs AS (
    SELECT job, instance, failed, run, count(*) AS scrapes FROM (
        SELECT *, row_number() OVER (PARTITION BY job, instance ORDER BY scraped_at)
            - row_number() OVER (PARTITION BY job, instance, failed ORDER BY scraped_at) AS run
        FROM scrapes
    ) GROUP BY ALL
), servers AS (
    SELECT job, instance, count(DISTINCT scraped_at)
        FILTER (sample_value < before AND metric IN ('{REQUESTS_METRIC}', '{PROCESSED_METRIC}')) AS restart_count
    FROM {_WITH_PREVIOUS} GROUP BY ALL
)
SELECT job, instance, coalesce(sum(scrapes), 0)::BIGINT AS scrape_count,
    coalesce(sum(scrapes) FILTER (failed), 0)::BIGINT AS failed_count, count(*) FILTER (failed) AS outage_count,
    coalesce(max(scrapes) FILTER (failed), 0) AS longest_outage_scrapes, restart_count
FROM servers LEFT JOIN runs USING (job, instance) GROUP BY ALL
"""

REQUEST_COUNTERS = f"""
SELECT {_LABELS}, tick_time, count(*) AS request_total
FROM {REQUEST_LOG} JOIN {ticks_sql(24 * 240)} ON finished_at <= tick_time GROUP BY ALL
"""

LATENCY_HISTOGRAM = f"""
SELECT {_LABELS}, le, tick_time, count(*) FILTER (duration_s <= le::DOUBLE) AS bucket_total
FROM (SELECT *, unnest({[*BUCKET_BOUNDS, "+Inf"]}) AS le FROM {REQUEST_LOG} WHERE duration_s IS NOT NULL)
JOIN {ticks_sql(60)} ON finished_at <= tick_time GROUP BY ALL
"""

# Reuse the panel queries, with a CTE derived from the request log shadowing the scraped metric_samples table.
REQUEST_LOG_TO_DASHBOARD = f"""
WITH metric_samples AS (
    SELECT CASE WHEN le IS NULL THEN '{REQUESTS_METRIC}' ELSE '{DURATION_BUCKET_METRIC}' END AS metric, {_LABELS}, le,
        tick_time AS scraped_at, count(*) FILTER (le IS NULL OR duration_s <= le::DOUBLE)::DOUBLE AS sample_value
    FROM (SELECT *, unnest({[*BUCKET_BOUNDS, "+Inf"]} || [NULL]) AS le FROM {REQUEST_LOG})
    JOIN {ticks_sql(80)} ON finished_at <= tick_time WHERE le IS NULL OR duration_s IS NOT NULL GROUP BY ALL
)
SELECT 'request_rate' AS panel, * RENAME (rate AS panel_value) FROM ({REQUEST_RATE_PANEL})
UNION ALL BY NAME SELECT 'latency_p95' AS panel, * RENAME (p95_s AS panel_value) FROM ({LATENCY_P95_PANEL})
"""

LATENCY_P95_FROM_REQUEST_LOG = f"""
WITH ranges AS (
    SELECT job, endpoint, tick_time, count(*) AS n, list(duration_s ORDER BY duration_s) AS durations
    FROM {_sliding_windows_sql(f"{REQUEST_LOG} WHERE duration_s IS NOT NULL", "finished_at", 300, 60)} GROUP BY ALL
), counted AS (
    SELECT *, {list(BUCKET_BOUNDS)}::DOUBLE[] AS bounds,
        [len([d FOR d IN durations IF d <= bound]) FOR bound IN bounds] AS counts
    FROM ranges
), located AS (
    SELECT *, len([c FOR c IN counts IF 100 * c < 95 * n]) AS short,
        coalesce(bounds[short], 0) AS lower, coalesce(counts[short], 0) AS below
    FROM counted
)
SELECT job, endpoint, tick_time, n AS request_count, durations[ceil(95 * n / 100)::BIGINT] AS exact_p95_s,
    coalesce(lower + (bounds[short + 1] - lower) * (95 * n / 100 - below) / (counts[short + 1] - below), lower)
        AS bucket_p95_s
FROM located
"""

LATENCY_LIMIT_REPORT = f"""
SELECT job, date_trunc('minute', finished_at) AS minute_start, count(*) AS request_count,
    max(in_second) AS peak_per_second, max(duration_s) AS max_duration_s,
    count(*) FILTER (duration_s > CASE job WHEN 'analytics-api' THEN 30 ELSE 1 END) AS over_limit_count,
    count(*) - count(duration_s) AS untimed_count
FROM (SELECT *, count(*) OVER (PARTITION BY job, date_trunc('second', finished_at)) AS in_second FROM {REQUEST_LOG})
GROUP BY ALL
"""
