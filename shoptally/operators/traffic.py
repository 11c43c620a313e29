"""Traffic analysis: referrers, view durations and anomaly detection."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from shoptally.functions.ids import known
from shoptally.functions.sql import exprs
from shoptally.functions.times import (
    HOUR,
    epoch_seconds,
    slot,
    interval_start,
    in_time_range,
)
from shoptally.functions.urls import url_host
from shoptally.operators.relational import VALUES_PER_CHUNK, lookup, with_running_total

BASELINE_DAYS = 7


def referrer_hosts(views: DataFrame, purchases: DataFrame) -> DataFrame:
    """Aggregate views, time on page, sessions and converted sessions by referrer host (null if there is no host)."""
    host_sessions = views.groupBy(
        *exprs(f"{url_host('referrer')} AS host", "session_id")
    ).agg(*exprs("count(*) AS views", "sum(duration_ms) AS view_ms"))
    converted_sessions = (
        purchases.filter(known("session_id"))
        .select("session_id")
        .distinct()
        .selectExpr("*", "true AS bought")
    )
    return (
        lookup(host_sessions, converted_sessions, ["session_id"], "left")
        .groupBy("host")
        .agg(
            *exprs(
                "sum(views) AS view_count",
                "sum(view_ms) AS view_ms",
                f"count_if({known('session_id')}) AS session_count",
                "count(bought) AS buying_sessions",
            )
        )
    )


def duration_percentiles(
    views: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute exact nearest-rank percentiles of time on page per product.

    Views are pre-aggregated to a count per duration, so even a hot product's views are never collected in one task.
    """
    histogram = views.groupBy("product_id", "duration_ms").count()
    cumulative_counts = with_running_total(
        histogram,
        ["product_id"],
        "duration_ms",
        f"duration_ms DIV {VALUES_PER_CHUNK}",
        "count",
    )
    return cumulative_counts.groupBy("product_id").agg(
        *exprs(
            "sum(count) AS view_count",
            *(
                f"min(duration_ms) FILTER (WHERE running_total * 100 >= grand_total * {percentile}) AS p{percentile}_ms"
                for percentile in percentiles
            ),
            "max(duration_ms) AS max_ms",
            "sum(double(duration_ms) * count) / sum(count) AS mean_ms",
        )
    )


def hourly_series(views: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Build ``hourly``, a zero-filled array of hourly view counts from ``start`` to ``end``, for each ``source``.

    Sources whose views all fall outside the range are still included.
    """
    start_hour = epoch_seconds(start) // HOUR
    end_hour = epoch_seconds(end) // HOUR
    hour_expr = f"IF({in_time_range('event_time', start, end)}, {slot('event_time', HOUR)}, {end_hour})"
    return (
        views.groupBy(*exprs("source", f"{hour_expr} AS hour"))
        .count()
        .groupBy("source")
        .agg(*exprs("map_from_entries(collect_list(struct(hour, count))) AS counts"))
        .selectExpr(
            "source",
            f"transform(sequence({start_hour}L, {end_hour - 1}L), at -> coalesce(counts[at], 0)) AS hourly",
        )
    )


def traffic_anomalies(
    views: DataFrame, start: datetime, end: datetime, tolerance: int = 5
) -> DataFrame:
    """Detect spikes and drops in each source's views for every full hour from ``start`` to ``end``.

    The baseline is the same hour on the previous seven days. Its median gives the expected count and its
    median absolute deviation gives the spread, so a single past spike does not mask a new one.
    """
    lookback_hours = 24 * BASELINE_DAYS
    baseline_counts = ", ".join(
        f"hourly[position - {24 * days}]" for days in range(1, BASELINE_DAYS + 1)
    )
    median_index = BASELINE_DAYS // 2
    threshold_expr = f"{tolerance} * greatest(spread, 1)"
    return (
        hourly_series(views, start - timedelta(days=BASELINE_DAYS), end)
        .selectExpr(
            "*", f"explode(sequence({lookback_hours}, size(hourly) - 1)) AS position"
        )
        .selectExpr("*", f"sort_array(array({baseline_counts})) AS earlier")
        .selectExpr(
            "source",
            f"{interval_start(f'position + {epoch_seconds(start) // HOUR - lookback_hours}', HOUR)} AS hour_start",
            "hourly[position] AS view_count",
            f"earlier[{median_index}] AS expected_count",
            f"sort_array(transform(earlier, views -> abs(views - earlier[{median_index}])))[{median_index}] AS spread",
        )
        .selectExpr(
            "*",
            f"""CASE
                WHEN view_count - expected_count > {threshold_expr} THEN 'spike'
                WHEN expected_count - view_count > {threshold_expr} THEN 'drop'
                ELSE 'normal'
            END AS verdict""",
        )
    )
