"""Per-minute rollups.

Rollups are stored as partial aggregates: each load appends its own counts, which are summed on read.
Loads are therefore stateless, and late-arriving events always count toward their event-time minute.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from shoptally.events import LINE_REVENUE
from shoptally.functions.sql import exprs
from shoptally.functions.times import (
    HOUR,
    MINUTE,
    as_utc,
    to_day_key,
    floor_time,
    timestamp_literal,
)
from shoptally.operators.relational import over, union_all

RETENTION_HOURS = 24
MINUTE_START = f"{floor_time('event_time', MINUTE)} AS minute_start"


def views_per_minute(views: DataFrame) -> DataFrame:
    """Count views per minute and product."""
    return views.groupBy(*exprs(MINUTE_START, "product_id")).agg(
        *exprs("count(*) AS view_count")
    )


def revenue_by_minute(purchases: DataFrame) -> DataFrame:
    """Sum quantity times price per minute, across all currencies without conversion."""
    return purchases.groupBy(*exprs(MINUTE_START)).agg(
        *exprs(f"sum({LINE_REVENUE}) AS revenue_cents")
    )


def clicks_per_minute(clicks: DataFrame) -> DataFrame:
    """Count clicks per minute for the conversion rollup."""
    return clicks.groupBy(*exprs(MINUTE_START)).agg(
        *exprs("count(*) AS click_count", "0L AS purchase_count")
    )


def purchases_per_minute(purchases: DataFrame) -> DataFrame:
    """Count purchase lines (not units or orders) per minute for the conversion rollup."""
    return purchases.groupBy(*exprs(MINUTE_START)).agg(
        *exprs("0L AS click_count", "count(*) AS purchase_count")
    )


def conversions_per_minute(clicks: DataFrame, purchases: DataFrame) -> DataFrame:
    """Count clicks and purchase lines per minute in a single shuffle."""
    events = union_all(
        [
            clicks.selectExpr("event_time", "true AS is_click"),
            purchases.selectExpr("event_time", "false AS is_click"),
        ]
    )
    return events.groupBy(*exprs(MINUTE_START)).agg(
        *exprs(
            "count_if(is_click) AS click_count",
            "count_if(NOT is_click) AS purchase_count",
        )
    )


def sum_partials(
    partials: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum partial aggregates by key, dropping keys whose measures are all zero."""
    totals = partials.groupBy(*keys).agg(
        *exprs(*(f"sum({measure}) AS {measure}" for measure in measures))
    )
    return totals.filter(" OR ".join(f"{measure} != 0" for measure in measures))


def period_cutoff(hours: int, as_of: datetime | None = None) -> datetime:
    """Return the start of a trailing period: ``as_of`` (default now), truncated to seconds, minus ``hours``."""
    return as_utc(as_of).replace(microsecond=0) - timedelta(hours=hours)


def buckets_since(rollup: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the buckets that start at or after the cutoff, including future ones.

    The minute containing the cutoff is excluded unless it starts exactly at the cutoff. Stored rollups
    are also filtered on ``day_key`` to enable partition pruning.
    """
    if "day_key" in rollup.columns:
        rollup = rollup.filter(f"day_key >= {to_day_key(cutoff)}")
    return rollup.filter(f"minute_start >= {timestamp_literal(cutoff)}")


def drop_expired_buckets(rollup: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Drop buckets older than the retention period, which covers every ranking period."""
    return buckets_since(rollup, period_cutoff(RETENTION_HOURS, as_of))


def minute_overview(
    views: DataFrame, revenue: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Combine the view, revenue and conversion rollups into one row per minute."""
    product_views = sum_partials(views, ["minute_start", "product_id"], ["view_count"])
    return (
        union_all([product_views, revenue, conversions])
        .groupBy("minute_start")
        .agg(
            *exprs(
                _sum_expr("view_count"),
                "count(product_id) AS viewed_products",
                *map(_sum_expr, ("click_count", "purchase_count", "revenue_cents")),
            )
        )
    )


def hourly_overview(
    views: DataFrame, revenue: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Aggregate traffic, conversion and revenue by hour. The running total sorts only one row per hour."""
    return (
        union_all([views, revenue, conversions])
        .groupBy(*exprs(f"{floor_time('minute_start', HOUR)} AS hour_start"))
        .agg(
            *exprs(
                *map(
                    _sum_expr,
                    ("view_count", "click_count", "purchase_count", "revenue_cents"),
                )
            )
        )
        .selectExpr(
            "*",
            "try_divide(purchase_count, click_count) AS purchases_per_click",
            "try_divide(revenue_cents, purchase_count) AS cents_per_purchase",
            f"sum(revenue_cents) {over([], 'hour_start', running=True)} AS running_revenue_cents",
        )
    )


def _sum_expr(measure: str) -> str:
    return f"coalesce(sum({measure}), 0) AS {measure}"
