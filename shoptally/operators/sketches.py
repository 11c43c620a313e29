"""Single-pass approximate aggregations using mergeable, bounded-size sketches."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame

from shoptally.events import EventKind
from shoptally.functions.ids import known
from shoptally.functions.sql import exprs
from shoptally.functions.times import (
    HOUR,
    MINUTE,
    day_key,
    floor_time,
    slot,
    interval_start,
)
from shoptally.operators.journeys import union_facts

# A theta sketch keeps the 2^14 smallest hashes. It is exact up to that many users, has a standard
# error of 0.8% above that, and is unaffected by row order or duplicates.
SKETCH_BITS = 14


def product_viewers(views: DataFrame) -> DataFrame:
    """Count views and estimate distinct viewers per product, for known users only."""
    viewers_expr = f"theta_sketch_estimate(theta_sketch_agg(user_id, {SKETCH_BITS})) AS viewers_estimate"
    return (
        views.filter(known("user_id"))
        .groupBy("product_id")
        .agg(*exprs("count(*) AS view_count", viewers_expr))
    )


def hourly_user_sketches(facts: Mapping[EventKind, DataFrame]) -> DataFrame:
    """Count events and build a theta sketch of user IDs per hour, for known users only."""
    return (
        union_facts(facts)
        .filter(known("user_id"))
        .groupBy(*exprs(f"{floor_time('event_time', HOUR)} AS hour_start"))
        .agg(
            *exprs(
                "count(*) AS event_count",
                f"theta_sketch_agg(user_id, {SKETCH_BITS}) AS users",
            )
        )
    )


def rolling_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate hourly and trailing 24-hour distinct users for each active hour, merging sketches across loads."""

    def estimate_users_expr(condition: str) -> str:
        return f"theta_sketch_estimate(theta_union_agg(users, {SKETCH_BITS}) FILTER (WHERE {condition}))"

    target_hour_expr = interval_start(f"{slot('hour_start', HOUR)} + age", HOUR)
    return (
        sketches.selectExpr("*", "explode(sequence(0, 23)) AS age")
        .groupBy(*exprs(f"{target_hour_expr} AS hour_start"))
        .agg(
            *exprs(
                "sum(event_count) FILTER (WHERE age = 0) AS event_count",
                f"{estimate_users_expr('age = 0')} AS users_1h",
                f"{estimate_users_expr('true')} AS users_24h",
            )
        )
        .filter("event_count IS NOT NULL")
    )


def heavy_products(views: DataFrame, share: float = 0.01) -> DataFrame:
    """Find daily heavy hitters: all products with at least ``share`` of the day's views, and none below half that.

    A frequent-items sketch with ``m`` counters has an error of at most 3.5/m of the row count. It is sized
    for an error of ``share / 8``, and the filter threshold is midway between the two guaranteed bounds.
    """
    top_k_expr = f"approx_top_k(product_id, {math.ceil(2 / share)}, {math.ceil(3.5 * 8 / share)})"
    return (
        views.groupBy(*exprs(f"{day_key('event_time')} AS day_key"))
        .agg(*exprs("count(*) AS day_views", f"{top_k_expr} AS heaviest"))
        .selectExpr(
            "day_key", "day_views", "inline(heaviest) AS (product_id, views_estimate)"
        )
        .filter(f"views_estimate >= {0.75 * share}D * day_views")
        .select("day_key", "product_id", "day_views", "views_estimate")
    )


def latency_quantiles(
    requests: DataFrame, interval_seconds: int = 5 * MINUTE, rank_error: float = 0.001
) -> DataFrame:
    """Estimate p50, p95 and p99 request latency per endpoint and interval, within the given rank error."""
    quantiles_expr = f"percentile_approx(duration_s, array(0.5, 0.95, 0.99), {math.ceil(1 / rank_error)})"
    return (
        requests.filter("duration_s IS NOT NULL")
        .groupBy(
            *exprs(
                "job",
                "endpoint",
                f"{floor_time('finished_at', interval_seconds)} AS interval_start",
            )
        )
        .agg(*exprs("count(*) AS request_count", f"{quantiles_expr} AS quantiles"))
        .selectExpr(
            "* EXCEPT (quantiles)",
            "quantiles[0] AS p50_s",
            "quantiles[1] AS p95_s",
            "quantiles[2] AS p99_s",
        )
    )
