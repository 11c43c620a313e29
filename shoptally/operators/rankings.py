"""Product leaderboards. Ties are broken by ascending product id, so results are deterministic."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from shoptally.events import CLICK, LINE_REVENUE, PURCHASE, VIEW, EventKind
from shoptally.functions.sql import exprs
from shoptally.functions.times import (
    HOUR,
    MINUTE,
    as_utc,
    timestamp_literal,
    slot,
    interval_start,
)
from shoptally.operators.relational import over, top_rows, top_rows_per_step, union_all
from shoptally.operators.rollups import RETENTION_HOURS, buckets_since, period_cutoff

MAX_LIMIT = 100
MAX_PERIOD_HOURS = RETENTION_HOURS
UNSIGNED_INTEGER = "[+]?[0-9]+"
PERIOD_NUMBER_BOUND = 2**32

# Maps each supported metric to its rollup measure column.
METRIC_MEASURES = {"views": "view_count"}


def parse_period(period: str) -> int:
    """Parse a period such as ``12h`` into a number of hours."""
    if not isinstance(period, str) or not re.fullmatch(f"{UNSIGNED_INTEGER}h", period):
        raise ValueError(
            f"invalid_format: period {period!r} is not a number of hours such as '12h'"
        )
    hours = int(period[:-1])
    if not 1 <= hours <= MAX_PERIOD_HOURS:
        error_code = "out_of_range" if hours < PERIOD_NUMBER_BOUND else "invalid_format"
        raise ValueError(
            f"{error_code}: period {period!r} is not from 1h to {MAX_PERIOD_HOURS}h"
        )
    return hours


def product_totals(rollup: DataFrame, measure: str = "view_count") -> DataFrame:
    """Sum a rollup measure per product across all input buckets."""
    return rollup.groupBy("product_id").agg(*exprs(f"sum({measure}) AS {measure}"))


def top_products(
    rollup: DataFrame,
    limit: int,
    period: str,
    metric: str = "views",
    as_of: datetime | None = None,
) -> DataFrame:
    """Return the most-viewed products for the period ending at ``as_of`` (default: now).

    Raises ``ValueError`` for a limit outside 1 to 100, a period outside 1h to 24h or an unknown metric.
    """
    if (
        isinstance(limit, bool)
        or not isinstance(limit, int)
        or not 1 <= limit <= MAX_LIMIT
    ):
        raise ValueError(f"limit {limit!r} is not an integer from 1 to {MAX_LIMIT}")
    if metric not in METRIC_MEASURES:
        raise ValueError(f"metric {metric!r} is not one of {sorted(METRIC_MEASURES)}")
    measure = METRIC_MEASURES[metric]
    totals = product_totals(
        buckets_since(rollup, period_cutoff(parse_period(period), as_of)), measure
    )
    return top_rows(totals, measure, "product_id", limit).select(
        "place", "product_id", measure
    )


def totals_since_cutoffs(
    rollup: DataFrame,
    cutoffs: Sequence[datetime],
    keys: Sequence[str] = ("product_id",),
) -> DataFrame:
    """Compute each key's ``view_count`` since the cutoffs indexed ``first_step`` through ``last_step``.

    Cutoffs must be sorted latest first and are indexed from 0. Each bucket is shuffled once, keyed by
    the latest cutoff that includes it, and a running sum adds it to the totals of earlier cutoffs.
    """
    window = over(keys, "first_step")
    return (
        buckets_since(rollup, cutoffs[-1])
        .groupBy(
            *keys,
            *exprs(f"{_cutoff_index_expr(cutoffs, 0, len(cutoffs) - 1)} AS first_step"),
        )
        .agg(*exprs("sum(view_count) AS added"))
        .selectExpr(
            *keys,
            "first_step",
            f"lead(first_step, 1, {len(cutoffs)}) {window} - 1 AS last_step",
            f"sum(added) {window} AS view_count",
        )
    )


def top_products_per_period(
    rollup: DataFrame, limit: int, periods: Sequence[int], as_of: datetime | None = None
) -> DataFrame:
    """Build leaderboards for several trailing periods, given in hours, in a single scan."""
    periods, as_of = sorted(periods), as_utc(as_of)
    totals = totals_since_cutoffs(
        rollup, [period_cutoff(hours, as_of) for hours in periods]
    )
    return top_rows_per_step(totals, "view_count", "product_id", limit).selectExpr(
        f"array({', '.join(map(str, periods))})[step] AS period_hours",
        "place",
        "product_id",
        "view_count",
    )


def all_leaderboards(rollup: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Build the full ``top_products`` leaderboard for every supported period, with total views across all products."""
    periods, as_of = range(1, MAX_PERIOD_HOURS + 1), as_utc(as_of)
    period_views = totals_since_cutoffs(
        rollup, [period_cutoff(hours, as_of) for hours in periods], keys=()
    ).selectExpr(
        "explode(sequence(first_step + 1, last_step + 1)) AS period_hours",
        "view_count AS period_views",
    )
    return top_products_per_period(rollup, MAX_LIMIT, periods, as_of).join(
        period_views, "period_hours"
    )


def top_products_by_metric(
    facts: Mapping[EventKind, DataFrame],
    limit: int,
    hours: int,
    as_of: datetime | None = None,
) -> DataFrame:
    """Build leaderboards by views, clicks, purchase lines and revenue from the fact tables."""
    stack_args = {
        VIEW: "1, 'views', 1L",
        CLICK: "1, 'clicks', 1L",
        PURCHASE: f"2, 'purchases', 1L, 'revenue', {LINE_REVENUE}",
    }
    amounts = union_all(
        _facts_in_period(df, hours, as_of).selectExpr(
            "product_id", f"stack({stack_args[kind]}) AS (metric, amount)"
        )
        for kind, df in facts.items()
    )
    totals = (
        amounts.groupBy("metric", "product_id")
        .agg(*exprs("sum(amount) AS total"))
        .filter("total > 0")
    )
    return top_rows(totals, "total", "product_id", limit, per=["metric"]).select(
        "metric", "place", "product_id", "total"
    )


def top_products_per_category(
    views: DataFrame,
    clicks: DataFrame,
    limit: int,
    hours: int,
    as_of: datetime | None = None,
) -> DataFrame:
    """Build a leaderboard per category. There is no catalogue, so each product gets its most frequent click category."""
    categories = (
        clicks.filter("category != ''")
        .groupBy("product_id", "category")
        .count()
        .groupBy("product_id")
        .agg(*exprs("min(struct(-count, category)).category AS category"))
    )
    totals = (
        _facts_in_period(views, hours, as_of)
        .groupBy("product_id")
        .agg(*exprs("count(*) AS view_count"))
    )
    ranked = top_rows(
        totals.join(categories, "product_id", "left"),
        "view_count",
        "product_id",
        limit,
        ["category"],
    )
    return ranked.select("category", "place", "product_id", "view_count")


def leaderboard_history(views: DataFrame, limit: int, hours: int) -> DataFrame:
    """Build the trailing leaderboard at each hour boundary, with each product's rank one hour earlier.

    Each hour's views are added when they enter the window and subtracted when they leave it. A running
    sum over these deltas avoids shuffling the views into every overlapping window.
    """
    window = over(["product_id"], "step")
    totals = (
        views.groupBy(*exprs("product_id", f"{slot('event_time', HOUR)} AS viewed_in"))
        .count()
        .repartition("product_id")
        .selectExpr(
            "product_id",
            f"stack(2, viewed_in + 1, count, viewed_in + {hours + 1}, -count) AS (step, change)",
        )
        .selectExpr(
            "product_id",
            f"sum(change) {window} AS view_count",
            "step AS first_step",
            f"lead(step) {window} - 1 AS last_step",
        )
        .filter("view_count > 0 AND last_step >= first_step")
    )
    return top_rows_per_step(totals, "view_count", "product_id", limit).selectExpr(
        f"{interval_start('step', HOUR)} AS window_end",
        "place",
        "product_id",
        "view_count",
        f"IF(lag(step) {window} = step - 1, lag(place) {window}, NULL) AS previous_place",
    )


def trending_products(
    rollup: DataFrame, limit: int, as_of: datetime | None = None
) -> DataFrame:
    """Return the products with the largest hour-over-hour increase in views for the last complete hour."""
    window_end = as_utc(as_of).replace(minute=0, second=0, microsecond=0)
    is_recent = f"minute_start >= {timestamp_literal(window_end - timedelta(hours=1))}"
    gains = (
        buckets_since(rollup, window_end - timedelta(hours=2))
        .filter(f"minute_start < {timestamp_literal(window_end)}")
        .groupBy("product_id")
        .agg(
            *exprs(
                f"sum(IF({is_recent}, view_count, 0)) AS recent_views",
                f"sum(IF({is_recent}, 0, view_count)) AS earlier_views",
            )
        )
        .selectExpr("*", "recent_views - earlier_views AS gain")
        .filter("gain > 0")
    )
    return top_rows(gains, "gain", "product_id", limit).selectExpr(
        "place", "* EXCEPT (place)", "try_divide(gain, earlier_views) AS growth"
    )


def _cutoff_index_expr(cutoffs: Sequence[datetime], low: int, high: int) -> str:
    """Build a SQL binary search for the index of the first cutoff at or before ``minute_start``."""
    if low == high:
        return str(low)
    middle = (low + high) // 2
    later_expr = _cutoff_index_expr(cutoffs, low, middle)
    earlier_expr = _cutoff_index_expr(cutoffs, middle + 1, high)
    return f"IF(minute_start >= {timestamp_literal(cutoffs[middle])}, {later_expr}, {earlier_expr})"


def _facts_in_period(facts: DataFrame, hours: int, as_of: datetime | None) -> DataFrame:
    """Filter to facts whose minute bucket is in the period, using a plain comparison to allow predicate pushdown."""
    cutoff = period_cutoff(hours, as_of)
    return facts.filter(
        f"event_time >= {timestamp_literal(cutoff + timedelta(seconds=-cutoff.second % MINUTE))}"
    )
