"""Logged top-products calls, checked and answered in bulk."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from shoptally.functions.sql import exprs, floor_div, matches, is_in
from shoptally.functions.times import EPOCH, HOUR, MINUTE, ceil_interval_index, slot
from shoptally.operators.rankings import (
    MAX_LIMIT,
    MAX_PERIOD_HOURS,
    METRIC_MEASURES,
    PERIOD_NUMBER_BOUND,
    UNSIGNED_INTEGER,
    totals_since_cutoffs,
)
from shoptally.operators.relational import (
    broadcast_if_small,
    lookup,
    top_rows,
    top_rows_per_step,
    union_all,
)
from shoptally.operators.rollups import buckets_since
from shoptally.session import materialize

# Collects a leaderboard's rows into the sorted array used in responses. It has at most MAX_LIMIT entries.
_LEADERBOARD_ENTRIES = """transform(
    sort_array(collect_list(struct(place, product_id, view_count))),
    entry -> named_struct('product_id', entry.product_id, 'count', entry.view_count)
)"""


def validate_ranking_calls(calls: DataFrame) -> DataFrame:
    """Parse and validate each call's arguments exactly as sent, and compute the cutoff for valid calls."""
    limit_expr = f"IF({matches('limit_text', UNSIGNED_INTEGER)}, try_cast(limit_text AS int), NULL)"
    digits_expr = "left(period_text, length(period_text) - 1)"
    hours_expr = f"IF({matches('period_text', f'{UNSIGNED_INTEGER}h')}, try_cast({digits_expr} AS bigint), NULL)"
    parsed_calls = calls.selectExpr(
        "*", f"{limit_expr} AS asked_limit", f"{hours_expr} AS asked_hours"
    ).selectExpr(
        "request_id",
        "requested_at",
        f"IF(asked_limit BETWEEN 1 AND {MAX_LIMIT}, asked_limit, NULL) AS limit_value",
        f"IF(asked_hours BETWEEN 1 AND {MAX_PERIOD_HOURS}, int(asked_hours), NULL) AS period_hours",
        f"""CASE
            WHEN period_text IS NULL THEN 'missing'
            WHEN asked_hours IS NULL OR asked_hours >= {PERIOD_NUMBER_BOUND} THEN 'invalid_format'
            WHEN asked_hours NOT BETWEEN 1 AND {MAX_PERIOD_HOURS} THEN 'out_of_range'
        END AS period_error""",
        f"({is_in('metric_text', METRIC_MEASURES)}) IS TRUE AS metric_ok",
    )
    is_valid = "limit_value IS NOT NULL AND period_error IS NULL AND metric_ok"
    return parsed_calls.selectExpr(
        "request_id",
        f"{is_valid} AS accepted",
        "* EXCEPT (request_id, requested_at)",
        f"IF({is_valid}, timestamp_seconds(unix_seconds(requested_at) - period_hours * {HOUR}), NULL) AS cutoff",
    )


def render_response(leaderboard: DataFrame) -> DataFrame:
    """Serialise a leaderboard to one JSON ``response``: an array of ``product_id`` and ``count`` in rank order."""
    return leaderboard.selectExpr(f"to_json({_LEADERBOARD_ENTRIES}) AS response")


def build_ranking_responses(calls: DataFrame, rollup: DataFrame) -> DataFrame:
    """Build the HTTP ``status`` and JSON ``response`` for each call.

    Calls whose cutoffs round up to the same minute share one leaderboard, so the ranking cost
    scales with the time range of the calls rather than their number.
    """
    validated_calls = validate_ranking_calls(calls).selectExpr(
        "*", f"{ceil_interval_index('cutoff', MINUTE)} AS first_minute"
    )
    leaderboards = _build_leaderboards(
        validated_calls.filter("accepted").select("first_minute").distinct(), rollup
    )
    return lookup(validated_calls, leaderboards, ["first_minute"], "left").selectExpr(
        "request_id",
        "IF(accepted, 200, 400) AS status",
        "IF(accepted, coalesce(to_json(slice(entries, 1, limit_value)), '[]'), NULL) AS response",
    )


def _build_leaderboards(window_starts: DataFrame, rollup: DataFrame) -> DataFrame:
    """Build the full leaderboard for the window starting at each ``first_minute``.

    A candidate's count is its total since the start of that hour, minus the hour's views before ``first_minute``.
    """
    window_starts = window_starts.selectExpr(
        "first_minute", f"{floor_div('first_minute', 60)} AS hour"
    )
    hours = [row.hour for row in window_starts.select("hour").distinct().collect()] or [
        0
    ]
    minute_buckets = buckets_since(
        rollup, EPOCH + timedelta(hours=min(hours))
    ).selectExpr(
        "product_id",
        f"{slot('minute_start', HOUR)} AS hour",
        f"{slot('minute_start', MINUTE)} AS minute",
        "view_count AS views",
    )
    candidates = materialize(_find_candidate_products(rollup, hours))
    excluded_views_expr = "aggregate(buckets, 0L, (sum, bucket) -> sum + IF(bucket.minute < first_minute, bucket.views, 0))"
    totals = (
        union_all(
            [
                candidates,
                lookup(
                    minute_buckets,
                    broadcast_if_small(candidates),
                    ["product_id", "hour"],
                ),
            ]
        )
        .groupBy(*candidates.columns, "minute")
        .agg(*exprs("sum(views) AS views"))
        .groupBy(*candidates.columns)
        .agg(*exprs("collect_list(struct(minute, views)) AS buckets"))
        .transform(lookup, window_starts, ["hour"])
        .selectExpr(
            "first_minute",
            "product_id",
            f"view_count - {excluded_views_expr} AS view_count",
        )
    )
    ranked = top_rows(
        totals, "view_count", "product_id", MAX_LIMIT, per=["first_minute"]
    ).filter("view_count > 0")
    return ranked.groupBy("first_minute").agg(
        *exprs(f"{_LEADERBOARD_ENTRIES} AS entries")
    )


def _find_candidate_products(rollup: DataFrame, hours: list[int]) -> DataFrame:
    """Find the products that could rank for a cutoff within each hour, with their totals since the hour's start.

    Totals never increase as the cutoff moves later. A product can therefore be pruned if its total
    including the whole hour still ranks below the last entry of a full leaderboard excluding that hour.
    """
    boundaries = sorted({*hours, *(hour + 1 for hour in hours)}, reverse=True)
    totals = totals_since_cutoffs(
        rollup, [EPOCH + timedelta(hours=boundary) for boundary in boundaries]
    )
    # At most one row per hour boundary, which is small enough to broadcast.
    thresholds = (
        top_rows_per_step(totals, "view_count", "product_id", MAX_LIMIT)
        .filter(f"place = {MAX_LIMIT}")
        .selectExpr("step + 1 AS step", "struct(-view_count, product_id) AS last_place")
    )
    return (
        totals.selectExpr("*", "explode(sequence(first_step, last_step)) AS step")
        .join(thresholds.hint("broadcast"), "step", "left")
        .filter("last_place IS NULL OR struct(-view_count, product_id) <= last_place")
        .selectExpr(
            f"bigint(get(array({', '.join(map(str, boundaries))}), step)) AS hour",
            "product_id",
            "view_count",
        )
        .filter(f"hour IN ({', '.join(map(str, hours))})")
    )
