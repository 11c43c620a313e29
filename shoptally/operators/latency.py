"""Request latency distributions: cumulative histograms and quantiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame

from shoptally.functions.sql import exprs
from shoptally.functions.times import (
    MINUTE,
    TimeGrid,
    ceil_interval_index,
    interval_start,
)
from shoptally.operators.counters import REQUEST_LABELS, sample_counters
from shoptally.operators.relational import lookup, over

# Upper bounds in seconds of the finite latency buckets, formatted as in the ``le`` label.
BUCKET_BOUNDS = (
    "0.005",
    "0.01",
    "0.025",
    "0.05",
    "0.1",
    "0.25",
    "0.5",
    "1",
    "2.5",
    "5",
    "10",
)
INF_BOUND = "+Inf"

_ENDPOINT_KEYS = ("job", "endpoint")
_WINDOW_KEYS = (*_ENDPOINT_KEYS, "tick")


def latency_histogram(
    requests: DataFrame, grid: TimeGrid, bounds: Sequence[str] = BUCKET_BOUNDS
) -> DataFrame:
    """Return the cumulative count of timed requests taking at most ``le`` seconds, per series, bound and tick."""
    count_exprs = {
        f"bucket_{index}": f"count_if(duration_s <= {bound}D)"
        for index, bound in enumerate(bounds)
    }
    count_exprs["all_buckets"] = "count(*)"
    wide_counts = sample_counters(
        requests.filter("duration_s IS NOT NULL"),
        REQUEST_LABELS,
        "finished_at",
        count_exprs,
        grid,
    )
    stack_args = ", ".join(
        f"'{bound}', {name}"
        for bound, name in zip((*bounds, INF_BOUND), count_exprs, strict=True)
    )
    unpivoted = wide_counts.selectExpr(
        "*", f"stack({len(count_exprs)}, {stack_args}) AS (le, bucket_total)"
    )
    return unpivoted.select(*REQUEST_LABELS, "le", "tick_time", "bucket_total")


def bucket_quantiles(
    buckets: DataFrame,
    keys: Sequence[str],
    count_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Interpolate quantiles per key from histogram buckets with bound ``le`` and cumulative ``count_col``.

    Buckets are not scraped atomically, so a running maximum keeps counts monotonic. A quantile in the
    +Inf bucket returns the highest finite bound. It is null if there are no observations or finite bounds.
    """
    bound_window = over(keys, "bound")
    bucket_ranges = (
        buckets.filter(f"{count_col} IS NOT NULL")
        .selectExpr(
            *keys,
            "try_cast(le AS double) AS bound",
            f"IF(le IS NULL, NULL, {count_col}) AS observed",
        )
        .selectExpr(
            "*",
            f"max(observed) {over(keys, 'bound', running=True)} AS reached",
            f"lag(bound) {bound_window} AS lower_bound",
            f"IF(max(bound) {over(keys)} = double('inf'), max(observed) {over(keys)}, NULL) AS total",
        )
        .selectExpr("*", f"coalesce(lag(reached) {bound_window}, 0) AS below")
    )

    def quantile_expr(quantile: float) -> str:
        rank = f"{quantile}D * total"
        interpolated = _interpolate(
            "coalesce(lower_bound, 0)", "bound", "below", "reached", rank
        )
        return f"max(IF(below < {rank} AND {rank} <= reached, IF(bound = double('inf'), lower_bound, {interpolated}), NULL))"

    return bucket_ranges.groupBy(*keys).agg(
        *exprs(
            *(
                f"{quantile_expr(quantile)} AS {name}"
                for name, quantile in quantiles.items()
            )
        )
    )


def sliding_p95(
    requests: DataFrame, window_minutes: int = 5, bounds: Sequence[str] = BUCKET_BOUNDS
) -> DataFrame:
    """Compute each endpoint's exact and histogram-estimated p95 over a window that slides every minute.

    Durations are first counted in log-scale bands about 1.6% wide to find the band containing each
    window's p95, so only the distinct durations in that band need to be sorted.
    """
    timed_requests = requests.filter("duration_s IS NOT NULL").selectExpr(
        *_ENDPOINT_KEYS,
        f"{ceil_interval_index('finished_at', MINUTE)} AS minute",
        "floor(64 * ln(greatest(duration_s, 1e-9D))) AS band",
        f"{' + '.join(f'int(duration_s > {bound}D)' for bound in bounds)} AS bucket",
        "duration_s",
    )
    duration_counts = timed_requests.groupBy(
        *_ENDPOINT_KEYS, "minute", "band", "duration_s"
    ).count()
    return (
        lookup(
            duration_counts,
            _find_p95_bands(timed_requests, window_minutes, bounds),
            [*_ENDPOINT_KEYS, "minute", "band"],
        )
        .selectExpr("*", f"sum(count) {over(_WINDOW_KEYS, 'duration_s')} AS through")
        .filter("through >= rank_in_band")
        .groupBy(*_WINDOW_KEYS, "request_count")
        .agg(
            *exprs(
                "min(duration_s) AS exact_p95_s", "min(bucket_p95_s) AS bucket_p95_s"
            )
        )
        .selectExpr(
            *_ENDPOINT_KEYS,
            f"{interval_start('tick', MINUTE)} AS tick_time",
            f"* EXCEPT ({', '.join(_WINDOW_KEYS)})",
        )
    )


def _find_p95_bands(
    timed_requests: DataFrame, window_minutes: int, bounds: Sequence[str]
) -> DataFrame:
    """Find the ``band`` containing each window's p95 and the rank within it, with one row per window minute."""
    cumulative_cols = [f"reached_{index}" for index in range(len(bounds))]
    return (
        timed_requests.groupBy(*_ENDPOINT_KEYS, "minute", "band", "bucket")
        .count()
        .selectExpr(
            "*", f"explode(sequence(minute, minute + {window_minutes - 1})) AS tick"
        )
        .selectExpr(
            "*",
            f"sum(count) {over(_WINDOW_KEYS, 'band')} AS through",
            f"sum(count) {over(_WINDOW_KEYS)} AS request_count",
        )
        .selectExpr("*", "(95 * request_count + 99) DIV 100 AS rank")
        .groupBy(*_WINDOW_KEYS, "request_count", "rank")
        .agg(
            *exprs(
                "min(band) FILTER (WHERE through >= rank) AS band",
                "rank - max(IF(through < rank, through, 0)) AS rank_in_band",
                *(
                    f"sum(IF(bucket <= {index}, count, 0)) AS {name}"
                    for index, name in enumerate(cumulative_cols)
                ),
            )
        )
        .selectExpr(
            *_WINDOW_KEYS,
            "request_count",
            "band",
            "rank_in_band",
            f"{_bucket_p95(bounds, cumulative_cols)} AS bucket_p95_s",
            f"explode(sequence(tick - {window_minutes - 1}, tick)) AS minute",
        )
    )


def _bucket_p95(bounds: Sequence[str], cumulative_cols: Sequence[str]) -> str:
    """Build the SQL expression that estimates p95 from one column of cumulative integer counts per bound."""
    points = zip(["0", *bounds], ["0", *cumulative_cols], strict=True)
    branches = (
        f"WHEN {upper_count} * 100 >= 95 * request_count THEN "
        + _interpolate(
            f"{lower}D",
            f"{upper}D",
            lower_count,
            upper_count,
            "95 * request_count / 100",
        )
        for (lower, lower_count), (upper, upper_count) in pairwise(points)
    )
    return f"CASE {' '.join(branches)} ELSE {bounds[-1]}D END"


def _interpolate(
    lower: str, upper: str, lower_count: str, upper_count: str, rank: str
) -> str:
    return f"{lower} + ({upper} - {lower}) * ({rank} - {lower_count}) / ({upper_count} - {lower_count})"
