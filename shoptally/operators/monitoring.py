"""Dashboard panels and health reports for the intake service, the query service and the workers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from shoptally.functions.sql import exprs, is_in, text
from shoptally.functions.times import DAY, MINUTE, TimeGrid, floor_time, slot
from shoptally.operators.counters import (
    REQUEST_LABELS,
    SERIES_LABELS,
    counter_rates,
    real_samples,
)
from shoptally.operators.latency import bucket_quantiles
from shoptally.operators.relational import union_all, with_previous, with_running_total

# Job and metric names reported by the services.
INTAKE_JOB = "ingestion-api"
QUERY_JOB = "analytics-api"
REQUESTS_METRIC = "api_http_requests_total"
DURATION_BUCKET_METRIC = "api_http_requests_duration_seconds_bucket"
PROCESSED_METRIC = "views_processed_total"
UP_METRIC = "up"

SERVICES = (INTAKE_JOB, QUERY_JOB)
INTAKE_LIMIT_SECONDS = 1
QUERY_LIMIT_SECONDS = 30


def filter_metric_samples(
    samples: DataFrame, metric: str, jobs: Sequence[str] | None = None
) -> DataFrame:
    """Filter samples to one metric and, optionally, to the given jobs."""
    metric_samples = samples.filter(f"metric = {text(metric)}")
    return metric_samples if jobs is None else metric_samples.filter(is_in("job", jobs))


def filter_counter_samples(samples: DataFrame) -> DataFrame:
    """Filter samples to counter metrics by excluding the ``up`` gauge."""
    return samples.filter(f"metric != {text(UP_METRIC)}")


def request_rate(
    samples: DataFrame, jobs: Sequence[str] = SERVICES, as_of: datetime | None = None
) -> DataFrame:
    """Compute requests per second for each series over a one-minute sliding window."""
    return counter_rates(
        filter_metric_samples(samples, REQUESTS_METRIC, jobs),
        MINUTE,
        TimeGrid.trailing(as_of),
    ).drop("metric", "le")


def processed_rate(samples: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Compute views processed per second for each worker over a one-minute sliding window."""
    return counter_rates(
        filter_metric_samples(samples, PROCESSED_METRIC),
        MINUTE,
        TimeGrid.trailing(as_of),
    ).drop("metric", "le")


def sum_rates(rates: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Sum rates by ``labels`` and tick. Computing rates first keeps counter resets from distorting the sum."""
    return rates.groupBy(*labels, "tick_time").agg(
        *exprs("sum(rate) AS rate_sum", "count(*) AS series_count")
    )


def bucket_rates(
    samples: DataFrame, jobs: Sequence[str] | None = None, as_of: datetime | None = None
) -> DataFrame:
    """Compute each endpoint's rate per latency bucket over a five-minute sliding window."""
    rates = counter_rates(
        filter_metric_samples(samples, DURATION_BUCKET_METRIC, jobs),
        5 * MINUTE,
        TimeGrid.trailing(as_of),
    )
    return sum_rates(rates, ["job", "endpoint", "le"])


def latency_p95(
    samples: DataFrame, jobs: Sequence[str] = SERVICES, as_of: datetime | None = None
) -> DataFrame:
    """Estimate each endpoint's p95 latency over a five-minute sliding window."""
    rates = bucket_rates(samples, jobs, as_of)
    return bucket_quantiles(
        rates, ["job", "endpoint", "tick_time"], "rate_sum", {"p95_s": 0.95}
    )


def lifetime_quantiles(samples: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 latency since server start for each scraped histogram."""
    scrape_keys = [*REQUEST_LABELS, "scraped_at"]
    buckets = real_samples(
        filter_metric_samples(samples, DURATION_BUCKET_METRIC).drop("metric"),
        scrape_keys,
    )
    return bucket_quantiles(
        buckets,
        scrape_keys,
        "sample_value",
        {"p50_s": 0.5, "p95_s": 0.95, "p99_s": 0.99},
    )


def error_ratios(samples: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Compute each endpoint's share of rejected (4xx) and failed (5xx) requests over a five-minute sliding window."""
    rates = counter_rates(
        filter_metric_samples(samples, REQUESTS_METRIC),
        5 * MINUTE,
        TimeGrid.trailing(as_of),
    )
    return rates.groupBy("job", "endpoint", "tick_time").agg(
        *exprs(
            "sum(rate) AS total_rate",
            "try_divide(sum(IF(status BETWEEN 400 AND 499, rate, 0)), sum(rate)) AS rejected_share",
            "try_divide(sum(IF(status BETWEEN 500 AND 599, rate, 0)), sum(rate)) AS failed_share",
        )
    )


def server_health(samples: DataFrame) -> DataFrame:
    """Count scrapes, failed scrapes, outages and restarts per server.

    An outage is a run of consecutive failed scrapes, grouped by the running count of successful ones
    (gaps and islands). A restart is detected as a reset of a request or processed-views counter.
    """
    server_keys = ["job", "instance"]
    day_expr = slot("scraped_at", DAY)
    samples = samples.filter("sample_value IS NOT NULL")
    scrapes = (
        filter_metric_samples(samples, UP_METRIC)
        .groupBy(*server_keys, "scraped_at")
        .agg(*exprs("max(bigint(sample_value != 0)) AS worked"))
    )
    scrape_runs = (
        with_running_total(scrapes, server_keys, "scraped_at", day_expr, "worked")
        .groupBy(*server_keys, "running_total")
        .agg(*exprs("count(*) AS scrapes", "count_if(worked = 0) AS failures"))
    )
    counters = samples.filter(
        is_in("metric", (REQUESTS_METRIC, PROCESSED_METRIC))
    ).distinct()
    restarts = (
        with_previous(counters, SERIES_LABELS, "scraped_at", day_expr, ["sample_value"])
        .filter("sample_value < previous_sample_value")
        .selectExpr(*server_keys, "scraped_at AS restarted_at")
        .distinct()
    )
    return (
        union_all([samples.select(*server_keys), scrape_runs, restarts])
        .groupBy(*server_keys)
        .agg(
            *exprs(
                "coalesce(sum(scrapes), 0) AS scrape_count",
                "coalesce(sum(failures), 0) AS failed_count",
                "count_if(failures > 0) AS outage_count",
                "coalesce(max(failures), 0) AS longest_outage_scrapes",
                "count(restarted_at) AS restart_count",
            )
        )
    )


def check_latency_limits(requests: DataFrame) -> DataFrame:
    """Report request count, peak requests per second and latency limit violations per service and minute."""
    limit_expr = (
        f"IF(job = {text(QUERY_JOB)}, {QUERY_LIMIT_SECONDS}, {INTAKE_LIMIT_SECONDS})"
    )
    per_second_stats = requests.groupBy(
        *exprs("job", "timestamp_seconds(unix_seconds(finished_at)) AS second_start")
    ).agg(
        *exprs(
            "count(*) AS requests",
            "max(duration_s) AS slowest",
            f"count_if(duration_s > {limit_expr}) AS over_limit",
            "count_if(duration_s IS NULL) AS untimed",
        )
    )
    return per_second_stats.groupBy(
        *exprs("job", f"{floor_time('second_start', MINUTE)} AS minute_start")
    ).agg(
        *exprs(
            "sum(requests) AS request_count",
            "max(requests) AS peak_per_second",
            "max(slowest) AS max_duration_s",
            "sum(over_limit) AS over_limit_count",
            "sum(untimed) AS untimed_count",
        )
    )
