"""Monitoring jobs over the service request log and scraped metrics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shoptally.functions.times import DAY, MINUTE, TimeGrid
from shoptally.operators import counters, latency, monitoring, sketches
from shoptally.operators.relational import union_all
from shoptally.plans.defaults import AS_OF, output_store
from shoptally.sources.store import Table
from shoptally.sources.tables import read_table
from shoptally.streaming.metrics import METRIC_SAMPLES, record_request_metrics

COUNTER_INTERVALS = Table(
    "counter_intervals",
    {
        **dict.fromkeys(counters.SERIES_LABELS, "string"),
        "status": "int",
        "interval_start": "timestamp",
        "sample_count": "bigint",
        "reset_count": "bigint",
        "increase": "double",
        "closing_value": "double",
    },
    day_of="interval_start",
    sort_by=(*counters.SERIES_LABELS, "interval_start"),
)


def request_rate_panel(
    spark: SparkSession, data_dir: str, job: str | None = None, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute requests per second over the last 15 minutes for one or both services."""
    return monitoring.request_rate(
        _read_samples(spark, data_dir), [job] if job else monitoring.SERVICES, as_of
    )


def latency_p95_panel(
    spark: SparkSession, data_dir: str, job: str | None = None, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute p95 latency per endpoint over the last 15 minutes for one or both services."""
    return monitoring.latency_p95(
        _read_samples(spark, data_dir), [job] if job else monitoring.SERVICES, as_of
    )


def processed_rate_panel(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute views stored per second by each worker over the last 15 minutes."""
    return monitoring.processed_rate(_read_samples(spark, data_dir), as_of)


def bucket_rates_by_endpoint(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute latency histogram bucket rates per endpoint over the last 15 minutes."""
    return monitoring.bucket_rates(_read_samples(spark, data_dir), as_of=as_of)


def error_share_by_endpoint(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the 4xx and 5xx error ratios per endpoint over the last 15 minutes."""
    return monitoring.error_ratios(_read_samples(spark, data_dir), as_of)


def counter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each counter's five-minute rate at one-minute steps over the full history."""
    return counters.counter_rates(
        monitoring.filter_counter_samples(_read_samples(spark, data_dir)),
        5 * MINUTE,
        MINUTE,
    )


def histogram_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 latency since server start at each scrape."""
    return monitoring.lifetime_quantiles(_read_samples(spark, data_dir))


def downsample_counters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Downsample counters to five-minute increases and write them to a table for long-term storage."""
    store = output_store(spark, output)
    samples = monitoring.filter_counter_samples(_read_samples(spark, data_dir))
    store.replace(COUNTER_INTERVALS, counters.downsample_counters(samples, 5 * MINUTE))
    return store.read(COUNTER_INTERVALS).drop("day_key")


def server_outages_and_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed scrapes, outages and restarts per monitored server."""
    return monitoring.server_health(_read_samples(spark, data_dir))


def request_counters(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Derive cumulative request counters for the last 24 hours from the request log."""
    requests = read_table(spark, data_dir, "request_log")
    time_grid = TimeGrid.trailing(as_of, DAY)
    return counters.sample_counters(
        requests,
        counters.REQUEST_LABELS,
        "finished_at",
        {"request_total": "count(*)"},
        time_grid,
    )


def latency_histogram(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Derive cumulative latency buckets for the last 15 minutes from the request log."""
    return latency.latency_histogram(
        read_table(spark, data_dir, "request_log"), TimeGrid.trailing(as_of)
    )


def request_log_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Store the request log as metric samples and compute the request-rate and p95 panels from only those samples."""
    store = output_store(spark, output)
    record_request_metrics(read_table(spark, data_dir, "request_log"), store, as_of)
    samples = store.read(METRIC_SAMPLES)
    rates = monitoring.request_rate(samples, as_of=as_of)
    p95 = monitoring.latency_p95(samples, as_of=as_of)
    panels = [
        rates.selectExpr(
            "'request_rate' AS panel", "* EXCEPT (rate)", "rate AS panel_value"
        ),
        p95.selectExpr(
            "'latency_p95' AS panel", "* EXCEPT (p95_s)", "p95_s AS panel_value"
        ),
    ]
    return union_all(panels)


def latency_p95_from_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact sliding-window p95 and its histogram estimate per endpoint."""
    return latency.sliding_p95(read_table(spark, data_dir, "request_log"))


def latency_limit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load and latency limit violations per service and minute."""
    return monitoring.check_latency_limits(read_table(spark, data_dir, "request_log"))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency quantiles per endpoint and five-minute window, at finer resolution than the histogram."""
    return sketches.latency_quantiles(read_table(spark, data_dir, "request_log"))


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_samples")
