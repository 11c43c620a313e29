"""Record application counters as metric samples for the dashboard panels."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from shoptally.functions.sql import text
from shoptally.functions.times import HOUR, TimeGrid
from shoptally.operators.counters import REQUEST_LABELS, SERIES_LABELS, sample_counters
from shoptally.operators.latency import latency_histogram
from shoptally.operators.monitoring import (
    DURATION_BUCKET_METRIC,
    PROCESSED_METRIC,
    REQUESTS_METRIC,
)
from shoptally.operators.relational import lookup, union_all
from shoptally.session import materialize
from shoptally.sources.store import Change, Store, Table
from shoptally.sources.tables import SCHEMAS
from shoptally.sources.warehouse import collect_days_around
from shoptally.streaming.worker import WORKER, consume_records, count_processed_views

METRIC_SAMPLES = Table(
    "metric_samples",
    dict(column.split() for column in SCHEMAS["metric_samples"].split(", ")),
    day_of="scraped_at",
    sort_by=("metric", "scraped_at"),
)

# Repeated labels compress about 20x in a shuffle, so tasks sized by shuffle bytes would each sort gigabytes.
SAMPLES_PER_TASK = 500_000


def run_worker_with_metrics(
    records: DataFrame, store: Store, instance: str, as_of: datetime | None = None
) -> None:
    """Consume all available records, then store the last hour of the worker's processed-views counter."""
    consume_records(records, store).awaitTermination()
    record_worker_metrics(store, instance, as_of)


def record_worker_metrics(
    store: Store, instance: str, as_of: datetime | None = None
) -> None:
    """Store the samples that scraping the worker would have produced in the hour up to ``as_of``."""
    labels = {"metric": PROCESSED_METRIC, "job": WORKER, "instance": instance}
    label_exprs = (
        f"{METRIC_SAMPLES.columns[label]}({text(labels[label]) if label in labels else 'NULL'}) AS {label}"
        for label in SERIES_LABELS
    )
    counter = count_processed_views(store, as_of, HOUR)
    _upsert_samples(
        store,
        counter.selectExpr(
            *label_exprs, "tick_time", "views_processed_total AS sample_value"
        ),
    )


def record_request_metrics(
    requests: DataFrame, store: Store, as_of: datetime | None = None
) -> None:
    """Store request counters and latency buckets computed from a request log for the hour up to ``as_of``."""
    time_grid = TimeGrid.trailing(as_of, HOUR)
    totals = sample_counters(
        requests, REQUEST_LABELS, "finished_at", {"sample_value": "count(*)"}, time_grid
    )
    buckets = latency_histogram(requests, time_grid).withColumnRenamed(
        "bucket_total", "sample_value"
    )
    metrics = {REQUESTS_METRIC: totals, DURATION_BUCKET_METRIC: buckets}
    _upsert_samples(
        store,
        union_all(
            df.selectExpr("*", f"{text(name)} AS metric")
            for name, df in metrics.items()
        ),
    )


def _upsert_samples(store: Store, samples: DataFrame) -> None:
    """Upsert samples by series labels and scrape time, since a series has only one value per scrape."""
    samples = materialize(samples.withColumnRenamed("tick_time", "scraped_at"))
    merge_keys = [*SERIES_LABELS, "scraped_at"]
    folders = store.folders(METRIC_SAMPLES, collect_days_around(samples, "scraped_at"))
    stored_samples = store.read(METRIC_SAMPLES, folders)
    num_partitions = (stored_samples.count() + samples.count()) // SAMPLES_PER_TASK + 1
    merged = union_all(
        [
            lookup(stored_samples, samples.select(*merge_keys), merge_keys, "anti"),
            samples,
        ]
    )
    store.commit(
        [
            Change(
                METRIC_SAMPLES,
                merged.repartition(num_partitions, *SERIES_LABELS),
                folders,
                arranged=True,
            )
        ]
    )
