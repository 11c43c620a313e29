"""Ingest shop events, and maintain and query the event store."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from datetime import datetime
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession

from shoptally.events import CLICK, PURCHASE, VIEW
from shoptally.operators import monitoring, rankings
from shoptally.operators.ranking_calls import render_response
from shoptally.operators.records import records_as_facts
from shoptally.plans.catalogue import all_jobs
from shoptally.session import build_session
from shoptally.sources import upkeep
from shoptally.sources.archive import stream_archive
from shoptally.sources.files import file_stream
from shoptally.sources.store import Store
from shoptally.sources.tables import SCHEMAS
from shoptally.sources.topics import STARTING_OFFSETS, FileLog, KafkaLog
from shoptally.sources.warehouse import (
    FACT_TABLES,
    ROLLUPS,
    open_warehouse,
    recent_views,
)
from shoptally.streaming import (
    alerts,
    backlog,
    billing,
    matches,
    metrics,
    rollups,
    unattended,
    visits,
)
from shoptally.streaming.backfill import REJECTED_REQUESTS, backfill
from shoptally.streaming.batches import checkpoint_of
from shoptally.streaming.intake import publish_requests
from shoptally.streaming.worker import (
    DEAD_LETTERS,
    PROCESSED_VIEWS,
    MAINTENANCE_INTERVAL_BATCHES,
    WORKER,
    consume_records,
)

KAFKA_PREFIX = "kafka://"

TABLES = {
    table.name: table
    for table in (
        *FACT_TABLES.values(),
        *ROLLUPS,
        DEAD_LETTERS,
        PROCESSED_VIEWS,
        REJECTED_REQUESTS,
        alerts.ALERTS,
        alerts.ENDPOINT_MINUTES,
        backlog.PROGRESS,
        billing.UNIQUE_PURCHASES,
        matches.CLICK_OUTCOMES,
        matches.MATCH_EVENTS,
        metrics.METRIC_SAMPLES,
        rollups.VIEW_REVISIONS,
        visits.VISITS,
    )
}

# Streaming jobs that can consume the log alongside the worker, and their input event types.
_STREAMING_JOBS = {
    "billing": (billing.keep_unique_purchases, PURCHASE),
    "late-views": (rollups.track_late_views, VIEW),
    "matches": (matches.match_clicks, CLICK, PURCHASE),
    "visits": (visits.track_visits, VIEW),
}

_TIME_ARGUMENT = {
    "type": datetime.fromisoformat,
    "help": "an ISO time, in UTC unless it has an offset",
}
_ARGUMENTS = {
    "requests": {
        "help": "folder of JSON lines with request_id, received_at, url_path and body"
    },
    "log": {
        "help": f"the log's folder, or {KAFKA_PREFIX}host:port?connector-option=value"
    },
    "checkpoint": {"help": "folder for the job's progress"},
    "store": {"help": "the store's root folder"},
    "follower": {"choices": sorted(_STREAMING_JOBS)},
    "request_log": {"help": "folder of Parquet files with one row per request served"},
    "samples": {
        "help": "Parquet file or folder of scraped metric samples, or a store that holds some"
    },
    "users": {"help": "Parquet file or folder with a user_id column"},
    "data_dir": {"help": "folder of captured tables"},
    "statement": {"help": "a query on the tables " + ", ".join(TABLES)},
    "table": {"choices": sorted(TABLES)},
    "panel": {"choices": ("request-rate", "latency-p95", "processed-rate")},
    "name": {
        "choices": sorted(all_jobs()),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
    "start": _TIME_ARGUMENT,
    "end": _TIME_ARGUMENT,
    "--as-of": _TIME_ARGUMENT,
    "--every": {
        "help": "keep running at this interval, such as '10 seconds'; otherwise catch up and stop"
    },
    "--from": {
        "dest": "position",
        "choices": STARTING_OFFSETS,
        "default": "earliest",
        "help": "where a new worker starts",
    },
    "--upkeep": {
        "dest": "batches",
        "type": int,
        "help": f"fold and expire the rollups after this many batches; {MAINTENANCE_INTERVAL_BATCHES} with --every",
    },
    "--fetch": {
        "type": int,
        "default": backlog.FETCH_RECORDS,
        "help": "records per partition and batch",
    },
    "--instance": {
        "default": "worker",
        "help": "the name under which the worker's counter is charted",
    },
    "--request-log": {
        "help": "folder of Parquet files with one row per request served"
    },
    "--limit": {"type": int, "default": 20},
    "--period": {"default": "1h"},
    "--metric": {"default": "views"},
    "--job": {
        "dest": "jobs",
        "action": "append",
        "help": "the service to show; by default both",
    },
    "--output": {
        "help": "where a job that writes keeps its tables; by default a scratch folder"
    },
    "--to": {
        "help": "write the result to this new Parquet folder instead of showing its first rows"
    },
}


def _intake(
    spark: SparkSession, requests: str, log: str, checkpoint: str, every: str | None
) -> None:
    """Validate requests and publish them to the log."""
    publish_requests(
        stream_archive(spark, requests), _open_log(spark, log), checkpoint, every
    ).awaitTermination()


def _consume(
    spark: SparkSession,
    log: str,
    store: str,
    position: str,
    every: str | None,
    batches: int | None,
) -> None:
    """Consume log records into the fact and rollup tables."""
    source = _open_log(spark, log)
    warehouse = open_warehouse(spark, store)
    if every or batches:
        unattended.run_unattended(
            source, warehouse, batches or MAINTENANCE_INTERVAL_BATCHES, position, every
        )
    else:
        consume_records(
            source.stream(checkpoint_of(warehouse, WORKER), position), warehouse
        ).awaitTermination()


def _drain(spark: SparkSession, log: str, store: str, fetch: int) -> None:
    """Process a file-based log's backlog with a per-partition fetch limit, recording progress and lag."""
    backlog.drain_backlog(FileLog(spark, log), open_warehouse(spark, store), fetch)


def _sample(
    spark: SparkSession,
    store: str,
    instance: str,
    request_log: str | None,
    as_of: datetime | None,
) -> None:
    """Record the last hour of worker metrics, and optionally request metrics, for the dashboard panels."""
    warehouse = Store(spark, store)
    metrics.record_worker_metrics(warehouse, instance, as_of)
    if request_log:
        metrics.record_request_metrics(
            spark.read.schema(SCHEMAS["request_log"]).parquet(request_log),
            warehouse,
            as_of,
        )


def _purge(spark: SparkSession, store: str, users: str) -> None:
    """Delete the listed users' facts and remove their contributions from the rollups."""
    upkeep.purge_users(_open_existing_store(spark, store), spark.read.parquet(users))


def _follow(
    spark: SparkSession, follower: str, log: str, store: str, every: str | None
) -> None:
    """Run a streaming job that updates a derived table from the log."""
    start_job, *event_types = _STREAMING_JOBS[follower]
    warehouse = Store(spark, store)
    records_df = _open_log(spark, log).stream(
        checkpoint_of(warehouse, follower), topics=[kind.topic for kind in event_types]
    )
    start_job(
        *(records_as_facts(records_df, kind) for kind in event_types),
        warehouse,
        every=every,
    ).awaitTermination()


def _alerts(
    spark: SparkSession, request_log: str, store: str, every: str | None
) -> None:
    """Update the error alerts table from the services' request log."""
    requests_df = file_stream(spark, SCHEMAS["request_log"]).parquet(request_log)
    alerts.raise_error_alerts(
        requests_df, Store(spark, store), every=every
    ).awaitTermination()


def _backfill(spark: SparkSession, requests: str, store: str) -> None:
    """Load archived requests directly into the store."""
    backfill(requests, open_warehouse(spark, store))


def _top_products(
    spark: SparkSession,
    store: str,
    limit: int,
    period: str,
    metric: str,
    as_of: datetime | None,
) -> None:
    """Print the most-viewed products over a trailing period as JSON."""
    buckets_df = recent_views(
        _open_existing_store(spark, store), rankings.parse_period(period), as_of
    )
    ranking_df = rankings.top_products(buckets_df, limit, period, metric, as_of)
    print(render_response(ranking_df).first().response)


def _sql(spark: SparkSession, store: str, statement: str, to: str | None) -> None:
    """Run Spark SQL over the store's tables. Rollups hold partial aggregates, so sum their measures."""
    _open_existing_store(spark, store).register_views(TABLES.values())
    _write_or_show(spark.sql(statement), to)


def _compact(spark: SparkSession, store: str, as_of: datetime | None) -> None:
    """Compact the rollups, drop their expired rows and merge the other tables' small files."""
    warehouse = _open_existing_store(spark, store)
    upkeep.compact_rollups(warehouse, as_of)
    for table in TABLES.values():
        if table.day_of:
            upkeep.compact_files(warehouse, table)


def _rebuild(spark: SparkSession, store: str, start: datetime, end: datetime) -> None:
    """Recompute the rollups for a time range from the fact tables."""
    upkeep.rebuild_rollups(_open_existing_store(spark, store), start, end)


def _truncate(spark: SparkSession, store: str, table: str) -> None:
    """Remove all rows from a table."""
    _open_existing_store(spark, store).truncate(TABLES[table])


def _list_unused_folders(spark: SparkSession, store: str) -> None:
    """List the folders that are no longer referenced by any table."""
    warehouse = _open_existing_store(spark, store)
    for table in TABLES.values():
        for folder in warehouse.unused_folders(table):
            print(folder)


def _compute_panel(
    spark: SparkSession,
    panel: str,
    samples: str,
    jobs: list[str] | None,
    as_of: datetime | None,
    to: str | None,
) -> None:
    """Compute a dashboard panel for the last 15 minutes."""
    store = Store(spark, samples)
    reader = spark.read.schema(SCHEMAS["metric_samples"])
    samples_df = (
        store.read(metrics.METRIC_SAMPLES)
        if store.table_names()
        else reader.parquet(samples)
    )
    if panel == "processed-rate":
        _write_or_show(monitoring.processed_rate(samples_df, as_of), to)
    else:
        compute_metric = (
            monitoring.request_rate
            if panel == "request-rate"
            else monitoring.latency_p95
        )
        _write_or_show(
            compute_metric(samples_df, jobs or monitoring.SERVICES, as_of), to
        )


def _run_job(
    spark: SparkSession,
    name: str,
    data_dir: str,
    to: str | None,
    **options: datetime | str | None,
) -> None:
    """Run a predefined job over a folder of captured tables."""
    job = all_jobs()[name]
    job_kwargs = {
        option: value for option, value in options.items() if value is not None
    }
    if unknown_options := job_kwargs.keys() - inspect.signature(job).parameters.keys():
        raise ValueError(f"{name} takes no {' or '.join(sorted(unknown_options))}")
    _write_or_show(job(spark, data_dir, **job_kwargs), to)


_COMMANDS = {
    "intake": (_intake, "requests", "log", "checkpoint", "--every"),
    "consume": (_consume, "log", "store", "--from", "--every", "--upkeep"),
    "drain": (_drain, "log", "store", "--fetch"),
    "follow": (_follow, "follower", "log", "store", "--every"),
    "alerts": (_alerts, "request_log", "store", "--every"),
    "backfill": (_backfill, "requests", "store"),
    "top-products": (
        _top_products,
        "store",
        "--limit",
        "--period",
        "--metric",
        "--as-of",
    ),
    "sql": (_sql, "store", "statement", "--to"),
    "compact": (_compact, "store", "--as-of"),
    "rebuild": (_rebuild, "store", "start", "end"),
    "truncate": (_truncate, "store", "table"),
    "purge": (_purge, "store", "users"),
    "unused": (_list_unused_folders, "store"),
    "sample": (_sample, "store", "--instance", "--request-log", "--as-of"),
    "panel": (_compute_panel, "panel", "samples", "--job", "--as-of", "--to"),
    "run": (_run_job, "name", "data_dir", "--as-of", "--output", "--to"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse ``argv`` (``sys.argv[1:]`` by default) and run the selected command."""
    parser = argparse.ArgumentParser(prog="shoptally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, *arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(name, help=inspect.getdoc(handler))
        subparser.set_defaults(action=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    args = vars(parser.parse_args(argv))
    try:
        args.pop("action")(spark or build_session(), **args)
    except ValueError as exc:
        parser.error(str(exc))


def _open_log(spark: SparkSession, location: str) -> FileLog | KafkaLog:
    if location.startswith(KAFKA_PREFIX):
        bootstrap_servers, _, query_string = location.removeprefix(
            KAFKA_PREFIX
        ).partition("?")
        return KafkaLog(spark, bootstrap_servers, dict(parse_qsl(query_string)))
    return FileLog(spark, location)


def _open_existing_store(spark: SparkSession, root: str) -> Store:
    store = Store(spark, root)
    if not store.table_names():
        raise ValueError(f"there is no store at {root}")
    return store


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)
