"""Jobs on the record log."""

from __future__ import annotations

from datetime import datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from shoptally.events import CLICK, EVENT_COLUMNS, LINE_REVENUE, PURCHASE, VIEW
from shoptally.functions.sql import exprs, lower_hex, is_in
from shoptally.functions.times import timestamp_literal
from shoptally.operators.monitoring import processed_rate
from shoptally.operators.records import (
    decode_records,
    facts_as_events,
    flatten_records,
    route_events,
    with_unsigned_numbers,
)
from shoptally.operators.relational import union_all
from shoptally.operators.requests import split_rejected
from shoptally.plans.defaults import (
    AS_OF,
    LEADERBOARD_SIZE,
    TODAY,
    output_folder,
    output_store,
)
from shoptally.session import scratch_folder
from shoptally.sources.replay import Replay
from shoptally.sources.store import Change, Load, Store, Table
from shoptally.sources.tables import read_facts, read_table, stream_table
from shoptally.sources.topics import EVENT_TOPICS, FileLog, subscribe
from shoptally.sources.warehouse import (
    LOG_POSITION_COLUMNS,
    control_totals,
    read_fact_amounts,
    open_warehouse,
    read_raw_rollups,
)
from shoptally.streaming.backlog import FETCH_RECORDS, PROGRESS, drain_backlog
from shoptally.streaming.batches import checkpoint_of, commit_batches
from shoptally.streaming.leaderboard import LEADERBOARD, consume_with_leaderboard
from shoptally.streaming.metrics import METRIC_SAMPLES, run_worker_with_metrics
from shoptally.streaming.unattended import (
    consume_with_maintenance,
    run_store_maintenance,
)
from shoptally.streaming.worker import (
    DEAD_LETTERS,
    consume_records,
    count_processed_views,
)

INSTANCE = "worker:9091"


class PlannedStop(Exception):
    """Ends a worker on purpose, to rehearse its recovery."""


def decode_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every readable record's event exactly as it was sent, before any repair or default."""
    decoded = decode_records(read_table(spark, data_dir, "topic_records")).filter(
        "NOT reason <=> 'corrupt'"
    )
    return with_unsigned_numbers(decoded).select(*LOG_POSITION_COLUMNS, *EVENT_COLUMNS)


def dead_letter_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the records that cannot be stored to a dead-letter table, and list them with their bytes."""
    _, unusable = split_rejected(
        decode_records(read_table(spark, data_dir, "topic_records"))
    )
    store = output_store(spark, output)
    store.replace(DEAD_LETTERS, unusable)
    return store.read(DEAD_LETTERS).selectExpr(
        *LOG_POSITION_COLUMNS,
        "reason",
        "octet_length(payload) AS payload_bytes",
        f"{lower_hex('payload')} AS payload_hex",
    )


def flatten_view_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The views topic as fact rows."""
    return flatten_records(read_table(spark, data_dir, "topic_records"), VIEW)


def flatten_click_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clicks topic as fact rows."""
    return flatten_records(read_table(spark, data_dir, "topic_records"), CLICK)


def flatten_purchase_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchases topic as fact rows, each with its revenue."""
    purchases = flatten_records(read_table(spark, data_dir, "topic_records"), PURCHASE)
    return purchases.selectExpr("*", f"{LINE_REVENUE} AS line_revenue_cents")


def republish_facts_to_topics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish all facts again, after whatever the log holds, to feed a new consumer; and read them back."""
    events = union_all(
        facts_as_events(rows, kind)
        for kind, rows in read_facts(spark, data_dir).items()
    )
    log = FileLog(spark, output_folder(spark, output))
    first = log.next_offset()
    log.append(
        route_events(events, position=f"{first} + monotonically_increasing_id()")
    )
    return (
        read_published_events(log, "record_offset")
        .filter(f"record_offset >= {first}")
        .drop("record_offset")
    )


def consume_topics_to_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the worker over the whole log and reconcile its fact tables with its rollups."""
    store = open_warehouse(spark, output_folder(spark, output))
    consume_records(
        stream_table(spark, data_dir, "topic_records"), store
    ).awaitTermination()
    return control_totals(store)


def consume_with_rollup_upkeep(
    spark: SparkSession, data_dir: str, deliveries: int = 8, upkeep_batches: int = 3
) -> DataFrame:
    """The rollups as stored by a worker that folds and expires them by itself while the log is played to it."""
    store = open_warehouse(spark, scratch_folder(spark, "store"))
    replay = Replay.in_parts(
        [read_table(spark, data_dir, "topic_records")], "appended_at", deliveries
    )
    replay.run(lambda records: consume_with_maintenance(records, store, upkeep_batches))
    run_store_maintenance(store)
    return read_raw_rollups(store)


def drain_backlog_in_bounded_batches(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fetch: int = FETCH_RECORDS,
) -> DataFrame:
    """Catch up on the whole log with a bounded fetch, and list what each batch took and left in each partition."""
    store = open_warehouse(spark, output_folder(spark, output))
    drain_backlog(FileLog(spark, f"{data_dir}/topic_records.parquet"), store, fetch)
    return store.read(PROGRESS)


def topics_to_processed_rate(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
    instance: str = INSTANCE,
) -> DataFrame:
    """The processed-rate panel of a worker that has consumed the log, beside the samples that it was read from."""
    store = open_warehouse(spark, output_folder(spark, output))
    run_worker_with_metrics(
        stream_table(spark, data_dir, "topic_records"), store, instance, as_of
    )
    samples = store.read(METRIC_SAMPLES)
    key = ["job", "instance", "tick_time"]
    values = samples.selectExpr(
        "job", "instance", "scraped_at AS tick_time", "sample_value"
    )
    return values.join(processed_rate(samples, as_of).select(*key, "rate"), key)


def resume_consumer_after_stop(
    spark: SparkSession, data_dir: str, stop_at: datetime = TODAY
) -> DataFrame:
    """A recovery drill, with the facts of each log partition counted after the stop and at the end.

    The worker stops at the worst moment, with its last batch written but not marked done. It is restarted
    once the records from ``stop_at`` on have arrived.
    """
    store = open_warehouse(spark, scratch_folder(spark, "drill"))
    log = read_table(spark, data_dir, "topic_records")
    early = f"appended_at < {timestamp_literal(stop_at)} AND payload IS NOT NULL AND {is_in('topic', EVENT_TOPICS)}"
    waiting = log.filter(early).count()

    def stop(load: Load) -> None:
        if (
            union_all([read_fact_amounts(store), store.read(DEAD_LETTERS)]).count()
            == waiting
        ):
            raise PlannedStop(f"after writing batch {load.number}")

    replay = Replay([log], "appended_at", [stop_at])
    replay.deliver()
    try:
        consume_records(*replay.streams, store, after_commit=stop).awaitTermination()
    except StreamingQueryException as failure:
        if PlannedStop.__name__ not in str(failure):
            raise
    before_stop = read_fact_amounts(store).selectExpr(
        "topic", "partition_no", "true AS first_run"
    )
    replay.run(lambda records: consume_records(records, store))
    return (
        union_all([before_stop, read_fact_amounts(store)])
        .groupBy("topic", "partition_no")
        .agg(
            *exprs(
                "count(first_run) AS rows_first_run",
                "count(record_offset) AS rows_final",
                "count(DISTINCT record_offset) AS distinct_offsets",
                "max(record_offset) AS last_offset",
            )
        )
    )


def stream_topics_from_latest(
    spark: SparkSession, data_dir: str, attach_at: datetime = TODAY
) -> DataFrame:
    """What a consumer receives that attaches at the end of the log as it stood at ``attach_at``."""
    store = Store(spark, scratch_folder(spark, "store"))
    consumer = "receipts"
    replay = Replay(
        [read_table(spark, data_dir, "topic_records")], "appended_at", [attach_at]
    )
    replay.deliver()
    receipts = subscribe(
        *replay.streams, checkpoint_of(store, consumer), start="latest"
    ).selectExpr(
        *LOG_POSITION_COLUMNS,
        "record_time",
        f"{lower_hex('record_key')} AS key_hex",
        "octet_length(payload) AS payload_bytes",
    )
    table = Table(consumer, dict(receipts.dtypes))
    replay.run(
        lambda _: commit_batches(
            receipts, store, consumer, lambda batch: [Change(table, batch)]
        )
    )
    return store.read(table)


def stream_views_processed_counter(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Store the views topic and sample the worker's count of stored views over the last 15 minutes."""
    store = output_store(spark, output)
    consume_records(
        stream_table(spark, data_dir, "topic_records"), store, [VIEW]
    ).awaitTermination()
    return count_processed_views(store, as_of)


def stream_top_products(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """The live 24-hour leaderboard once the views topic has been consumed."""
    store = output_store(spark, output)
    records = stream_table(spark, data_dir, "topic_records")
    consume_with_leaderboard(
        records, store, LEADERBOARD_SIZE, "24h", as_of, [VIEW]
    ).awaitTermination()
    return store.read(LEADERBOARD)


def read_published_events(log: FileLog, *extra: str) -> DataFrame:
    """A log's event records in readable form, after the ``extra`` expressions."""
    return (
        log.read()
        .filter(is_in("topic", EVENT_TOPICS))
        .selectExpr(
            *extra,
            "topic",
            "partition_no",
            "string(record_key) AS record_key",
            "record_time",
            f"{lower_hex('payload')} AS payload_hex",
        )
    )
