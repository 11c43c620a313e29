"""A worker that runs store maintenance automatically to keep queries fast.

Maintenance uses the log's latest append time as its clock. Client clock skew cannot affect it, and a worker
catching up on an old log does not expire data prematurely.
"""

from __future__ import annotations

from contextlib import suppress
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shoptally.functions.times import EPOCH, timestamp_literal
from shoptally.sources.store import Change, ConflictError, Load, Store, Table
from shoptally.sources.topics import FileLog, KafkaLog
from shoptally.sources.upkeep import compact_rollups, compact_recent_loads
from shoptally.streaming.batches import checkpoint_of
from shoptally.streaming.worker import (
    PERMANENT_TABLES,
    MAINTENANCE_INTERVAL_BATCHES,
    WORKER,
    consume_records,
)

LOG_CLOCK = Table("log_clock", {"appended_at": "timestamp"})

_MAX_APPENDED_AT_EXPR = "max(appended_at) AS appended_at"


def run_unattended(
    log: FileLog | KafkaLog,
    store: Store,
    upkeep_batches: int = MAINTENANCE_INTERVAL_BATCHES,
    starting_offsets: str = "earliest",
    every: str | None = None,
) -> None:
    """Consume a log until the query ends, running maintenance every ``upkeep_batches`` batches and at the end."""
    records = log.stream(checkpoint_of(store, WORKER), starting_offsets)
    consume_with_maintenance(records, store, upkeep_batches, every).awaitTermination()
    run_store_maintenance(store)


def consume_with_maintenance(
    records: DataFrame,
    store: Store,
    upkeep_batches: int = MAINTENANCE_INTERVAL_BATCHES,
    every: str | None = None,
) -> StreamingQuery:
    """Store a stream of records and call ``run_store_maintenance`` after every ``upkeep_batches`` batches."""
    if upkeep_batches < 1:
        raise ValueError("upkeep_batches must be at least 1")

    def build_clock_changes(batch: DataFrame) -> list[Change]:
        return [Change(LOG_CLOCK, batch.selectExpr(_MAX_APPENDED_AT_EXPR))]

    def run_maintenance_if_due(load_id: Load) -> None:
        # If a concurrent job rewrote the same folders first, the next maintenance run catches up.
        if (load_id.number + 1) % upkeep_batches == 0:
            with suppress(ConflictError):
                run_store_maintenance(store)

    return consume_records(
        records,
        store,
        every=every,
        after_commit=run_maintenance_if_due,
        bookkeeping=build_clock_changes,
    )


def run_store_maintenance(store: Store) -> None:
    """Compact and expire rollups as of the latest log append time, and compact small files in recently loaded days."""
    if folders := store.folders(LOG_CLOCK):
        (micros,) = (
            store.read(LOG_CLOCK, folders)
            .selectExpr(_MAX_APPENDED_AT_EXPR)
            .selectExpr("unix_micros(appended_at)")
            .first()
        )
        last_appended_at = EPOCH + timedelta(microseconds=micros)
        compact_rollups(store, last_appended_at)
        store.commit(
            [
                Change(
                    LOG_CLOCK,
                    store.spark.sql(
                        f"SELECT {timestamp_literal(last_appended_at)} AS appended_at"
                    ),
                    folders,
                )
            ]
        )
    compact_recent_loads(store, PERMANENT_TABLES)
