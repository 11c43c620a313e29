"""Drain a log backlog with a bounded fetch size per partition.

A file stream splits batches on file boundaries, regardless of record count. Unread records are therefore numbered
and staged in one folder per batch, and the folders are passed to the worker one at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame

from shoptally.functions.sql import exprs, floor_div, is_in
from shoptally.operators.relational import VALUES_PER_CHUNK, lookup, with_running_total
from shoptally.sources.files import Folder
from shoptally.sources.store import Change, Load, Store, Table
from shoptally.sources.tables import SCHEMAS
from shoptally.sources.topics import EVENT_TOPICS, FileLog
from shoptally.sources.upkeep import compact_recent_loads
from shoptally.sources.warehouse import ROLLUPS
from shoptally.streaming.worker import (
    PERMANENT_TABLES,
    MAINTENANCE_INTERVAL_BATCHES,
    consume_records,
)

FETCH_RECORDS = 1000

_PARTITION_KEYS = ["topic", "partition_no"]
_PROGRESS_AGGREGATES = {
    "first_offset": "min(record_offset)",
    "last_offset": "max(record_offset)",
    "record_count": "count(*)",
    "stored_count": "count_if(reason IS NULL)",
    "lag_records": "min(records_after)",
}
PROGRESS = Table(
    "backlog_progress",
    {
        "batch_no": "int",
        "topic": "string",
        "partition_no": "int",
        **dict.fromkeys(_PROGRESS_AGGREGATES, "bigint"),
    },
)


def drain_backlog(
    log: FileLog,
    store: Store,
    fetch: int = FETCH_RECORDS,
    upkeep_batches: int = MAINTENANCE_INTERVAL_BATCHES,
    after_commit: Callable[[Load], None] | None = None,
) -> None:
    """Load all unread log records in batches of up to ``fetch`` records per partition.

    Each batch's facts, rollup rows, dead letters and ``PROGRESS`` rows are committed atomically. A restart finishes
    the in-flight batch and then resumes after the recorded offsets. These offsets are not shared with the regular
    worker, so use only one of the two to load a given log into a store. Small files are compacted every
    ``upkeep_batches`` batches, but no data is expired.
    """
    if fetch < 1:
        raise ValueError("fetch must be at least 1")

    def build_progress_changes(batch: DataFrame) -> list[Change]:
        measures = (
            f"{measure} AS {name}" for name, measure in _PROGRESS_AGGREGATES.items()
        )
        return [
            Change(
                PROGRESS,
                batch.groupBy("batch_no", *_PARTITION_KEYS).agg(*exprs(*measures)),
            )
        ]

    def archive_committed_batches(load_id: Load) -> None:
        # The worker lists every fetched folder on each trigger, but only the last batch can be replayed.
        # This runs synchronously within the worker's batch, so no folder is moved during a listing.
        for folder in sorted(
            staging.glob("fetched/*"),
            key=lambda name: int(name.removeprefix("fetched/")),
        )[:-1]:
            staging.move(folder, f"stored/{uuid.uuid4().hex}")
        if after_commit:
            after_commit(load_id)

    staging = Folder(store.spark, store.path("_backlog"))
    staging.make("fetched")
    staging.make("stored")
    reader = store.spark.readStream.schema(
        f"{SCHEMAS['topic_records']}, batch_no int, records_after bigint"
    )
    fetched_records = reader.parquet(
        f"{staging.path}/fetched", recursiveFileLookup=True
    )
    query = consume_records(
        fetched_records,
        store,
        every="0 seconds",
        after_commit=archive_committed_batches,
        bookkeeping=build_progress_changes,
        job="drain",
    )
    try:
        query.processAllAvailable()
        (last_batch_no,), run_id = (
            store.read(PROGRESS).selectExpr("coalesce(max(batch_no), 0)").first(),
            uuid.uuid4().hex,
        )
        batches = _assign_unread_batches(
            log.read(), store.read(PROGRESS), fetch, last_batch_no
        ).selectExpr("*", "batch_no AS batch")
        batches.hint("rebalance", "batch").write.partitionBy("batch").parquet(
            f"{staging.path}/{run_id}"
        )
        for batch_no in count(last_batch_no + 1):
            if not staging.exists(f"{run_id}/batch={batch_no}"):
                break
            staging.move(f"{run_id}/batch={batch_no}", f"fetched/{batch_no}")
            query.processAllAvailable()
            if batch_no % upkeep_batches == 0:
                compact_recent_loads(store, [*PERMANENT_TABLES, *ROLLUPS, PROGRESS])
    finally:
        query.stop()


def _assign_unread_batches(
    records: DataFrame, progress: DataFrame, fetch: int, last_batch_no: int
) -> DataFrame:
    """Return unread records with ``batch_no`` and ``records_after``, the count of later records in the partition."""
    committed_offsets = progress.groupBy(*_PARTITION_KEYS).agg(
        *exprs("max(last_offset) AS last_read")
    )
    unread = (
        lookup(
            records.filter(is_in("topic", EVENT_TOPICS)),
            committed_offsets,
            _PARTITION_KEYS,
            "left",
        )
        .filter("last_read IS NULL OR record_offset > last_read")
        .selectExpr(*records.columns, "1L AS one")
    )
    chunk_expr = floor_div("record_offset", VALUES_PER_CHUNK)
    numbered = with_running_total(
        unread, _PARTITION_KEYS, "record_offset", chunk_expr, "one"
    )
    batch_no_expr = (
        f"int({last_batch_no + 1} + (running_total - 1) DIV {fetch}) AS batch_no"
    )
    return numbered.selectExpr(
        *records.columns, batch_no_expr, "grand_total - running_total AS records_after"
    )
