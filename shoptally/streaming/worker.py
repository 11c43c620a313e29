"""Streaming worker that ingests log records into fact and rollup tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import StreamingQuery

from shoptally.events import KINDS, VIEW, EventKind
from shoptally.functions.sql import exprs
from shoptally.functions.times import (
    MINUTE,
    SCRAPE_SECONDS,
    TimeGrid,
    ceil_interval_index,
    interval_start,
)
from shoptally.operators.counters import sample_counters
from shoptally.operators.records import (
    decode_records,
    events_as_facts,
    with_canonical_ids,
)
from shoptally.operators.relational import union_all
from shoptally.sources.store import Change, Load, Store, Table
from shoptally.sources.warehouse import (
    FACT_TABLES,
    LOG_POSITION_COLUMNS,
    build_fact_changes,
    build_rollup_changes,
    get_target_tables,
)
from shoptally.streaming.batches import commit_batches

WORKER = "worker"

DEAD_LETTERS = Table(
    "dead_letters",
    {
        **LOG_POSITION_COLUMNS,
        "record_key": "binary",
        "payload": "binary",
        "appended_at": "timestamp",
        "reason": "string",
    },
    day_of="appended_at",
)
PROCESSED_VIEWS = Table(
    "processed_views",
    {"counted_at": "timestamp", "views": "bigint"},
    day_of="counted_at",
    measures=("views",),
)

# The non-rollup tables the worker writes, and the number of micro-batches allowed between compactions.
PERMANENT_TABLES = (*FACT_TABLES.values(), DEAD_LETTERS, PROCESSED_VIEWS)
MAINTENANCE_INTERVAL_BATCHES = 12


def consume_records(
    records: DataFrame,
    store: Store,
    kinds: Sequence[EventKind] = KINDS,
    every: str | None = None,
    after_commit: Callable[[Load], None] | None = None,
    bookkeeping: Callable[[DataFrame], Iterable[Change]] = lambda batch_df: (),
    job: str = WORKER,
) -> StreamingQuery:
    """Start a streaming query that writes log records to the store.

    Each micro-batch is decoded once. Its facts, rollup rows, dead letters and processed view counts are
    committed atomically, so the tables stay consistent, and invalid records do not fail the query.
    ``bookkeeping`` can add changes to the same commit; it receives every record in the batch, with
    ``reason`` set on those that did not become facts. A table with no rows in the batch is created if
    missing, without an extra scan of the batch.
    """
    filled_df = records.selectExpr(
        "* EXCEPT (payload)",
        "payload IS NULL AS is_blank",
        "nvl(payload, X'') AS payload",
    )
    events_df = with_canonical_ids(decode_records(filled_df, kinds)).selectExpr(
        "* EXCEPT (record_key, payload, reason)",
        "IF(is_blank, 'blank', reason) AS reason",
        "IF(reason IS NULL, NULL, record_key) AS record_key",
        "IF(reason IS NULL, NULL, payload) AS payload",
    )
    tables = [
        *get_target_tables(kinds),
        DEAD_LETTERS,
        *([PROCESSED_VIEWS] if VIEW in kinds else []),
    ]

    def build_batch_changes(batch_df: DataFrame, counts: list[Row]) -> list[Change]:
        valid_kind_names = {row.kind for row in counts if row.reason is None}
        batch_kinds = [kind for kind in kinds if kind.name in valid_kind_names]
        facts = {
            kind: events_as_facts(
                batch_df, kind, *LOG_POSITION_COLUMNS, "appended_at AS stored_at"
            )
            for kind in batch_kinds
        }
        changes = [
            *map(Change, tables),
            *build_fact_changes(facts),
            *build_rollup_changes(facts),
            *bookkeeping(batch_df),
        ]
        if any(row.reason not in (None, "blank") for row in counts):
            changes.append(
                Change(
                    DEAD_LETTERS, batch_df.filter("reason IS NOT NULL AND NOT is_blank")
                )
            )
        if VIEW in facts:
            scrape_time = interval_start(
                ceil_interval_index("stored_at", SCRAPE_SECONDS), SCRAPE_SECONDS
            )
            view_counts_df = (
                facts[VIEW]
                .groupBy(*exprs(f"{scrape_time} AS counted_at"))
                .agg(*exprs("count(*) AS views"))
            )
            changes.append(Change(PROCESSED_VIEWS, view_counts_df))
        return changes

    return commit_batches(
        events_df,
        store,
        job,
        build_batch_changes,
        every,
        after_commit,
        count_by=["kind", "reason"],
    )


def count_processed_views(
    store: Store, as_of: datetime | None = None, lookback_seconds: int = 15 * MINUTE
) -> DataFrame:
    """Return the cumulative count of stored views at each scrape in the lookback window, by log append time."""
    baseline_df = store.spark.range(1).selectExpr(
        "timestamp_seconds(0) AS counted_at", "0L AS views"
    )
    counts_df = union_all([baseline_df, store.read(PROCESSED_VIEWS)])
    aggregations = {"views_processed_total": "sum(views)"}
    return sample_counters(
        counts_df,
        [],
        "counted_at",
        aggregations,
        TimeGrid.trailing(as_of, lookback_seconds),
    )
