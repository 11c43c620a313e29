"""Streaming deduplication of purchase events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shoptally.events import PURCHASE
from shoptally.functions.sql import exprs
from shoptally.sources.store import Change, Store, Table
from shoptally.streaming.batches import commit_batches

UNIQUE_PURCHASES = Table(
    "unique_purchases",
    PURCHASE.columns,
    day_of="event_time",
    sort_by=("event_time", "order_id"),
)


def keep_unique_purchases(
    purchases: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append the first occurrence of each purchase event. Duplicates may arrive at any time, so state never expires.

    ``dropDuplicates`` would send all duplicates of an event to one task, whereas an aggregation combines them
    before the shuffle. An event is new if and only if the first batch that contained it is also the latest.
    """
    deduplicated = (
        purchases.selectExpr(*PURCHASE.columns, "current_timestamp() AS batch_time")
        .groupBy(*PURCHASE.columns)
        .agg(*exprs("min(batch_time) = max(batch_time) AS is_new"))
        .filter("is_new")
    )
    return commit_batches(
        deduplicated,
        store,
        "billing",
        lambda batch: [Change(UNIQUE_PURCHASES, batch)],
        every,
        output_mode="update",
    )
