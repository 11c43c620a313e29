"""Maintain rollups incrementally from fact streams by appending each batch's partial aggregates."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shoptally.events import EventKind
from shoptally.functions.sql import exprs, text
from shoptally.functions.times import MINUTE
from shoptally.operators.journeys import union_facts
from shoptally.operators.rollups import MINUTE_START
from shoptally.sources.store import Change, Store, Table
from shoptally.sources.warehouse import VIEW_ROLLUP, build_rollup_changes
from shoptally.streaming.batches import commit_batches

VIEW_REVISIONS = Table(
    "view_revisions",
    {**VIEW_ROLLUP.columns, "late_count": "bigint", "last_stored_at": "timestamp"},
    day_of=VIEW_ROLLUP.day_of,
    sort_by=VIEW_ROLLUP.sort_by,
)

_ROLLUP_INPUT_COLUMNS = ("kind", "event_time", "product_id", "quantity", "price_cents")


def maintain_rollups(
    facts: Mapping[EventKind, DataFrame], store: Store, every: str | None = None
) -> StreamingQuery:
    """Add each batch of facts to the three rollups without rereading earlier batches."""
    events = union_facts(facts)

    def build_changes(batch: DataFrame) -> list[Change]:
        return build_rollup_changes(
            {kind: batch.filter(f"kind = {text(kind.name)}") for kind in facts}
        )

    projected = events.select(
        [column for column in events.columns if column in _ROLLUP_INPUT_COLUMNS]
    )
    return commit_batches(projected, store, "rollups", build_changes, every)


def track_late_views(
    views: DataFrame,
    store: Store,
    late_seconds: int = 10 * MINUTE,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a view rollup that also counts views stored at least ``late_seconds`` after their minute began."""

    def build_changes(batch: DataFrame) -> list[Change]:
        partials = batch.groupBy(*VIEW_ROLLUP.keys).agg(
            *exprs(
                "count(*) AS view_count",
                f"count_if(unix_seconds(stored_at) - unix_seconds(minute_start) >= {late_seconds}) AS late_count",
                "max(stored_at) AS last_stored_at",
            )
        )
        return [Change(VIEW_REVISIONS, partials)]

    bucketed_views = views.selectExpr(MINUTE_START, "product_id", "stored_at")
    return commit_batches(bucketed_views, store, "late-views", build_changes, every)


def view_revisions(store: Store) -> DataFrame:
    """Return the view count, late view count and last update time of each bucket."""
    return (
        store.read(VIEW_REVISIONS)
        .groupBy(*VIEW_ROLLUP.keys)
        .agg(
            *exprs(
                "sum(view_count) AS view_count",
                "sum(late_count) AS late_count",
                "max(last_stored_at) AS last_stored_at",
            )
        )
    )
