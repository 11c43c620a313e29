"""A product leaderboard that the worker refreshes after every batch."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shoptally.events import KINDS, EventKind
from shoptally.functions.times import in_time_range
from shoptally.operators.rankings import parse_period, product_totals
from shoptally.operators.relational import top_rows, union_all
from shoptally.operators.rollups import buckets_since, period_cutoff
from shoptally.sources.store import Load, Store, Table
from shoptally.sources.warehouse import VIEW_ROLLUP, get_day_keys_from
from shoptally.streaming.worker import consume_records

LEADERBOARD = Table(
    "leaderboard", {"place": "int", "product_id": "string", "view_count": "bigint"}
)
PERIOD_TOTALS = Table("period_totals", {"product_id": "string", "view_count": "bigint"})


def consume_with_leaderboard(
    records: DataFrame,
    store: Store,
    limit: int = 20,
    period: str = "24h",
    as_of: datetime | None = None,
    kinds: Sequence[EventKind] = KINDS,
    every: str | None = None,
) -> StreamingQuery:
    """Store records and overwrite the leaderboard table after every batch."""
    sliding_totals = SlidingTotals(store)
    hours = parse_period(period)

    def refresh_leaderboard(_: Load) -> None:
        current_totals = sliding_totals.since(period_cutoff(hours, as_of))
        store.replace(
            LEADERBOARD, top_rows(current_totals, "view_count", "product_id", limit)
        )

    return consume_records(records, store, kinds, every, refresh_leaderboard)


class SlidingTotals:
    """Incrementally maintained view counts per product over a sliding window.

    An update adds the rollup's new folders and subtracts the minutes that have left the window. Totals are fully
    recomputed only on the first update, after the rollup is rewritten, or if the cutoff moves backwards.
    """

    def __init__(self, store: Store):
        self._store = store
        self._counted: list[str] = []
        self._cutoff: datetime | None = None

    def since(self, cutoff: datetime) -> DataFrame:
        """Update and return the stored totals for the window starting at ``cutoff``."""
        store = self._store
        earliest_cutoff = min(cutoff, self._cutoff or cutoff)
        pending_folders = active_folders = store.folders(
            VIEW_ROLLUP, get_day_keys_from(earliest_cutoff)
        )
        partials = []
        if earliest_cutoff == self._cutoff and set(active_folders).issuperset(
            self._counted
        ):
            pending_folders = sorted(set(active_folders).difference(self._counted))
            expired = store.read(VIEW_ROLLUP, self._counted).filter(
                in_time_range("minute_start", earliest_cutoff, cutoff)
            )
            partials = [
                store.read(PERIOD_TOTALS),
                expired.selectExpr("product_id", "-view_count AS view_count"),
            ]
        partials.append(buckets_since(store.read(VIEW_ROLLUP, pending_folders), cutoff))
        store.replace(
            PERIOD_TOTALS, product_totals(union_all(partials)).filter("view_count > 0")
        )
        self._counted, self._cutoff = active_folders, cutoff
        return store.read(PERIOD_TOTALS)
