"""Match clicks to subsequent purchases, regardless of arrival order or lateness.

Spark's stream-stream outer join requires a watermark and cannot retract rows. The outcome table
stores signed deltas instead: when a click gets its first match, its unmatched row is retracted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shoptally.events import LINE_REVENUE
from shoptally.functions.ids import known
from shoptally.functions.sql import exprs
from shoptally.functions.times import MINUTE, slot
from shoptally.operators.relational import lookup, over, repeat_rows, union_all
from shoptally.sources.store import Change, Store, Table
from shoptally.sources.warehouse import read_near_event_times, read_aggregated
from shoptally.streaming.batches import commit_batches

MATCH_SECONDS = 30 * MINUTE

# Clicks and purchases processed so far; order_id is null for clicks.
MATCH_EVENTS = Table(
    "match_events",
    {
        "user_id": "string",
        "product_id": "string",
        "event_time": "timestamp",
        "list_position": "bigint",
        "order_id": "string",
        "revenue_cents": "bigint",
    },
    day_of="event_time",
    sort_by=("event_time",),
)
CLICK_OUTCOMES = Table(
    "click_outcomes",
    {
        "user_id": "string",
        "product_id": "string",
        "click_time": "timestamp",
        "list_position": "bigint",
        "order_id": "string",
        "purchase_time": "timestamp",
        "revenue_cents": "bigint",
        "copies": "bigint",
    },
    day_of="click_time",
    measures=("copies",),
)

_MATCH_KEYS = ["user_id", "product_id", "slot"]


def match_clicks(
    clicks: DataFrame, purchases: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain a left join of clicks to purchases with the same user and product in the next 30 minutes."""
    order_lines = purchases.selectExpr("*", f"{LINE_REVENUE} AS revenue_cents")
    events = union_all([clicks, order_lines]).select(*MATCH_EVENTS.columns)

    def build_changes(batch: DataFrame) -> list[Change]:
        stored_events = read_near_event_times(
            store, MATCH_EVENTS, batch, MATCH_SECONDS, "event_time", "event_time"
        )
        return [
            Change(MATCH_EVENTS, batch),
            Change(CLICK_OUTCOMES, _compute_outcome_deltas(stored_events, batch)),
        ]

    return commit_batches(events, store, "matches", build_changes, every)


def click_outcomes(store: Store) -> DataFrame:
    """Return one row per matched click-purchase pair and one per currently unmatched click."""
    return repeat_rows(read_aggregated(store, CLICK_OUTCOMES), "copies")


def _compute_outcome_deltas(stored_events: DataFrame, batch: DataFrame) -> DataFrame:
    """Compute a batch's signed deltas for the outcome table.

    A pair is new if either side is new. A new click without a match adds an unmatched row, and a
    stored click has its unmatched row retracted if it now has a match but had none before.
    """
    stored_events, batch = _assign_click_slots(
        stored_events, is_new=False
    ), _assign_click_slots(batch, is_new=True)
    is_click = "order_id IS NULL"
    is_purchase = f"order_id IS NOT NULL AND {known('user_id', 'product_id')}"

    def build_join_side(condition: str, key_filter: str) -> DataFrame:
        affected_keys = batch.filter(key_filter).select(*_MATCH_KEYS).distinct()
        return union_all(
            [batch, lookup(stored_events, affected_keys, _MATCH_KEYS, "semi")]
        ).filter(condition)

    clicks = (
        build_join_side(is_click, key_filter=is_purchase)
        .groupBy(
            *_MATCH_KEYS,
            *exprs("event_time AS click_time", "list_position", "is_new AS new_click"),
        )
        .agg(*exprs("count(*) AS clicks"))
    )
    # Break ties between order lines in the same second, so that exactly one is a click's first match.
    latest_first = "event_time DESC, order_id, revenue_cents, is_new"
    purchases = (
        build_join_side(is_purchase, key_filter="true")
        .groupBy(*_MATCH_KEYS, "event_time", "order_id", "revenue_cents", "is_new")
        .count()
        .selectExpr(
            "* EXCEPT (event_time)",
            "event_time AS purchase_time",
            f"lead(event_time) {over(_MATCH_KEYS, latest_first)} AS previous_time",
            f"min(IF(is_new, NULL, event_time)) {over(_MATCH_KEYS, latest_first, running=True)} AS next_known_time",
        )
    )
    window_end = f"click_time + INTERVAL {MATCH_SECONDS} SECOND"
    unmatched_delta = f"""CASE
        WHEN order_id IS NULL THEN bigint(new_click)
        WHEN new_click OR previous_time >= click_time OR next_known_time <= {window_end} THEN 0
        ELSE -1
    END"""
    outcomes_expr = f"""stack(
        2, order_id, purchase_time, revenue_cents, IF(new_click OR is_new, count, 0), NULL, NULL, NULL, {unmatched_delta}
    ) AS (order_id, purchase_time, revenue_cents, copies)"""
    return (
        lookup(
            clicks,
            purchases,
            _MATCH_KEYS,
            "left",
            where=f"purchase_time BETWEEN click_time AND {window_end}",
        )
        .selectExpr(
            "user_id",
            "product_id",
            "click_time",
            "list_position",
            "clicks",
            outcomes_expr,
        )
        .filter("copies != 0")
        .selectExpr("* EXCEPT (clicks, copies)", "clicks * copies AS copies")
    )


def _assign_click_slots(events: DataFrame, is_new: bool) -> DataFrame:
    """Assign each click to its 30-minute slot, and each purchase to both slots whose clicks it can match."""
    event_slot = slot("event_time", MATCH_SECONDS)
    slots_expr = f"explode(sequence({event_slot} - IF(order_id IS NULL, 0, 1), {event_slot})) AS slot"
    return events.selectExpr(*MATCH_EVENTS.columns, slots_expr, f"{is_new} AS is_new")
