"""Sessionize each user's views into visits, splitting on inactivity gaps longer than 30 minutes.

A late view may extend a visit or merge two, which Spark's session windows allow only within a
watermark. The table stores signed deltas instead: each batch retracts the visits that it changes and
appends their replacements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shoptally.functions.ids import known
from shoptally.functions.sql import exprs
from shoptally.functions.times import DAY, MINUTE, slot, interval_start
from shoptally.operators.relational import lookup, over, union_all
from shoptally.operators.rollups import sum_partials
from shoptally.sources.store import Change, Store, Table
from shoptally.sources.warehouse import read_near_event_times, read_aggregated
from shoptally.streaming.batches import commit_batches

GAP_SECONDS = 30 * MINUTE

_VISIT_COLUMNS = {
    "user_id": "string",
    "started_at": "timestamp",
    "ended_at": "timestamp",
    "view_count": "bigint",
    "view_ms": "bigint",
}

# A visit is written to every day partition it spans, so a batch reads only the time ranges around its own views.
VISITS = Table(
    "visits",
    {**_VISIT_COLUMNS, "filed_under": "timestamp", "copies": "bigint"},
    day_of="filed_under",
    sort_by=("ended_at", "user_id"),
    measures=("copies",),
)


def track_visits(
    views: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the visits table from a stream of views."""

    def build_changes(batch: DataFrame) -> list[Change]:
        candidate_visits = read_near_event_times(
            store, VISITS, batch, GAP_SECONDS, "started_at", "ended_at"
        )
        user_visits = lookup(
            candidate_visits,
            batch.select("user_id").distinct(),
            ["user_id"],
            "left_semi",
        )
        stored_visits = (
            sum_partials(user_visits, VISITS.keys, VISITS.measures)
            .select(*_VISIT_COLUMNS)
            .distinct()
        )
        days_expr = f"sequence({slot('started_at', DAY)}, {slot('ended_at', DAY)})"
        daily_deltas = _compute_visit_deltas(stored_visits, batch).selectExpr(
            "*", f"explode({days_expr}) AS day"
        )
        return [
            Change(
                VISITS,
                daily_deltas.selectExpr(
                    "*", f"{interval_start('day', DAY)} AS filed_under"
                ),
            )
        ]

    known_user_views = views.filter(known("user_id")).select(
        "user_id", "event_time", "duration_ms"
    )
    return commit_batches(known_user_views, store, "visits", build_changes, every)


def current_visits(store: Store) -> DataFrame:
    """Return the current state of all visits, including those still open."""
    return (
        read_aggregated(store, VISITS)
        .filter("filed_under <= started_at")
        .select(*_VISIT_COLUMNS)
    )


def _compute_visit_deltas(stored_visits: DataFrame, views: DataFrame) -> DataFrame:
    """Return new and updated visits with ``copies`` 1, and the stored visits they replace with -1.

    Views in the same 30-minute slot always belong to the same visit, so they are pre-aggregated before sorting.
    This limits skew: even a crawler contributes at most 48 rows per day.
    """
    partial_visits = views.groupBy(
        *exprs("user_id", f"{slot('event_time', GAP_SECONDS)} AS new_slot")
    ).agg(
        *exprs(
            "min(event_time) AS started_at",
            "max(event_time) AS ended_at",
            "count(*) AS view_count",
            "sum(duration_ms) AS view_ms",
        )
    )
    order_by = "started_at, new_slot"
    running_window = over(["user_id"], order_by, running=True)
    visit_window = over(["user_id", "visit_no"])
    gap_expr = f"unix_seconds(started_at) - unix_seconds(lag(reach) {over(['user_id'], order_by)})"
    merged_visit_expr = f"""struct(
        user_id, started_at, max(ended_at) {visit_window} AS ended_at,
        sum(view_count) {visit_window} AS view_count, sum(view_ms) {visit_window} AS view_ms, 1 AS copies
    )"""
    return (
        union_all([stored_visits, partial_visits])
        .selectExpr("*", f"max(ended_at) {running_window} AS reach")
        .selectExpr("*", f"coalesce({gap_expr} > {GAP_SECONDS}, true) AS opens")
        .selectExpr("*", f"count_if(opens) {running_window} AS visit_no")
        .selectExpr(
            f"count(new_slot) {visit_window} > 0 AS changed",
            f"IF(opens, {merged_visit_expr}, NULL) AS added",
            f"IF(new_slot IS NULL, struct({', '.join(_VISIT_COLUMNS)}, -1 AS copies), NULL) AS cancelled",
        )
        .filter("changed")
        .selectExpr("inline(array(added, cancelled))")
        .filter("copies IS NOT NULL")
    )
