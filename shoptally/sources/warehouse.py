"""Fact and rollup table definitions, with helpers to load and read them."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from shoptally.events import CLICK, KINDS, PURCHASE, VIEW, EventKind
from shoptally.functions.sql import exprs, text
from shoptally.functions.times import (
    DAY,
    EPOCH,
    MINUTE,
    day_key,
    to_day_key,
    timestamp_literal,
    slot,
)
from shoptally.operators import rollups
from shoptally.operators.relational import union_all
from shoptally.sources.store import Change, Load, Store, Table

# Source position of a fact in the log; null for facts that were loaded directly.
LOG_POSITION_COLUMNS = {
    "topic": "string",
    "partition_no": "int",
    "record_offset": "bigint",
}

FACT_TABLES = {
    kind: Table(
        f"{kind.name}s",
        {**kind.columns, "stored_at": "timestamp", **LOG_POSITION_COLUMNS},
        day_of="event_time",
        sort_by=("event_time", "user_id" if kind == CLICK else "product_id"),
    )
    for kind in KINDS
}


def define_minute_rollup(
    name: str, dimensions: tuple[str, ...], measures: tuple[str, ...]
) -> Table:
    """Define a table of additive measures keyed by minute and string dimensions."""
    columns = {
        "minute_start": "timestamp",
        **dict.fromkeys(dimensions, "string"),
        **dict.fromkeys(measures, "bigint"),
    }
    return Table(
        name,
        columns,
        day_of="minute_start",
        sort_by=("minute_start", *dimensions),
        measures=measures,
    )


VIEW_ROLLUP = define_minute_rollup("views_per_minute", ("product_id",), ("view_count",))
REVENUE_ROLLUP = define_minute_rollup("revenue_by_minute", (), ("revenue_cents",))
CONVERSION_ROLLUP = define_minute_rollup(
    "conversions_per_minute", (), ("click_count", "purchase_count")
)
ROLLUPS = (VIEW_ROLLUP, REVENUE_ROLLUP, CONVERSION_ROLLUP)

_SLOT_SECONDS = 10 * MINUTE
_MAX_PUSHDOWN_RANGES = 32
_MAX_FILES_PER_TASK = 32

_ROLLUP_AGGREGATIONS = {
    VIEW_ROLLUP: {VIEW: rollups.views_per_minute},
    REVENUE_ROLLUP: {PURCHASE: rollups.revenue_by_minute},
    CONVERSION_ROLLUP: {
        CLICK: rollups.clicks_per_minute,
        PURCHASE: rollups.purchases_per_minute,
    },
}


def open_warehouse(spark: SparkSession, root: str) -> Store:
    """Open the store at ``root``, creating the three fact tables and three rollups if they do not exist."""
    store = Store(spark, root)
    store.create(*FACT_TABLES.values(), *ROLLUPS)
    return store


def get_target_tables(kinds: Collection[EventKind]) -> list[Table]:
    """Return the fact and rollup tables that the given event kinds are written to."""
    return [
        *(FACT_TABLES[kind] for kind in kinds),
        *(
            table
            for table, aggregations in _ROLLUP_AGGREGATIONS.items()
            if aggregations.keys() & kinds
        ),
    ]


def build_fact_changes(facts: Mapping[EventKind, DataFrame]) -> list[Change]:
    """Build the appends for the fact tables, filling missing log position columns with nulls."""
    changes = []
    for kind, df in facts.items():
        null_columns = (
            f"NULL AS {column}"
            for column in LOG_POSITION_COLUMNS
            if column not in df.columns
        )
        changes.append(Change(FACT_TABLES[kind], df.selectExpr("*", *null_columns)))
    return changes


def build_rollup_changes(facts: Mapping[EventKind, DataFrame]) -> list[Change]:
    """Build the partial aggregates to append to the rollups. They are written without repartitioning."""
    return [
        Change(
            table,
            union_all(
                aggregate(facts[kind])
                for kind, aggregate in aggregations.items()
                if kind in facts
            ),
            arranged=True,
        )
        for table, aggregations in _ROLLUP_AGGREGATIONS.items()
        if aggregations.keys() & facts.keys()
    ]


def load_facts(
    store: Store,
    facts: Mapping[EventKind, DataFrame],
    load_id: Load | None = None,
    bulk: bool = False,
) -> bool:
    """Append facts and their rollup rows in one commit. Return False if the load was already applied.

    A ``bulk`` load first checks the input partitioning. If each task reads only a few days, as with files in
    arrival order, it sorts and writes them without a shuffle. Otherwise the facts are shuffled by day as usual.
    """
    appends = [
        change._replace(arranged=bulk and _has_few_days_per_task(change.rows))
        for change in build_fact_changes(facts)
    ]
    return store.commit([*appends, *build_rollup_changes(facts)], load_id)


def read_aggregated(store: Store, table: Table) -> DataFrame:
    """Read a table of partial aggregates and sum them into one row per key."""
    return rollups.sum_partials(store.read(table), table.keys, table.measures)


def read_raw_rollups(store: Store) -> DataFrame:
    """Read the rows of all three rollups exactly as stored, tagged with ``rollup_name``."""
    return union_all(
        store.read(table, folders).selectExpr(
            f"{text(table.name)} AS rollup_name", *table.columns
        )
        for table, folders in store.snapshot(ROLLUPS).items()
    )


def recent_views(store: Store, hours: int, as_of: datetime | None = None) -> DataFrame:
    """Read the view rollup for a trailing period. Earlier day partitions are pruned before file listing."""
    cutoff = rollups.period_cutoff(hours, as_of)
    return rollups.buckets_since(
        store.read(VIEW_ROLLUP, store.folders(VIEW_ROLLUP, get_day_keys_from(cutoff))),
        cutoff,
    )


def get_day_keys_from(start: datetime) -> range:
    """Return a range covering all day keys on or after the day of ``start``."""
    return range(to_day_key(start), to_day_key(datetime.max) + 1)


def read_near_event_times(
    store: Store,
    table: Table,
    events: DataFrame,
    margin_seconds: int,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Read a superset of the rows whose interval is within ``margin_seconds`` of any ``event_time``.

    A row's interval runs from ``start_col`` to ``end_col``. The event times are pushed down as a few range
    predicates, so the scan skips unrelated days, files and row groups.
    """
    first_slot, last_slot = (
        slot(f"event_time {sign} INTERVAL {margin_seconds} SECOND", _SLOT_SECONDS)
        for sign in "-+"
    )
    slots_df = events.selectExpr(
        f"explode(sequence({first_slot}, {last_slot})) AS slot"
    ).distinct()
    slots = sorted(slots_df.toArrow()["slot"].to_pylist())
    gaps = sorted(
        (gap for gap in pairwise(slots) if gap[1] > gap[0] + 1),
        key=lambda gap: gap[0] - gap[1],
    )
    bounds = sorted(
        [
            *slots[:1],
            *(bound for gap in gaps[: _MAX_PUSHDOWN_RANGES - 1] for bound in gap),
            *slots[-1:],
        ]
    )

    def get_slot_start(slot_no: int) -> datetime:
        return EPOCH + timedelta(seconds=slot_no * _SLOT_SECONDS)

    ranges = zip(bounds[::2], bounds[1::2], strict=True)
    predicates = (
        f"{end_col} >= {timestamp_literal(get_slot_start(low))} AND {start_col} < {timestamp_literal(get_slot_start(high + 1))}"
        for low, high in ranges
    )
    days = {to_day_key(get_slot_start(slot_no)) for slot_no in slots}
    return store.read(table, store.folders(table, days)).filter(
        " OR ".join(predicates) or "false"
    )


def collect_days_around(
    df: DataFrame, time_col: str, margin_seconds: int = 0
) -> set[int]:
    """Collect the keys of the UTC days within ``margin_seconds`` of any value in ``time_col``."""
    return collect_days_spanned(
        df, *(f"{time_col} {sign} INTERVAL {margin_seconds} SECOND" for sign in "-+")
    )


def collect_days_spanned(df: DataFrame, start_expr: str, end_expr: str) -> set[int]:
    """Collect the keys of the UTC days that the rows' intervals overlap.

    Collecting to the driver is safe because stored timestamps cover fewer than 50,000 days in total.
    """
    days = df.selectExpr(
        f"explode(sequence({slot(start_expr, DAY)}, {slot(end_expr, DAY)})) AS day"
    ).distinct()
    return {to_day_key(EPOCH + timedelta(days=row.day)) for row in days.collect()}


def read_fact_amounts(store: Store) -> DataFrame:
    """Read the kind, day, event time, user, log position and control amount of every stored fact."""
    return union_all(
        store.read(table).selectExpr(
            f"{text(kind.name)} AS kind",
            "day_key",
            "event_time",
            "user_id",
            *LOG_POSITION_COLUMNS,
            f"{kind.amount} AS amount",
        )
        for kind, table in FACT_TABLES.items()
    )


def control_totals(store: Store, count_keys: bool = False) -> DataFrame:
    """Compute fact table and rollup totals per kind and day for reconciliation.

    ``count_keys`` adds ``rollup_keys``, the number of keys that have events. This costs a shuffle but no extra read.
    """

    def read_counts(table: Table) -> DataFrame:
        if count_keys:
            return read_aggregated(store, table).selectExpr(
                "*", f"{day_key(table.day_of)} AS day_key"
            )
        return store.read(table)

    unpivot_expr = (
        "stack(2, 'click', click_count, 'purchase', purchase_count) AS (kind, events)"
    )
    sources = [
        read_fact_amounts(store),
        read_counts(VIEW_ROLLUP).selectExpr(
            "'view' AS kind", "day_key", "view_count AS events"
        ),
        read_counts(CONVERSION_ROLLUP)
        .selectExpr("day_key", unpivot_expr)
        .filter("events > 0"),
        store.read(REVENUE_ROLLUP).selectExpr(
            "'purchase' AS kind", "day_key", "revenue_cents"
        ),
    ]
    return (
        union_all(sources)
        .groupBy("kind", "day_key")
        .agg(
            *exprs(
                "count(amount) AS fact_rows",
                "sum(amount) AS amount",
                "coalesce(sum(events), 0) AS rollup_events",
                "sum(revenue_cents) AS rollup_revenue_cents",
                *(["count(events) AS rollup_keys"] if count_keys else []),
            )
        )
    )


def _has_few_days_per_task(facts: DataFrame) -> bool:
    task_days = facts.selectExpr(
        "spark_partition_id() AS task", f"{slot('event_time', DAY)} AS day"
    ).distinct()
    return (
        task_days.groupBy("task")
        .count()
        .filter(f"count > {_MAX_FILES_PER_TASK}")
        .isEmpty()
    )
