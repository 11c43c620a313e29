"""Jobs that load and maintain the fact tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from shoptally.events import VIEW, EventKind
from shoptally.functions.sql import exprs
from shoptally.functions.times import day_key, timestamp_literal
from shoptally.models.reviews import review_verdicts
from shoptally.operators.relational import union_all
from shoptally.plans.defaults import TODAY, output_folder
from shoptally.session import scratch_folder
from shoptally.sources.store import Load, Store
from shoptally.sources.tables import (
    read_facts,
    read_facts_from_both_gateways,
    read_table,
)
from shoptally.sources.upkeep import compact_files, count_files_per_day, purge_users
from shoptally.sources.warehouse import (
    FACT_TABLES,
    control_totals,
    read_fact_amounts,
    build_fact_changes,
    load_facts,
    open_warehouse,
)

YESTERDAY = TODAY - timedelta(days=1)


def write_fact_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    second_load_at: datetime = YESTERDAY,
) -> DataFrame:
    """Append all facts to a store in two loads and summarise each table by day."""
    store = open_warehouse(spark, output_folder(spark, output))
    for load_number, facts in enumerate(
        _split_facts_at_cutoff(read_facts(spark, data_dir), second_load_at)
    ):
        load_facts(store, facts, Load("captured-facts", load_number))
    return (
        read_fact_amounts(store)
        .groupBy("kind", "day_key")
        .agg(
            *exprs(
                "count(*) AS fact_rows",
                "min(event_time) AS first_event",
                "max(event_time) AS last_event",
                "count(DISTINCT user_id) AS distinct_users",
                "sum(amount) AS amount",
            )
        )
    )


def truncate_facts_keep_rollup(
    spark: SparkSession, data_dir: str, truncate_at: datetime = YESTERDAY
) -> DataFrame:
    """Truncate the view fact table between two loads and return each day's remaining row count and rollup total."""
    store = open_warehouse(spark, scratch_folder(spark, "store"))
    first_load, second_load = _split_facts_at_cutoff(
        {VIEW: read_table(spark, data_dir, "view_events")}, truncate_at
    )
    load_facts(store, first_load)
    store.truncate(FACT_TABLES[VIEW])
    load_facts(store, second_load)
    return control_totals(store).selectExpr(
        "day_key", "fact_rows", "rollup_events AS rollup_views"
    )


def compact_fact_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write view events in the file layout of daily loads, compact the table, and count rows and files per day."""
    store = Store(spark, scratch_folder(spark, "store"))
    table = FACT_TABLES[VIEW]
    (view_change,) = build_fact_changes(
        {VIEW: read_table(spark, data_dir, "view_events")}
    )
    store.commit([view_change._replace(part=day_key("stored_at"))])
    files_before = count_files_per_day(store, table)
    compact_files(store, table)
    files_after = count_files_per_day(store, table)
    return (
        store.read(table)
        .groupBy("day_key")
        .agg(
            *exprs(
                "count(*) AS fact_rows",
                f"count(DISTINCT {day_key('stored_at')}) AS load_days",
                "sum(duration_ms) AS duration_total_ms",
            )
        )
        .selectExpr(
            "*",
            f"{_day_count_expr(files_before)} AS files_before",
            f"{_day_count_expr(files_after)} AS files_after",
        )
    )


def purge_users_from_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all facts, purge users that reviewers labelled as automated, and reconcile facts and rollups by day."""
    store = open_warehouse(spark, scratch_folder(spark, "store"))
    load_facts(store, read_facts_from_both_gateways(spark, data_dir), bulk=True)
    before_purge_df = read_fact_amounts(store).selectExpr(
        "kind", "day_key", "true AS loaded"
    )
    purge_users(
        store,
        review_verdicts(read_table(spark, data_dir, "visitor_reviews")).filter(
            "verdict"
        ),
    )
    return (
        union_all([before_purge_df, control_totals(store, count_keys=True)])
        .groupBy("kind", "day_key")
        .agg(
            *exprs(
                "count(loaded) - zeroifnull(sum(fact_rows)) AS removed_rows",
                "zeroifnull(sum(fact_rows)) AS fact_rows",
                "zeroifnull(sum(rollup_events)) AS rollup_events",
                "zeroifnull(sum(rollup_keys)) AS rollup_keys",
                "IF(kind = 'purchase', zeroifnull(sum(rollup_revenue_cents)), NULL) AS rollup_revenue_cents",
            )
        )
    )


def _day_count_expr(counts: Mapping[int, int]) -> str:
    return f"bigint(map({', '.join(f'{day}, {count}' for day, count in {0: 0, **counts}.items())})[day_key])"


def _split_facts_at_cutoff(
    facts: Mapping[EventKind, DataFrame], cutoff: datetime
) -> list[dict[EventKind, DataFrame]]:
    """Split facts into those stored before ``cutoff`` and those stored at or after it."""
    conditions = (
        f"stored_at {operator} {timestamp_literal(cutoff)}" for operator in ("<", ">=")
    )
    return [
        {kind: df.filter(condition) for kind, df in facts.items()}
        for condition in conditions
    ]
