"""Jobs that compute, read and maintain the per-minute rollups."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from shoptally.functions.sql import exprs
from shoptally.functions.times import in_time_range
from shoptally.operators import rollups
from shoptally.operators.relational import union_all
from shoptally.plans.defaults import AS_OF, TODAY, output_store
from shoptally.sources.store import Change, Load, Store, Table
from shoptally.sources.tables import read_facts, read_table, read_tables
from shoptally.sources.upkeep import compact_rollups, merge_into_rollup, rebuild_rollups
from shoptally.sources.warehouse import (
    CONVERSION_ROLLUP,
    REVENUE_ROLLUP,
    ROLLUPS,
    VIEW_ROLLUP,
    read_raw_rollups,
)

CAPTURED_ROLLUPS = {
    VIEW_ROLLUP: "view_partials",
    REVENUE_ROLLUP: "revenue_partials",
    CONVERSION_ROLLUP: "conversion_partials",
}


def views_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per minute and product."""
    return rollups.views_per_minute(read_table(spark, data_dir, "view_events"))


def revenue_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue per minute."""
    return rollups.revenue_by_minute(read_table(spark, data_dir, "purchase_events"))


def clicks_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate clicks into per-minute rows for the conversion rollup."""
    return rollups.clicks_per_minute(read_table(spark, data_dir, "click_events"))


def purchases_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases into per-minute rows for the conversion rollup."""
    return rollups.purchases_per_minute(read_table(spark, data_dir, "purchase_events"))


def conversions_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks and purchase line items per minute."""
    return rollups.conversions_per_minute(
        *read_tables(spark, data_dir, "click_events", "purchase_events")
    )


def hourly_overview_from_rollups(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute hourly traffic, conversion and revenue over the retention period using only the unmerged rollups."""
    partials = read_tables(spark, data_dir, *CAPTURED_ROLLUPS.values())
    return rollups.hourly_overview(
        *(rollups.drop_expired_buckets(df, as_of) for df in partials)
    )


def merge_views_into_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert view counts into the captured view rollup and report each key as inserted, updated or unchanged."""
    store = _store_with_rollups(spark, data_dir, output, VIEW_ROLLUP)
    merge_into_rollup(
        store, VIEW_ROLLUP, views_per_minute(spark, data_dir), Load("view_events")
    )
    previous = read_table(spark, data_dir, "view_partials").withColumnRenamed(
        "view_count", "previous_count"
    )
    outcome = """CASE
        WHEN count(previous_count) = 0 THEN 'inserted'
        WHEN sum(view_count) = sum(previous_count) THEN 'unchanged'
        ELSE 'updated'
    END AS outcome"""
    return (
        union_all([previous, store.read(VIEW_ROLLUP)])
        .groupBy(*VIEW_ROLLUP.keys)
        .agg(
            *exprs(
                "coalesce(sum(previous_count), 0) AS previous_count",
                "sum(view_count) AS view_count",
                outcome,
            )
        )
    )


def compact_and_expire_rollups(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Compact the three captured rollups to one row per key and drop expired buckets."""
    store = _store_with_rollups(spark, data_dir, output, *ROLLUPS)
    compact_rollups(store, as_of)
    return read_raw_rollups(store)


def rebuild_rollups_from_facts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: datetime = TODAY + timedelta(hours=6),
    end: datetime = TODAY + timedelta(hours=10),
) -> DataFrame:
    """Rebuild a time range of the captured rollups from the fact tables and return the per-minute overview."""
    store = _store_with_rollups(spark, data_dir, output, *ROLLUPS)
    rebuild_rollups(store, start, end, read_facts(spark, data_dir))
    return (
        rollups.minute_overview(*map(store.read, ROLLUPS))
        .filter("greatest(view_count, click_count, purchase_count, revenue_cents) > 0")
        .selectExpr(
            "minute_start",
            f"{in_time_range('minute_start', start, end)} AS rebuilt",
            "* EXCEPT (minute_start)",
        )
    )


def _store_with_rollups(
    spark: SparkSession, data_dir: str, output: str | None, *tables: Table
) -> Store:
    """Idempotently load the captured partial aggregates for the given rollups and return the store."""
    store = output_store(spark, output)
    changes = [
        Change(table, read_table(spark, data_dir, CAPTURED_ROLLUPS[table]))
        for table in tables
    ]
    store.commit(changes, Load("+".join(CAPTURED_ROLLUPS[table] for table in tables)))
    return store
