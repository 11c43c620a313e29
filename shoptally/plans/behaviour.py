"""Reporting jobs for user behaviour, orders and traffic."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from shoptally.functions.times import as_utc
from shoptally.operators import identities, journeys, revenue, sketches, traffic
from shoptally.plans.defaults import AS_OF, output_store
from shoptally.sources.store import Table
from shoptally.sources.tables import read_facts, read_table, read_tables

HOURLY_USERS = Table(
    "hourly_users",
    {"hour_start": "timestamp", "event_count": "bigint", "users": "binary"},
)


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions at each stage of the ordered view, click and purchase funnel for each product."""
    return journeys.product_funnel(
        *read_tables(spark, data_dir, "view_events", "click_events", "purchase_events")
    )


def last_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase line to the buyer's latest click on that product in the preceding 24 hours."""
    return journeys.last_click_attribution(
        *read_tables(spark, data_dir, "purchase_events", "click_events")
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per session."""
    return journeys.session_summary(read_facts(spark, data_dir))


def click_position_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate clicks and conversions by category and listing position."""
    return journeys.click_position_conversion(
        *read_tables(spark, data_dir, "click_events", "purchase_events")
    )


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily user retention for cohorts defined by first-seen date."""
    return journeys.retention_cohorts(read_facts(spark, data_dir))


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve user identities by grouping user IDs that are connected through shared sessions."""
    return identities.linked_user_groups(read_facts(spark, data_dir))


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchase lines into orders, reporting revenue from duplicate lines separately."""
    return revenue.order_totals(read_table(spark, data_dir, "purchase_events"))


def revenue_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, orders and buyers per currency, by day and payment method with subtotals."""
    return revenue.revenue_by_currency(read_table(spark, data_dir, "purchase_events"))


def referrer_host_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views, sessions and converted sessions by referrer host."""
    return traffic.referrer_hosts(
        *read_tables(spark, data_dir, "view_events", "purchase_events")
    )


def view_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of time on page for each product."""
    return traffic.duration_percentiles(read_table(spark, data_dir, "view_events"))


def view_traffic_anomalies(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Detect view spikes and drops per client type, for complete hours of the ``as_of`` day and the previous seven."""
    end = as_utc(as_of).replace(minute=0, second=0, microsecond=0)
    start = end.replace(hour=0) - timedelta(days=7)
    return traffic.traffic_anomalies(
        read_table(spark, data_dir, "view_events"), start, end
    )


def approx_rolling_active_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store hourly user sketches and use them to estimate hourly and trailing 24-hour active users."""
    store = output_store(spark, output)
    store.replace(
        HOURLY_USERS, sketches.hourly_user_sketches(read_facts(spark, data_dir))
    )
    return sketches.rolling_active_users(store.read(HOURLY_USERS))
