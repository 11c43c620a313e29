"""Jobs that rank products."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shoptally.events import VIEW
from shoptally.models.automation import automation_scores, exclude_automated_users
from shoptally.operators import rankings
from shoptally.operators.ranking_calls import (
    build_ranking_responses,
    validate_ranking_calls,
    render_response,
)
from shoptally.operators.rollups import drop_expired_buckets
from shoptally.plans.defaults import AS_OF, LEADERBOARD_SIZE, output_store, run_folder
from shoptally.sources.store import Table
from shoptally.sources.tables import read_facts, read_table, read_tables

SERVING_TABLE = Table(
    "top_products",
    {
        "period_hours": "int",
        "place": "int",
        "product_id": "string",
        "view_count": "bigint",
        "period_views": "bigint",
    },
)


def top_products(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limit: int = LEADERBOARD_SIZE,
    period: str = "1h",
    metric: str = "views",
    as_of: datetime | None = AS_OF,
) -> DataFrame:
    """Export the most-viewed products in a trailing period as a JSON response and read it back."""
    leaderboard = rankings.top_products(
        read_table(spark, data_dir, "view_partials"), limit, period, metric, as_of
    )
    output_dir = run_folder(spark, output)
    render_response(leaderboard).write.text(output_dir)
    explode_expr = "posexplode(from_json(value, 'array<struct<product_id string, count bigint>>')) AS (position, entry)"
    entries = spark.read.text(output_dir).selectExpr(explode_expr)
    return entries.selectExpr(
        "position + 1 AS place", "entry.product_id", "entry.count AS view_count"
    )


def product_totals(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Sum views per product over the rollup's retention period, with no top-N limit."""
    return rankings.product_totals(
        drop_expired_buckets(read_table(spark, data_dir, "view_partials"), as_of)
    )


def top_products_without_crawlers(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the most-viewed products in the last 24 hours, excluding views from automated visitors."""
    facts = read_facts(spark, data_dir)
    views = exclude_automated_users(facts[VIEW], automation_scores(facts))
    return rankings.top_products_by_metric(
        {VIEW: views}, LEADERBOARD_SIZE, 24, as_of
    ).selectExpr("place", "product_id", "total AS view_count")


def validate_ranking_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The checked arguments and the cutoff of every logged top-products call."""
    return validate_ranking_calls(read_table(spark, data_dir, "ranking_requests"))


def answer_ranking_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the status and response of every logged top-products call as JSON lines."""
    responses = build_ranking_responses(
        *read_tables(spark, data_dir, "ranking_requests", "view_partials")
    )
    output_dir = run_folder(spark, output)
    responses.write.json(output_dir)
    return spark.read.schema(responses.schema).json(output_dir)


def top_products_all_periods(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Overwrite the serving table with the top 100 products for each period from 1 to 24 hours."""
    store = output_store(spark, output)
    store.replace(
        SERVING_TABLE,
        rankings.all_leaderboards(read_table(spark, data_dir, "view_partials"), as_of),
    )
    return store.read(SERVING_TABLE)


def top_products_by_metric(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the top products by views, clicks, purchases and revenue over the last 24 hours."""
    return rankings.top_products_by_metric(
        read_facts(spark, data_dir), LEADERBOARD_SIZE, 24, as_of
    )


def top_products_hourly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly snapshots of the 24-hour leaderboard, including each product's previous rank."""
    return rankings.leaderboard_history(
        read_table(spark, data_dir, "view_events"), LEADERBOARD_SIZE, 24
    )


def top_products_per_category(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the most-viewed products per category over the last 24 hours."""
    views, clicks = read_tables(spark, data_dir, "view_events", "click_events")
    return rankings.top_products_per_category(
        views, clicks, LEADERBOARD_SIZE, 24, as_of
    )


def trending_products(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the products with the largest hour-over-hour increase in views for the last full hour."""
    return rankings.trending_products(
        read_table(spark, data_dir, "view_partials"), LEADERBOARD_SIZE, as_of
    )
