"""Schemas and readers for the captured input tables. Each ``<folder>/<name>.parquet`` is a file or a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptally.events import KINDS, EventKind
from shoptally.functions.sql import ddl
from shoptally.session import configure
from shoptally.sources.files import file_stream

SCHEMAS = {
    "ingest_requests": "request_id bigint, received_at timestamp, url_path string, body string",
    "topic_records": (
        "topic string, partition_no int, record_offset bigint, record_key binary, payload binary, "
        "record_time timestamp, appended_at timestamp"
    ),
    **{
        f"{kind.name}_events": f"{ddl(kind.columns)}, stored_at timestamp"
        for kind in KINDS
    },
    **{
        f"gateway_{kind.name}s": f"{ddl(kind.columns)}, stored_at timestamp"
        for kind in KINDS
    },
    "visitor_reviews": "review_id bigint, user_id string, reviewed_at timestamp, looks_automated boolean",
    "view_partials": "minute_start timestamp, product_id string, view_count bigint",
    "revenue_partials": "minute_start timestamp, revenue_cents bigint",
    "conversion_partials": "minute_start timestamp, click_count bigint, purchase_count bigint",
    "ranking_requests": (
        "request_id bigint, requested_at timestamp, limit_text string, period_text string, metric_text string"
    ),
    "request_log": (
        "finished_at timestamp, job string, instance string, endpoint string, http_method string, status int, "
        "duration_s double"
    ),
    "metric_samples": (
        "metric string, job string, instance string, endpoint string, http_method string, status int, le string, "
        "scraped_at timestamp, sample_value double"
    ),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return (
        configure(spark).read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")
    )


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read the named input tables in the order given."""
    return [read_table(spark, folder, name) for name in names]


def read_facts(spark: SparkSession, folder: str) -> dict[EventKind, DataFrame]:
    """Read the click, view and purchase fact tables, keyed by event kind."""
    return {kind: read_table(spark, folder, f"{kind.name}_events") for kind in KINDS}


def read_facts_from_both_gateways(
    spark: SparkSession, folder: str
) -> dict[EventKind, DataFrame]:
    """Read each fact table and union it with the facts from the shop's second gateway."""
    facts = read_facts(spark, folder)
    return {
        kind: df.unionByName(read_table(spark, folder, f"gateway_{kind.name}s"))
        for kind, df in facts.items()
    }


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream an input table in place. The braces make the path a glob, which allows it to be a single file."""
    return file_stream(spark, SCHEMAS[name]).parquet(f"{folder}/{{{name}.parquet}}")
