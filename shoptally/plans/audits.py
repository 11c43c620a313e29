"""Data quality and reconciliation jobs for the pipeline from requests to fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptally.operators import audits
from shoptally.sources.tables import read_facts, read_table


def delivery_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile accepted requests, the log and the fact tables, counting lost and extra events per kind and day."""
    requests = read_table(spark, data_dir, "ingest_requests")
    return audits.delivery_losses(
        requests,
        read_table(spark, data_dir, "topic_records"),
        read_facts(spark, data_dir),
    )


def log_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report skew, offset gaps and out-of-order event times for each log partition."""
    return audits.log_partitions(read_table(spark, data_dir, "topic_records"))


def resent_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate (re-sent) events inflate counts and revenue."""
    return audits.resent_events(read_facts(spark, data_dir))


def fact_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile fact rows by day, counting late arrivals, future timestamps and default values."""
    return audits.fact_quality(read_facts(spark, data_dir))
