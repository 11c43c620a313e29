"""Jobs that validate, parse and ingest incoming requests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shoptally.events import CLICK, PURCHASE, VIEW
from shoptally.functions.sql import exprs
from shoptally.operators.rankings import top_products_per_period
from shoptally.operators.relational import union_all
from shoptally.operators.requests import check_requests, parse_requests
from shoptally.plans.defaults import AS_OF, LEADERBOARD_SIZE, output_folder, run_folder
from shoptally.plans.log import read_published_events
from shoptally.sources.archive import write_archive
from shoptally.sources.files import Folder
from shoptally.sources.tables import read_table, stream_table
from shoptally.sources.topics import FileLog
from shoptally.sources.warehouse import control_totals, open_warehouse, recent_views
from shoptally.streaming.backfill import REJECTED_REQUESTS, backfill
from shoptally.streaming.batches import checkpoint_of
from shoptally.streaming.intake import publish_requests
from shoptally.streaming.worker import WORKER, consume_records


def validate_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate requests, write them in one pass partitioned by ``accepted``, and return each request's result."""
    requests_df = _read_requests(spark, data_dir)
    validated_df = check_requests(requests_df).selectExpr(
        *requests_df.columns, "kind", "reason", "faults", "reason IS NULL AS accepted"
    )
    folder = run_folder(spark, output)
    validated_df.write.partitionBy("accepted").parquet(folder)
    return (
        spark.read.schema(validated_df.schema)
        .parquet(folder)
        .select("request_id", "kind", "accepted", "reason", "faults")
    )


def parse_click_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid click requests into typed events."""
    return parse_requests(_read_requests(spark, data_dir), CLICK)


def parse_view_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid view requests into typed events."""
    return parse_requests(_read_requests(spark, data_dir), VIEW)


def parse_purchase_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid purchase requests into typed events."""
    return parse_requests(_read_requests(spark, data_dir), PURCHASE)


def ingest_requests_to_topics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the request stream and return the published events."""
    log = _run_intake(spark, data_dir, output_folder(spark, output))
    return read_published_events(log, "record_offset AS request_id")


def requests_to_top_products(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Run the end-to-end pipeline (requests, log, store) and return the 1-, 2- and 24-hour leaderboards."""
    folder = output_folder(spark, output)
    store = open_warehouse(spark, f"{folder}/store")
    log = _run_intake(spark, data_dir, folder)
    consume_records(log.stream(checkpoint_of(store, WORKER)), store).awaitTermination()
    return top_products_per_period(
        recent_views(store, 24, as_of), LEADERBOARD_SIZE, [1, 2, 24], as_of
    )


def backfill_store_from_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive requests as JSON, backfill a store from the archive, and return daily loaded and rejected totals."""
    folder = Folder(spark, output_folder(spark, output))
    archive_path = f"{folder.path}/archive"
    if not folder.exists("archive/_SUCCESS"):
        write_archive(_read_requests(spark, data_dir), archive_path)
    store = open_warehouse(spark, f"{folder.path}/store")
    backfill(archive_path, store)
    loaded_totals_df = control_totals(store).selectExpr(
        "kind AS destination",
        "day_key",
        "fact_rows AS row_count",
        "amount",
        "rollup_events",
    )
    rejected_by_day = store.read(REJECTED_REQUESTS).groupBy("day_key")
    return union_all(
        [
            loaded_totals_df,
            rejected_by_day.agg(
                *exprs("'rejected' AS destination", "count(*) AS row_count")
            ),
        ]
    )


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ingest_requests")


def _run_intake(spark: SparkSession, data_dir: str, folder: str) -> FileLog:
    log = FileLog(spark, f"{folder}/log")
    requests_df = stream_table(spark, data_dir, "ingest_requests")
    publish_requests(requests_df, log, f"{folder}/intake").awaitTermination()
    return log
