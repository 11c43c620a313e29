"""Archives of captured requests: JSON Lines with ``request_id``, ``received_at``, ``url_path`` and ``body``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptally.sources.files import file_stream
from shoptally.sources.tables import SCHEMAS


def write_archive(requests_df: DataFrame, path: str) -> None:
    """Append requests to an archive, preserving microsecond timestamp precision."""
    requests_df.write.json(
        path, mode="append", timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"
    )


def stream_archive(spark: SparkSession, path: str) -> DataFrame:
    """Stream archived requests. A corrupt record becomes a ``body`` with a null ``url_path``, so it is quarantined."""
    raw_df = file_stream(spark, f"{SCHEMAS['ingest_requests']}, damaged string").json(
        str(path), columnNameOfCorruptRecord="damaged", recursiveFileLookup=True
    )
    return raw_df.selectExpr(
        "request_id",
        "coalesce(received_at, timestamp_seconds(0)) AS received_at",
        "IF(damaged IS NULL, url_path, NULL) AS url_path",
        "coalesce(damaged, body) AS body",
    )
