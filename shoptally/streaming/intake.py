"""Ingest posted requests and publish them as log records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shoptally.functions.sql import ddl, text
from shoptally.operators.records import route_events
from shoptally.operators.requests import check_requests
from shoptally.sources.topics import FileLog, KafkaLog
from shoptally.streaming.batches import start_query

QUARANTINE_TOPIC = "requests.rejected"

_REJECTION_COLUMNS = dict.fromkeys(("url_path", "body", "reason", "faults"), "string")


def requests_to_records(requests: DataFrame) -> DataFrame:
    """Convert each request to a log record, using its ``request_id`` as the offset.

    A rejected request goes to the quarantine topic as JSON with its body and reason. Using the same log
    takes one pass and one commit, so published and quarantined requests always add up to the input.
    """
    routed = route_events(check_requests(requests), position="request_id")
    return routed.selectExpr(
        f"IF(reason IS NULL, topic, {text(QUARANTINE_TOPIC)}) AS topic",
        "partition_no",
        "record_offset",
        "record_key",
        f"IF(reason IS NULL, payload, binary(to_json(struct({', '.join(_REJECTION_COLUMNS)})))) AS payload",
        "IF(reason IS NULL, record_time, received_at) AS record_time",
    )


def publish_requests(
    requests: DataFrame,
    log: FileLog | KafkaLog,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Validate, encode and publish a stream of requests, without a shuffle."""
    return start_query(log.sink(requests_to_records(requests)), checkpoint, every)


def get_quarantined_requests(records: DataFrame) -> DataFrame:
    """Return a log's rejected requests as originally received, with ``reason`` and ``faults``."""
    rejections = records.filter(f"topic = {text(QUARANTINE_TOPIC)}").selectExpr(
        "*", f"from_json(string(payload), '{ddl(_REJECTION_COLUMNS)}') AS rejection"
    )
    return rejections.selectExpr(
        "record_offset AS request_id", "record_time AS received_at", "rejection.*"
    )
