"""Data quality audits for lost, duplicate and late events and for values defaulted during ingestion."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from shoptally.events import LINE_REVENUE, PURCHASE, EventKind
from shoptally.functions.ids import known
from shoptally.functions.sql import exprs, text
from shoptally.functions.times import HOUR, MINUTE, day_key, storage_time, utc_date
from shoptally.operators.journeys import union_facts
from shoptally.operators.records import decode_records, with_canonical_ids
from shoptally.operators.relational import VALUES_PER_CHUNK, over, union_all
from shoptally.operators.requests import check_requests
from shoptally.operators.rollups import RETENTION_HOURS

_PARTITION = ("topic", "partition_no")


def delivery_losses(
    requests: DataFrame, records: DataFrame, facts: Mapping[EventKind, DataFrame]
) -> DataFrame:
    """Reconcile accepted requests, valid log records and stored facts per event kind and day.

    Events have no unique id, so stages are compared by row count per composite key of kind, ids and event second.
    """
    key_columns = ["kind", "user_id", "product_id", "session_id"]
    event_time_expr = f"{storage_time('coalesce(event_seconds, 0)')} AS event_time"
    accepted = check_requests(requests).filter("reason IS NULL")
    logged = with_canonical_ids(decode_records(records)).filter("reason IS NULL")
    stages = union_all(
        [
            accepted.selectExpr(*key_columns, event_time_expr, "true AS accepted"),
            logged.selectExpr(*key_columns, event_time_expr, "true AS logged"),
            union_facts(facts).selectExpr(*key_columns, "event_time", "true AS stored"),
        ]
    )
    return (
        stages.groupBy(*key_columns, "event_time")
        .agg(
            *exprs(
                "count(accepted) AS accepted",
                "count(logged) AS logged",
                "count(stored) AS stored",
            )
        )
        .groupBy(*exprs("kind", f"{day_key('event_time')} AS day_key"))
        .agg(
            *exprs(
                "sum(accepted) AS accepted_count",
                "sum(logged) AS logged_count",
                "sum(stored) AS stored_count",
                "sum(greatest(accepted - logged, 0)) AS lost_before_log",
                "sum(greatest(logged - stored, 0)) AS lost_before_store",
                "sum(greatest(logged - accepted, 0)) AS logged_without_request",
                "sum(greatest(stored - logged, 0)) AS stored_without_record",
            )
        )
    )


def log_partitions(records: DataFrame) -> DataFrame:
    """Report skew, offset gaps and out-of-order event times for each log partition.

    A topic has only a few partitions, so each is split into offset blocks for parallelism. Block
    boundaries are then checked using the per-block aggregates.
    """
    partition_window = over(_PARTITION, "block")
    blocks = _offset_blocks(records).selectExpr(
        "*",
        f"first_offset - lag(last_offset) {partition_window} > 1 AS after_gap",
        f"first_time < lag(last_time) {partition_window} AS out_of_order",
    )
    partitions = blocks.groupBy(*_PARTITION).agg(
        *exprs(
            "sum(records) AS record_count",
            "min(first_offset) AS first_offset",
            "max(last_offset) AS last_offset",
            "sum(gaps) + count_if(after_gap) AS gap_count",
            "max(last_offset) - min(first_offset) - sum(records) + 1 AS missing_offsets",
            "sum(null_payloads) AS null_payloads",
            "coalesce(sum(bytes), 0) AS payload_bytes",
            "sum(disorders) + count_if(out_of_order) AS out_of_order_count",
        )
    )
    return partitions.selectExpr(
        *_PARTITION,
        "record_count",
        f"record_count / sum(record_count) {over(['topic'])} AS topic_share",
        "* EXCEPT (topic, partition_no, record_count)",
    )


def resent_events(facts: Mapping[EventKind, DataFrame]) -> DataFrame:
    """Measure how much duplicate events inflate daily counts and revenue for each event kind."""
    events = union_all(
        fact_df.groupBy(*kind.columns)
        .agg(
            *exprs(
                "count(*) AS copies",
                "unix_seconds(max(stored_at)) - unix_seconds(min(stored_at)) AS gap",
            )
        )
        .selectExpr(
            f"{text(kind.name)} AS kind",
            f"{day_key('event_time')} AS day_key",
            "copies",
            "gap",
            f"(copies - 1) * {LINE_REVENUE if kind == PURCHASE else 0} AS surplus",
        )
        for kind, fact_df in facts.items()
    )
    return events.groupBy("kind", "day_key").agg(
        *exprs(
            "sum(copies) AS row_count",
            "count(*) AS event_count",
            "count_if(copies > 1) AS resent_events",
            "max(copies) AS max_copies",
            "max(gap) AS max_resend_gap_s",
            "sum(surplus) AS surplus_revenue_cents",
        )
    )


def fact_quality(facts: Mapping[EventKind, DataFrame]) -> DataFrame:
    """Count facts by ingestion delay and by presence of default values, per event kind and ingestion date."""
    retention_seconds = RETENTION_HOURS * HOUR
    flagged = union_all(
        fact_df.selectExpr(
            f"{text(kind.name)} AS kind",
            f"{utc_date('stored_at')} AS stored_day",
            "unix_seconds(stored_at) - nullif(unix_seconds(event_time), 0) AS delay",
            f"NOT {known(*(field.column for field in kind.ids))} AS has_nil_id",
            f"'' IN ({', '.join(field.column for field in kind.metadata if not field.is_number)}) AS has_empty_text",
        )
        for kind, fact_df in facts.items()
    )
    return flagged.groupBy("kind", "stored_day").agg(
        *exprs(
            "count(*) AS row_count",
            "count_if(delay IS NULL) AS epoch_time",
            "count_if(delay < 0) AS ahead",
            f"count_if(delay >= 0 AND delay < {MINUTE}) AS on_time",
            f"count_if(delay BETWEEN {MINUTE} AND {retention_seconds}) AS late",
            f"count_if(delay > {retention_seconds}) AS past_retention",
            "count_if(has_nil_id) AS nil_id",
            "count_if(has_empty_text) AS empty_text",
        )
    )


def _offset_blocks(records: DataFrame) -> DataFrame:
    """Aggregate records per offset block, with boundary offsets and times, gap counts and out-of-order counts."""
    block_window = over([*_PARTITION, "block"], "record_offset")
    return (
        records.selectExpr(
            *_PARTITION,
            "record_offset",
            "record_time",
            "octet_length(payload) AS bytes",
            f"record_offset DIV {VALUES_PER_CHUNK} AS block",
        )
        .selectExpr(
            "*",
            f"record_offset - lag(record_offset) {block_window} > 1 AS after_gap",
            f"record_time < lag(record_time) {block_window} AS out_of_order",
        )
        .groupBy(*_PARTITION, "block")
        .agg(
            *exprs(
                "count(*) AS records",
                "min(record_offset) AS first_offset",
                "max(record_offset) AS last_offset",
                "min_by(record_time, record_offset) AS first_time",
                "max_by(record_time, record_offset) AS last_time",
                "count_if(after_gap) AS gaps",
                "count_if(out_of_order) AS disorders",
                "count_if(bytes IS NULL) AS null_payloads",
                "sum(bytes) AS bytes",
            )
        )
    )
