"""DuckDB reference queries for the topic log jobs.

Payloads are parsed as hex strings, one field per step of a recursive CTE. These queries do not support
deprecated Protobuf groups; the jobs' handling of them is tested separately.
"""

from shoptally.events import CLICK, EVENT_COLUMNS, KINDS, PURCHASE, VIEW, EventKind
from shoptally.plans.monitoring_sql import ticks_sql
from shoptally.plans.rankings_sql import place
from shoptally.plans.tables_sql import (
    MIDNIGHT,
    NIL,
    NOW,
    RECORDS,
    canonical_id,
    day_key,
    storage_time,
)

_POSITION_COLUMNS = "topic, partition_no, record_offset"
_VARINT_PATTERN = "^(?:[89A-F].){0,8}[0-7].|^(?:[89A-F].){9}0[01]"


def _decode_varint_expr(varint: str) -> str:
    shifted_bits = (
        f"(('0x' || {varint}[2 * i + 1:2 * i + 2])::INTEGER & 127)::HUGEINT << (7 * i)"
    )
    return f"list_sum([{shifted_bits} FOR i IN range(len({varint}) // 2)])"


def _fields(kind: EventKind) -> str:
    """Build SQL that extracts all payload fields for ``kind``; ``parent`` is the enclosing message's field number."""
    return f"""(
        WITH RECURSIVE walk(partition_no, record_offset, parent, path, rest, field) AS (
            SELECT partition_no, record_offset, 0::HUGEINT, [0], hex(payload),
                NULL::STRUCT(number HUGEINT, wire HUGEINT, value HUGEINT, bytes VARCHAR, sound BOOLEAN)
            FROM topic_records WHERE topic = '{kind.topic}' AND payload IS NOT NULL
            UNION ALL
            SELECT partition_no, record_offset, if(inside, number, parent),
                if(inside, [path[1] + 1, 0], path[:-2] || [path[-1] + 1]),
                if(NOT sound, '', if(inside, bytes, tail[size + 1:])),
                if(inside, NULL, (number, wire, value, bytes, sound))
            FROM (
                SELECT *, tail[:size] AS bytes,
                    (number BETWEEN 1 AND {2**29 - 1} AND size <= len(tail)) IS TRUE AS sound,
                    unnest(if(parent = 0 AND wire = 2 AND number IN ({kind.timestamp_number}, {kind.metadata_number}),
                        [false, true], [false])) AS inside
                FROM (
                    SELECT *, {_decode_varint_expr("operand")} AS value, rest[len(key) + len(operand) + 1:] AS tail,
                        try_cast(CASE wire WHEN 0 THEN 0 * value WHEN 1 THEN 16 WHEN 2 THEN 2 * value WHEN 5 THEN 8 END
                            AS INTEGER) AS size
                    FROM (
                        SELECT *, {_decode_varint_expr("key")} // 8 AS number, {_decode_varint_expr("key")} % 8 AS wire,
                            if(key[2] IN ('0', '2', '8', 'A'), regexp_extract(rest[len(key) + 1:], '{_VARINT_PATTERN}'), '')
                                AS operand
                        FROM (SELECT *, regexp_extract(rest, '{_VARINT_PATTERN}') AS key FROM walk WHERE rest <> '')
                    )
                )
            )
        )
        SELECT partition_no, record_offset, parent, path, field.*, try(decode(unhex(field.bytes))) AS content FROM walk
    )"""


def _decoded_records_sql(kind: EventKind) -> str:
    field_specs = [
        *((0, field.number, field.column, False) for field in kind.ids),
        (kind.timestamp_number, 1, "seconds", True),
        (kind.timestamp_number, 2, "nanos", True),
        *(
            (kind.metadata_number, field.number, field.column, field.is_number)
            for field in kind.metadata
        ),
    ]
    column_exprs = []
    corruption_checks = [
        "NOT sound",
        f"parent = 0 AND number IN ({kind.timestamp_number}, {kind.metadata_number}) AND wire <> 2",
    ]
    for parent_number, field_number, column, is_number in field_specs:
        field_filter = f"parent = {parent_number} AND number = {field_number}"
        value_column, default = ("value", "0") if is_number else ("content", "''")
        last_value_expr = f"coalesce(arg_max({value_column}, path) FILTER ({field_filter}), {default})"
        column_exprs.append(
            f"CASE WHEN bool_or(parent = {parent_number}) THEN {last_value_expr} END AS {column}"
        )
        corruption_checks.append(
            f"{field_filter} AND ({'wire <> 0' if is_number else 'wire <> 2 OR content IS NULL'})"
        )
    numeric_columns = ", ".join(
        field.column for field in kind.metadata if field.is_number
    )
    return f"""(
        SELECT *, '{kind.name}' AS kind,
            ((seconds + {2**63}) % {2**64} - {2**63})::BIGINT AS event_seconds,
            ((nanos + {2**31}) % {2**32} - {2**31})::INTEGER AS event_nanos,
            CASE WHEN corrupt THEN 'corrupt' WHEN greatest({numeric_columns}) >= {2**63} THEN 'overflow'
                WHEN {kind.amount} >= {2**63} THEN 'overflow' END AS reason
        FROM (
            SELECT '{kind.topic}' AS topic, partition_no, record_offset, {", ".join(column_exprs)},
                bool_or({" OR ".join(corruption_checks)}) AS corrupt
            FROM {_fields(kind)} GROUP BY partition_no, record_offset
        ) JOIN {RECORDS} USING ({_POSITION_COLUMNS})
    )"""


def _stored_records_sql(kind: EventKind) -> str:
    id_exprs = (
        f"coalesce({canonical_id(field.column)}, {NIL}) AS {field.column}"
        for field in kind.ids
    )
    metadata_exprs = (
        f"coalesce({field.column}::{field.type}, {0 if field.is_number else repr('')}) AS {field.column}"
        for field in kind.metadata
    )
    return f"""(
        SELECT *, {kind.amount} AS amount FROM (
            SELECT kind, {_POSITION_COLUMNS}, appended_at, {", ".join(id_exprs)},
                {storage_time("coalesce(event_seconds, 0)")} AS event_time, {", ".join(metadata_exprs)}
            FROM {_decoded_records_sql(kind)} WHERE reason IS NULL
        )
    )"""


def _flattened_records_sql(kind: EventKind, extra_columns: str = "") -> str:
    return f"SELECT partition_no, record_offset, {', '.join(kind.columns)}{extra_columns} FROM {_stored_records_sql(kind)}"


_DECODED_RECORDS = f"({' UNION ALL BY NAME '.join(map(_decoded_records_sql, KINDS))})"
_TOPICS = tuple(kind.topic for kind in KINDS)
_UNSIGNED_COLUMNS = ("list_position", "duration_ms", "quantity", "price_cents")

STORED_RECORDS = f"({' UNION ALL BY NAME '.join(map(_stored_records_sql, KINDS))})"

DECODE_TOPIC_RECORDS = f"""
SELECT * REPLACE ({", ".join(f"{column}::DECIMAL(20, 0) AS {column}" for column in _UNSIGNED_COLUMNS)})
FROM (SELECT {_POSITION_COLUMNS}, {", ".join(EVENT_COLUMNS)} FROM {_DECODED_RECORDS} WHERE corrupt IS NOT TRUE)
"""

DEAD_LETTER_RECORDS = f"""
SELECT {_POSITION_COLUMNS}, reason, octet_length(payload)::INTEGER AS payload_bytes, lower(hex(payload)) AS payload_hex
FROM {_DECODED_RECORDS} WHERE reason IS NOT NULL
"""

FLATTEN_VIEW_RECORDS = _flattened_records_sql(VIEW)
FLATTEN_CLICK_RECORDS = _flattened_records_sql(CLICK)
FLATTEN_PURCHASE_RECORDS = _flattened_records_sql(
    PURCHASE, ", amount AS line_revenue_cents"
)

CONSUME_TOPICS_TO_STORE = f"""
SELECT kind, {day_key("event_time")} AS day_key, count(*) AS fact_rows, sum(amount)::BIGINT AS amount,
    count(*) AS rollup_events, sum(quantity * price_cents)::BIGINT AS rollup_revenue_cents
FROM {STORED_RECORDS} GROUP BY ALL
"""

RESUME_CONSUMER_AFTER_STOP = f"""
SELECT topic, partition_no, count(*) FILTER (appended_at < {MIDNIGHT}) AS rows_first_run, count(*) AS rows_final,
    count(DISTINCT record_offset) AS distinct_offsets, max(record_offset) AS last_offset
FROM {STORED_RECORDS} GROUP BY ALL
"""

STREAM_TOPICS_FROM_LATEST = f"""
SELECT {_POSITION_COLUMNS}, record_time, lower(hex(record_key)) AS key_hex, octet_length(payload)::INTEGER AS payload_bytes
FROM {RECORDS} WHERE appended_at >= {MIDNIGHT} AND topic IN {_TOPICS}
"""

STREAM_VIEWS_PROCESSED_COUNTER = f"""
SELECT tick_time, count(appended_at) AS views_processed_total
FROM {ticks_sql(60)} LEFT JOIN {_stored_records_sql(VIEW)} ON appended_at <= tick_time GROUP BY tick_time
"""

STREAM_TOP_PRODUCTS = f"""
SELECT {place("count(*)")}, product_id, count(*) AS view_count
FROM {_stored_records_sql(VIEW)} WHERE date_trunc('minute', event_time) >= {NOW} - INTERVAL 24 HOUR
GROUP BY product_id QUALIFY place <= 20
"""

CONSUME_WITH_ROLLUP_UPKEEP = f"""
WITH kept AS (
    SELECT *, date_trunc('minute', event_time) AS minute_start FROM {STORED_RECORDS}
    WHERE minute_start >= (
        SELECT date_trunc('second', max(appended_at)) - INTERVAL 24 HOUR FROM {RECORDS} WHERE topic IN {_TOPICS}
    )
)
SELECT 'views_per_minute' AS rollup_name, minute_start, product_id, count(*) AS view_count
FROM kept WHERE kind = 'view' GROUP BY ALL
UNION ALL BY NAME
SELECT 'revenue_by_minute' AS rollup_name, minute_start, sum(amount)::BIGINT AS revenue_cents
FROM kept WHERE kind = 'purchase' AND amount > 0 GROUP BY ALL
UNION ALL BY NAME
SELECT 'conversions_per_minute' AS rollup_name, minute_start,
    count(list_position) AS click_count, count(order_id) AS purchase_count
FROM kept WHERE kind <> 'view' GROUP BY ALL
"""

DRAIN_BACKLOG_IN_BOUNDED_BATCHES = f"""
SELECT ((number + 999) // 1000)::INTEGER AS batch_no, topic, partition_no,
    min(record_offset) AS first_offset, max(record_offset) AS last_offset,
    count(*) AS record_count, count(kind) AS stored_count, min(total - number) AS lag_records
FROM (
    SELECT {_POSITION_COLUMNS}, row_number() OVER (PARTITION BY topic, partition_no ORDER BY record_offset) AS number,
        count(*) OVER (PARTITION BY topic, partition_no) AS total
    FROM topic_records WHERE topic IN {_TOPICS}
) LEFT JOIN {STORED_RECORDS} USING ({_POSITION_COLUMNS}) GROUP BY ALL
"""

# A one-minute window holds four samples spanning 45 seconds. The rate extrapolates back over the remaining
# 15 seconds, but not past the point where the counter would be 0.
TOPICS_TO_PROCESSED_RATE = f"""
SELECT 'worker' AS job, 'worker:9091' AS instance, tick_time, sample_value,
    (sample_value - opening + least((sample_value - opening) / 3, opening)) / 60 AS rate
FROM (
    SELECT tick_time, count(appended_at)::DOUBLE AS sample_value,
        count(appended_at) FILTER (appended_at <= tick_time - INTERVAL 45 SECOND) AS opening
    FROM {ticks_sql(60)} LEFT JOIN {_stored_records_sql(VIEW)} ON appended_at <= tick_time GROUP BY tick_time
)
"""
