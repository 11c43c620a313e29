"""Encode events as log records, route them to topics, and decode and flatten records into fact rows."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shoptally.events import (
    EVENT_COLUMNS,
    ID_COLUMNS,
    KINDS,
    METADATA_FIELDS,
    EventKind,
)
from shoptally.functions.ids import id_or_nil
from shoptally.functions.protobuf import (
    LENGTH_DELIMITED,
    delimited,
    number_field,
    short_delimited,
    tag,
    text_field,
)
from shoptally.functions.sql import map_lookup, ddl, is_in, text
from shoptally.functions.times import timestamp_from_parts, storage_time
from shoptally.operators import payloads

cloudpickle.register_pickle_by_value(payloads)

TOPIC_PARTITIONS = 3
NUMBER_COLUMNS = tuple(field.column for field in METADATA_FIELDS if field.is_number)


def encode_events(events: DataFrame) -> DataFrame:
    """Add ``payload``, each event serialized as the protobuf message for its ``kind``. IDs must be canonical."""
    columns_by_field = defaultdict(list)
    for field in METADATA_FIELDS:
        columns_by_field[field.number, field.type].append(field.column)
    # Fields with the same number and type share one encoding across kinds; at most one of their columns is non-null.
    value_exprs = (
        f"coalesce({', '.join(columns)}) AS {sql_type}_{number}"
        for (number, sql_type), columns in columns_by_field.items()
    )
    metadata_exprs = (
        (text_field if sql_type == "string" else number_field)(
            number, f"{sql_type}_{number}"
        )
        for number, sql_type in sorted(columns_by_field)
    )
    return (
        events.selectExpr("*", *value_exprs)
        .selectExpr(
            "*",
            f"concat({number_field(1, 'event_seconds')}, {number_field(2, 'bigint(event_nanos)')}) AS timestamp",
            f"concat({', '.join(metadata_exprs)}) AS metadata",
        )
        .selectExpr(
            "*",
            *(
                f"{short_delimited(column)} AS delimited_{column}"
                for column in (*ID_COLUMNS, "timestamp")
            ),
            f"{delimited('metadata')} AS delimited_metadata",
        )
        .selectExpr(
            *events.columns,
            f"{map_lookup('kind', {kind.name: _encode_message_expr(kind) for kind in KINDS})} AS payload",
        )
    )


def route_events(
    events: DataFrame, position: str, num_partitions: int = TOPIC_PARTITIONS
) -> DataFrame:
    """Encode events and add the log record columns: topic, partition, offset, key (user ID) and event time.

    ``position`` is a numeric SQL expression that is unique per event. Records are partitioned by its
    hash rather than by key, so a very active user does not cause partition skew.
    """
    return (
        encode_events(events)
        .withColumn("record_offset", F.expr(position))
        .selectExpr(
            "*",
            f"{map_lookup('kind', {kind.name: text(kind.topic) for kind in KINDS})} AS topic",
            f"int(pmod(xxhash64(record_offset), {num_partitions})) AS partition_no",
            "binary(user_id) AS record_key",
            f"{timestamp_from_parts('event_seconds', 'event_nanos')} AS record_time",
        )
    )


def facts_as_events(facts: DataFrame, kind: EventKind) -> DataFrame:
    """Convert fact rows to the schema that ``encode_events`` expects."""
    source_exprs = {
        **{field.column: field.column for field in kind.fields},
        "event_seconds": "unix_seconds(event_time)",
        "event_nanos": "0",
    }
    column_exprs = (
        f"{sql_type}({source_exprs.get(name, 'NULL')}) AS {name}"
        for name, sql_type in EVENT_COLUMNS.items()
    )
    return facts.selectExpr(f"{text(kind.name)} AS kind", *column_exprs)


def decode_records(records: DataFrame, kinds: Sequence[EventKind] = KINDS) -> DataFrame:
    """Decode non-null payloads on the given kinds' topics, adding ``kind``, ``reason`` and the raw event columns.

    ``reason`` is ``corrupt``, ``overflow`` if a numeric field or the line revenue exceeds a bigint, or
    null for a valid record. Numbers are read as signed 64-bit values, so 2^63 and above appear negative.
    """
    kind_expr = map_lookup("topic", {kind.topic: text(kind.name) for kind in kinds})
    reason_expr = f"""CASE
        WHEN user_id IS NULL THEN 'corrupt'
        WHEN least({", ".join(NUMBER_COLUMNS)}) < 0 THEN 'overflow'
        WHEN quantity IS NOT NULL AND try_multiply(quantity, price_cents) IS NULL THEN 'overflow'
    END"""
    topic_records = records.where(
        f"payload IS NOT NULL AND {is_in('topic', (kind.topic for kind in kinds))}"
    )
    # The generator blocks predicate pushdown, which would otherwise decode every payload again.
    decoded = topic_records.selectExpr("*", f"{kind_expr} AS kind").select(
        "*", F.inline(F.array(_decode_payload(kinds)))
    )
    return decoded.selectExpr("*", f"{reason_expr} AS reason")


def with_unsigned_numbers(decoded: DataFrame) -> DataFrame:
    """Convert the numeric columns of decoded records to decimals that cover the full unsigned 64-bit range."""
    unsigned_template = (
        "cast({0} + IF({0} < 0, 18446744073709551616, 0) AS decimal(20, 0))"
    )
    return decoded.withColumns(
        {column: F.expr(unsigned_template.format(column)) for column in NUMBER_COLUMNS}
    )


def with_canonical_ids(decoded: DataFrame) -> DataFrame:
    """Canonicalize the IDs of decoded records, replacing missing or invalid ones with the nil ID."""
    return decoded.withColumns(
        {column: F.expr(id_or_nil(column)) for column in ID_COLUMNS}
    )


def events_as_facts(events: DataFrame, kind: EventKind, *extra_exprs: str) -> DataFrame:
    """Flatten the valid events of one kind into fact rows, with ``extra_exprs`` as the leading columns.

    Timestamps are truncated to seconds. Missing values default to 0, an empty string or the epoch.
    """
    return events.where(f"kind = {text(kind.name)} AND reason IS NULL").selectExpr(
        *extra_exprs,
        *(field.column for field in kind.ids),
        f"{storage_time('coalesce(event_seconds, 0)')} AS event_time",
        *(
            f"coalesce({field.column}, {0 if field.is_number else text('')}) AS {field.column}"
            for field in kind.metadata
        ),
    )


def flatten_records(records: DataFrame, kind: EventKind) -> DataFrame:
    """Decode the valid records of one kind into fact rows, with partition and offset as the leading columns."""
    return events_as_facts(
        with_canonical_ids(decode_records(records, [kind])),
        kind,
        "partition_no",
        "record_offset",
    )


def records_as_facts(records: DataFrame, kind: EventKind) -> DataFrame:
    """Decode the valid records of one kind into its fact table schema, using the log append time as ``stored_at``."""
    return events_as_facts(
        with_canonical_ids(decode_records(records, [kind])),
        kind,
        "appended_at AS stored_at",
    )


def _encode_message_expr(kind: EventKind) -> str:
    columns_by_number = {field.number: field.column for field in kind.ids}
    columns_by_number |= {
        kind.timestamp_number: "timestamp",
        kind.metadata_number: "metadata",
    }
    field_exprs = (
        f"{tag(number, LENGTH_DELIMITED)}, delimited_{column}"
        for number, column in sorted(columns_by_number.items())
    )
    return f"concat({', '.join(field_exprs)})"


def _decode_payload(kinds: Sequence[EventKind]) -> Column:
    layouts = {
        kind.name: {
            **{field.number: (field.column, field.type) for field in kind.ids},
            kind.timestamp_number: {
                1: ("event_seconds", "bigint"),
                2: ("event_nanos", "int"),
            },
            kind.metadata_number: {
                field.number: (field.column, field.type) for field in kind.metadata
            },
        }
        for kind in kinds
    }
    schema = StructType.fromDDL(ddl(EVENT_COLUMNS))
    arrow_type = to_arrow_type(schema)

    def decode(kind: pa.Array, payload: pa.Array) -> pa.Array:
        return payloads.decode_batch(kind, payload, layouts, arrow_type)

    return F.arrow_udf(decode, schema)("kind", "payload")
