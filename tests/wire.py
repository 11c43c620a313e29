"""Reference wire-format codec built on the protobuf package, used to independently verify the library's codec."""

from __future__ import annotations

from functools import cache

from google.protobuf import descriptor_pb2, descriptor_pool, message_factory
from google.protobuf.message import DecodeError
from google.protobuf.unknown_fields import UnknownFieldSet

from shoptally.events import EVENT_COLUMNS, EventKind

_TYPES = descriptor_pb2.FieldDescriptorProto


@cache
def message_class(kind: EventKind) -> type:
    schema = descriptor_pb2.FileDescriptorProto(
        name=f"{kind.name}.proto", syntax="proto3"
    )
    time, metadata, event = (
        schema.message_type.add(name=name) for name in ("Time", "Metadata", "Event")
    )
    time.field.add(name="seconds", number=1, type=_TYPES.TYPE_INT64)
    time.field.add(name="nanos", number=2, type=_TYPES.TYPE_INT32)
    for message, fields in ((metadata, kind.metadata), (event, kind.ids)):
        for field in fields:
            field_type = _TYPES.TYPE_UINT64 if field.is_number else _TYPES.TYPE_STRING
            message.field.add(name=field.column, number=field.number, type=field_type)
    event.field.add(
        name="time",
        number=kind.timestamp_number,
        type=_TYPES.TYPE_MESSAGE,
        type_name=".Time",
    )
    event.field.add(
        name="metadata",
        number=kind.metadata_number,
        type=_TYPES.TYPE_MESSAGE,
        type_name=".Metadata",
    )
    pool = descriptor_pool.DescriptorPool()
    pool.Add(schema)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName("Event"))


def encode(kind: EventKind, values: dict, seconds: int, nanos: int) -> bytes:
    return message_class(kind)(
        time={"seconds": seconds, "nanos": nanos},
        metadata={field.column: values[field.column] for field in kind.metadata},
        **{field.column: values[field.column] for field in kind.ids},
    ).SerializeToString()


def decode(kind: EventKind, payload: bytes) -> dict | None:
    """Decode a payload into event columns, or return None if it is corrupt.

    The protobuf package treats a field with the wrong wire type as unknown, so unknown fields are checked too.
    """
    try:
        event = message_class(kind).FromString(payload)
    except DecodeError:
        return None
    for message in (event, event.time, event.metadata):
        if any(
            field.field_number in message.DESCRIPTOR.fields_by_number
            for field in UnknownFieldSet(message)
        ):
            return None
    columns = dict.fromkeys(EVENT_COLUMNS) | {
        field.column: getattr(event, field.column) for field in kind.ids
    }
    if event.HasField("time"):
        columns |= {
            "event_seconds": event.time.seconds,
            "event_nanos": event.time.nanos,
        }
    if event.HasField("metadata"):
        columns |= {
            field.column: getattr(event.metadata, field.column)
            for field in kind.metadata
        }
    return columns
