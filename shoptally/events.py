"""Schemas of the three shop event types, shared by JSON ingestion, the wire format and storage."""

from __future__ import annotations

from dataclasses import dataclass

LINE_REVENUE = "quantity * price_cents"


@dataclass(frozen=True)
class Field:
    """A scalar field with its protobuf field number, JSON name, SQL type and column name."""

    number: int
    name: str
    type: str = "string"
    stored_as: str | None = None

    @property
    def column(self) -> str:
        return self.stored_as or self.name

    @property
    def is_number(self) -> bool:
        return self.type == "bigint"


@dataclass(frozen=True)
class EventKind:
    """Schema of an event type: id fields, a nested timestamp and nested metadata.

    ``amount`` is the SQL expression summed as a control total in load reports.
    """

    name: str
    ids: tuple[Field, ...]
    timestamp_number: int
    metadata_number: int
    metadata: tuple[Field, ...]
    amount: str

    @property
    def url_path(self) -> str:
        return f"/api/v1/events/{self.name}"

    @property
    def topic(self) -> str:
        return f"events.{self.name}s"

    @property
    def fields(self) -> tuple[Field, ...]:
        return self.ids + self.metadata

    @property
    def columns(self) -> dict[str, str]:
        """Column names and types of a flattened event. Rows that match on all of them are duplicates."""
        return {
            **{field.column: field.type for field in self.ids},
            "event_time": "timestamp",
            **{field.column: field.type for field in self.metadata},
        }


# The JSON names and protobuf field numbers are the contract between producers and consumers.
CLICK = EventKind(
    name="click",
    ids=(Field(1, "user_id"), Field(2, "product_id"), Field(4, "session_id")),
    timestamp_number=3,
    metadata_number=5,
    metadata=(
        Field(1, "source"),
        Field(2, "position", "bigint", "list_position"),
        Field(3, "category"),
    ),
    amount="list_position",
)
VIEW = EventKind(
    name="view",
    ids=CLICK.ids,
    timestamp_number=3,
    metadata_number=5,
    metadata=(
        Field(1, "source"),
        Field(2, "duration_ms", "bigint"),
        Field(3, "referrer"),
    ),
    amount="duration_ms",
)
PURCHASE = EventKind(
    name="purchase",
    ids=(
        Field(1, "user_id"),
        Field(2, "product_id"),
        Field(3, "order_id"),
        Field(5, "session_id"),
    ),
    timestamp_number=4,
    metadata_number=6,
    metadata=(
        Field(1, "quantity", "bigint"),
        Field(2, "price_cents", "bigint"),
        Field(3, "currency"),
        Field(4, "payment_method"),
    ),
    amount=LINE_REVENUE,
)
KINDS = (CLICK, VIEW, PURCHASE)

ID_COLUMNS = tuple(field.column for field in PURCHASE.ids)
METADATA_FIELDS = tuple(
    dict.fromkeys(field for kind in KINDS for field in kind.metadata)
)

# Unified schema for batches of mixed event types; columns that don't apply to a type are null.
EVENT_COLUMNS = {
    **dict.fromkeys(ID_COLUMNS, "string"),
    "event_seconds": "bigint",
    "event_nanos": "int",
    **{field.column: field.type for field in METADATA_FIELDS},
}
