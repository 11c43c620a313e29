"""UUID normalization."""

from shoptally.functions.sql import matches

NIL_ID = "00000000-0000-0000-0000-000000000000"
CANONICAL_ID = "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"

_UUID_PATTERN = (
    rf"(?:urn:uuid:)?(?i:{CANONICAL_ID})|(?i:\{{{CANONICAL_ID}\}}|[0-9a-f]{{32}})"
)


def canonical_id(value: str) -> str:
    """Normalize a hyphenated, braced, ``urn:uuid:`` or bare UUID to lowercase hyphenated form; null if invalid."""
    digits = f"translate(substring_index({value}, ':', -1), 'ABCDEF{{}}-', 'abcdef')"
    return f"""CASE
        WHEN {matches(value, CANONICAL_ID)} THEN {value}
        WHEN {matches(value, _UUID_PATTERN)} THEN regexp_replace({digits}, '^(.{{8}})(....)(....)(....)', '$1-$2-$3-$4-')
    END"""


def id_or_nil(value: str) -> str:
    """Normalize a UUID, falling back to the nil UUID if it is null or invalid."""
    return f"coalesce({canonical_id(value)}, '{NIL_ID}')"


def known(*ids: str) -> str:
    """Check that none of the ids is the nil UUID."""
    return "(" + " AND ".join(f"{value} != '{NIL_ID}'" for value in ids) + ")"
