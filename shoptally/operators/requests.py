"""Strict single-pass validation of posted JSON events, using only built-in expressions.

Most bodies take the *fast path*: they contain exactly the expected fields, in order, without escapes.
One anchored regex per kind both validates such a body and extracts its values.

The rest fall back to ``from_json``, which is too permissive on its own: it treats ``5`` and ``"5"`` alike
and ignores trailing text. Every scalar is therefore first rewritten as a string tagged with its JSON
type, ``"abc"`` as ``"|abc"`` and ``12`` as ``"12|"``. The body is then parsed as a map, which preserves
duplicate keys, and must be followed directly by an untagged sentinel object that it cannot itself contain.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.events import (
    EVENT_COLUMNS,
    ID_COLUMNS,
    KINDS,
    METADATA_FIELDS,
    EventKind,
    Field,
)
from shoptally.functions.ids import CANONICAL_ID, canonical_id
from shoptally.functions.sql import map_lookup, matches, is_in, pushdown_barrier, text
from shoptally.functions.times import (
    timestamp_from_parts,
    rfc3339_nanos,
    rfc3339_seconds,
)

_WHITESPACE = r"[ \t\r\n]*"

# JSON string and number tokens. To avoid rescanning, unterminated strings also match and numbers match only
# from their first digit. A number used as an object key is not rewritten, so it remains a parse error.
_STRING_TOKEN = r'"((?:[^"\\]+|\\.)*+)"?'
_NUMBER_TOKEN = rf"(-?+(?:0|[1-9](?<![0-9].)[0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)(?!{_WHITESPACE}:)"
_SCALAR_TOKEN = rf"(?s){_STRING_TOKEN}|{_NUMBER_TOKEN}"

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'broken')"

# A lone surrogate has no UTF-8 encoding, so a string containing one cannot be stored. Its escape is moved to the
# start of the string, where it decodes to "?" in place of the type tag. This only matters for stored string fields.
_WELL_FORMED_TEXT = (
    r"""(?:[^"\\]+|\\u[dD][89abAB]\w\w\\u[dD][c-fC-F]\w\w|\\(?!u[dD][89a-fA-F]).)*+"""
)
_STRING_WITH_LONE_SURROGATE = (
    rf'(?s)"({_WELL_FORMED_TEXT})(\\u\w{{4}})?((?:[^"\\]+|\\.)*+"?)'
)
_UNICODE_ESCAPE = r"\u"

# Order of the values extracted by the fast path.
_FAST_PATH_COLUMNS = (
    *ID_COLUMNS,
    "timestamp",
    *(field.column for field in METADATA_FIELDS),
)


def check_requests(requests: DataFrame) -> DataFrame:
    """Validate each ``url_path`` and ``body``, adding ``kind``, ``reason``, ``faults`` and the event columns.

    ``reason`` is null for an accepted request. Otherwise it is the first match among
    ``unknown_path``, ``malformed``, ``bad_fields`` (listed in ``faults``) and ``overflow``.
    """
    input_columns = requests.columns
    has_top_level_duplicates = _has_duplicate_keys(
        "top",
        lambda kind: (*(field.name for field in kind.ids), "timestamp", "metadata"),
    )
    has_metadata_duplicates = _has_duplicate_keys(
        "metadata", lambda kind: (field.name for field in kind.metadata)
    )
    has_lone_surrogate = map_lookup(
        "kind", {kind.name: _has_lone_surrogate(kind) for kind in KINDS}
    )
    parsed = _with_json_members(requests).selectExpr(
        "*",
        *(f"{_string_member_expr('top', name)} AS sent_{name}" for name in ID_COLUMNS),
    )
    with_fields = parsed.selectExpr(
        *input_columns,
        "kind",
        f"plain IS NULL AND (top IS NULL OR {has_top_level_duplicates} OR {has_metadata_duplicates} OR {has_lone_surrogate} IS TRUE) AS malformed",
        "plain IS NOT NULL OR metadata IS NOT NULL AS has_metadata",
        f"coalesce({_fast_path_column_expr('timestamp')}, {_string_member_expr('top', 'timestamp')}) AS timestamp",
        *(
            _if_kind_has_column(
                name,
                f"coalesce({_fast_path_column_expr(name)}, {canonical_id(f'sent_{name}')})",
            )
            for name in ID_COLUMNS
        ),
        *(
            _if_kind_has_column(field.column, _metadata_value_expr(field))
            for field in METADATA_FIELDS
        ),
    )
    with_time_parts = with_fields.selectExpr(
        "*",
        f"{rfc3339_seconds('timestamp')} AS event_seconds",
        f"{rfc3339_nanos('timestamp')} AS event_nanos",
    )
    faults_expr = f"IF(malformed, NULL, nullif({map_lookup('kind', {kind.name: _invalid_fields_expr(kind) for kind in KINDS})}, ''))"
    reason_expr = """CASE
        WHEN kind IS NULL THEN 'unknown_path'
        WHEN malformed THEN 'malformed'
        WHEN faults IS NOT NULL THEN 'bad_fields'
        WHEN quantity IS NOT NULL AND try_multiply(quantity, price_cents) IS NULL THEN 'overflow'
    END"""
    validated = with_time_parts.withColumn("faults", F.expr(faults_expr))
    return validated.selectExpr(
        *input_columns,
        "kind",
        f"{pushdown_barrier(reason_expr)} AS reason",
        "faults",
        *EVENT_COLUMNS,
    )


def split_rejected(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split validated requests or decoded records into accepted and rejected rows."""
    return validated.filter("reason IS NULL"), validated.filter("reason IS NOT NULL")


def parse_requests(requests: DataFrame, kind: EventKind) -> DataFrame:
    """Parse the valid requests of one kind into typed events with canonical IDs and client-supplied timestamps."""
    accepted, _ = split_rejected(
        check_requests(requests.filter(f"url_path = {text(kind.url_path)}"))
    )
    events = accepted.withColumn(
        "event_time", F.expr(timestamp_from_parts("event_seconds", "event_nanos"))
    )
    return events.select("request_id", *kind.columns)


def _with_json_members(requests: DataFrame) -> DataFrame:
    """Add ``kind`` and either the fast-path array ``plain`` or the fallback maps ``top`` and ``metadata``.

    A map is null unless its JSON object is well formed.
    """
    fast_path_values = map_lookup(
        "kind", {kind.name: _fast_path_values_expr(kind) for kind in KINDS}
    )
    tagged_body = f"""regexp_replace(IF(plain IS NULL, body, NULL), {text(_SCALAR_TOKEN)}, '"$2|$1"')"""
    surrogate_flagged_body = (
        f"""regexp_replace(marked, {text(_STRING_WITH_LONE_SURROGATE)}, '"$2$1$3')"""
    )
    prepared_body = f"IF(contains(marked, {text(_UNICODE_ESCAPE)}), {surrogate_flagged_body}, marked)"
    wrapped_body = f"""concat('{{"items":[', {prepared_body}, ',{{"end":""}}]}}')"""
    is_single_object = """document.broken IS NULL
        AND size(document.items) = 2 AND map_contains_key(get(document.items, 1), 'end')"""
    column_exprs = {
        "kind": map_lookup(
            "url_path", {kind.url_path: text(kind.name) for kind in KINDS}
        ),
        "plain": f"""split(nullif({fast_path_values}, repeat('"', {len(_FAST_PATH_COLUMNS) - 1})), '"')""",
        "marked": tagged_body,
        "document": f"from_json({wrapped_body}, 'items array<map<string, string>>, broken string', {_STRICT_JSON_OPTIONS})",
        "top": f"IF(document IS NOT NULL AND {is_single_object}, get(document.items, 0), NULL)",
        "metadata": "from_json(IF(top['|metadata'] LIKE '{%', top['|metadata'], NULL), 'map<string, string>')",
    }
    for name, expression in column_exprs.items():
        requests = requests.withColumn(name, F.expr(expression))
    return requests


def _fast_path_values_expr(kind: EventKind) -> str:
    """Build SQL that extracts the fast-path values, delimited by double quotes, which no value can contain.

    A body that does not match the fast path yields only the delimiters.
    """
    string_pattern = r'"([^"\\\x00-\x1f]+)"'
    number_pattern = "(0|[1-9][0-9]*)"
    members = {field.number: (field.name, f'"({CANONICAL_ID})"') for field in kind.ids}
    members[kind.timestamp_number] = "timestamp", string_pattern
    top_level_patterns = dict(member for _, member in sorted(members.items()))
    metadata_pattern = _object_pattern(
        {
            field.name: number_pattern if field.is_number else string_pattern
            for field in kind.metadata
        }
    )
    pattern = rf"(?s)\A(?:{_WHITESPACE}{_object_pattern(top_level_patterns | {'metadata': metadata_pattern})}{_WHITESPACE}\z|.*)"
    captured_columns = [*top_level_patterns, *(field.column for field in kind.metadata)]
    replacement = '"'.join(
        f"${captured_columns.index(column) + 1}" if column in captured_columns else ""
        for column in _FAST_PATH_COLUMNS
    )
    return f"regexp_replace(body, {text(pattern)}, '{replacement}')"


def _object_pattern(members: Mapping[str, str]) -> str:
    pairs = (
        f'{_WHITESPACE}"{name}"{_WHITESPACE}:{_WHITESPACE}{value}{_WHITESPACE}'
        for name, value in members.items()
    )
    return rf"\{{{','.join(pairs)}\}}"


def _fast_path_column_expr(column: str) -> str:
    return f"plain[{_FAST_PATH_COLUMNS.index(column)}]"


def _string_member_expr(map_col: str, name: str) -> str:
    """Build SQL that returns the member's value if it is a non-empty JSON string, and null otherwise."""
    value_expr = f"{map_col}['|{name}']"
    return f"IF({value_expr} LIKE '|%' AND {value_expr} != '|', substr({value_expr}, 2), NULL)"


def _metadata_value_expr(field: Field) -> str:
    """Build SQL that returns a metadata field's value, or null if it is invalid.

    Strings must be non-empty. Numbers must be unquoted digits that fit in a bigint.
    """
    if not field.is_number:
        return f"coalesce({_fast_path_column_expr(field.column)}, {_string_member_expr('metadata', field.name)})"
    value_expr = f"metadata['|{field.name}']"
    digits_expr = f"IF({matches(value_expr, '[0-9]+[|]')}, substring_index({value_expr}, '|', 1), NULL)"
    return f"try_cast(coalesce({_fast_path_column_expr(field.column)}, {digits_expr}) AS bigint)"


def _if_kind_has_column(column: str, value_expr: str) -> str:
    """Build SQL that returns ``value_expr`` for kinds that define the column; other kinds ignore it and get null."""
    kind_names = [kind.name for kind in KINDS if column in kind.columns]
    return f"IF({is_in('kind', kind_names)}, {value_expr}, NULL) AS {column}"


def _has_duplicate_keys(
    map_col: str, get_field_names: Callable[[EventKind], Iterable[str]]
) -> str:
    """Build a predicate that checks whether any field expected for the kind appears more than once in the map."""
    keys_by_kind = {
        kind.name: f"array({', '.join(text(f'|{name}') for name in get_field_names(kind))})"
        for kind in KINDS
    }
    matched_keys = f"filter(map_keys({map_col}), name -> array_contains({map_lookup('kind', keys_by_kind)}, name))"
    return f"({map_col} IS NOT NULL AND size({matched_keys}) > size(array_distinct({matched_keys})))"


def _has_lone_surrogate(kind: EventKind) -> str:
    return " OR ".join(
        f"startswith(metadata['|{field.name}'], '?')"
        for field in kind.metadata
        if not field.is_number
    )


def _invalid_fields_expr(kind: EventKind) -> str:
    """Build SQL that returns the sorted, comma-separated names of the kind's invalid fields."""
    invalid_conditions = {
        "timestamp": "event_seconds IS NULL",
        "metadata": "NOT has_metadata",
        **{field.name: f"{field.column} IS NULL" for field in kind.ids},
        **{
            field.name: f"has_metadata AND {field.column} IS NULL"
            for field in kind.metadata
        },
    }
    name_exprs = (
        f"IF({condition}, '{name}', NULL)"
        for name, condition in sorted(invalid_conditions.items())
    )
    return f"concat_ws(',', {', '.join(name_exprs)})"
