"""DuckDB reference queries for the request ingestion jobs."""

from shoptally.events import CLICK, KINDS, PURCHASE, VIEW, EventKind
from shoptally.plans.rankings_sql import place
from shoptally.plans.tables_sql import (
    NOW,
    REQUESTS,
    canonical_id,
    day_key,
    storage_time,
)

_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PATTERN = rf"(\d\d\d\d-\d\d-\d\d)[Tt ]({_HOUR_MINUTE_PATTERN}:[0-5]\d)(?:\.(\d+))?(?:[Zz]|([+-])({_HOUR_MINUTE_PATTERN}))"

# DuckDB's JSON parser is lenient: it accepts trailing commas, NaN and Infinity, and parses -0 as 0.
_WITHOUT_STRINGS = r"""regexp_replace(body, '"(?:[^"\\]|\\.)*"', '""', 'g')"""
_NONSTANDARD_JSON_PATTERN = r"(?i),\s*[]}]|nan|inf"
_WITHOUT_NEGATIVE_ZERO = "replace(document, '-0', '-1')"


def _json_string_expr(path: str) -> str:
    return f"CASE WHEN json_type(document, '$.{path}') = 'VARCHAR' THEN nullif(document ->> '$.{path}', '') END"


def _json_number_expr(path: str) -> str:
    is_unsigned = f"json_type({_WITHOUT_NEGATIVE_ZERO}, '$.{path}') = 'UBIGINT'"
    return (
        f"CASE WHEN {is_unsigned} THEN try_cast(document ->> '$.{path}' AS BIGINT) END"
    )


def _has_duplicate_keys(path: str, key_names: list[str]) -> str:
    matching_keys = (
        f"[key FOR key IN json_keys(document, '{path}') IF key IN {key_names}]"
    )
    return f"len({matching_keys}) > list_unique({matching_keys})"


def _validated_requests_sql(kind: EventKind) -> str:
    id_exprs = (
        f"{canonical_id(_json_string_expr(field.name))} AS {field.column}"
        for field in kind.ids
    )
    metadata_exprs = (
        f"{(_json_number_expr if field.is_number else _json_string_expr)(f'metadata.{field.name}')} AS {field.column}"
        for field in kind.metadata
    )
    invalid_field_exprs = (
        f"CASE WHEN {field.column} IS NULL {'' if field in kind.ids else 'AND has_metadata'} THEN '{field.name}' END"
        for field in kind.fields
    )
    return f"""(
        WITH documents AS (
            SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\\s*[{{]')
                AND NOT regexp_matches({_WITHOUT_STRINGS}, '{_NONSTANDARD_JSON_PATTERN}') THEN body END AS document
            FROM {REQUESTS} WHERE url_path = '{kind.url_path}'
        ), fields AS MATERIALIZED (
            SELECT request_id, received_at, '{kind.name}' AS kind, {", ".join(id_exprs)}, {", ".join(metadata_exprs)},
                json_type(document, '$.metadata') IS NOT DISTINCT FROM 'OBJECT' AS has_metadata,
                regexp_extract({_json_string_expr("timestamp")}, '^{_TIMESTAMP_PATTERN}$', ['day', 'clock', 'fraction', 'sign', 'zone'])
                    AS sent,
                document IS NULL OR {_has_duplicate_keys("$", [*(field.name for field in kind.ids), "timestamp", "metadata"])}
                    OR {_has_duplicate_keys("$.metadata", [field.name for field in kind.metadata])} AS malformed
            FROM documents
        ), timed AS (
            SELECT *, epoch(try_cast(sent.day || ' ' || sent.clock AS TIMESTAMP))::BIGINT
                    - coalesce(epoch(try_cast(sent.zone || ':00' AS TIME))::BIGINT * (sent.sign || '1')::BIGINT, 0)
                    AS seconds,
                make_timestamp(seconds * 1000000 + rpad(sent.fraction, 6, '0')::BIGINT) AS event_time,
                CASE WHEN malformed IS NOT TRUE THEN list_aggregate(list_sort([
                    {", ".join(invalid_field_exprs)},
                    CASE WHEN seconds IS NULL THEN 'timestamp' END, CASE WHEN NOT has_metadata THEN 'metadata' END
                ]), 'string_agg') END AS faults
            FROM fields
        )
        SELECT *, 1::HUGEINT * {kind.amount} AS amount,
            CASE WHEN malformed THEN 'malformed' WHEN faults IS NOT NULL THEN 'bad_fields'
                WHEN amount > {2**63 - 1} THEN 'overflow' END AS reason
        FROM timed
    )"""


def _parsed_requests_sql(kind: EventKind) -> str:
    return f"SELECT request_id, {', '.join(kind.columns)} FROM {_validated_requests_sql(kind)} WHERE reason IS NULL"


_VALIDATED_REQUESTS = f"""(
    {" UNION ALL BY NAME ".join(map(_validated_requests_sql, KINDS))}
    UNION ALL BY NAME SELECT request_id, received_at, 'unknown_path' AS reason FROM {REQUESTS}
    WHERE url_path NOT IN {tuple(kind.url_path for kind in KINDS)}
)"""

STORED_REQUESTS = f"(SELECT * REPLACE ({storage_time('seconds')} AS event_time) FROM {_VALIDATED_REQUESTS} WHERE reason IS NULL)"

VALIDATE_REQUESTS = f"SELECT request_id, kind, reason IS NULL AS accepted, reason, faults FROM {_VALIDATED_REQUESTS}"

PARSE_CLICK_REQUESTS = _parsed_requests_sql(CLICK)
PARSE_VIEW_REQUESTS = _parsed_requests_sql(VIEW)
PARSE_PURCHASE_REQUESTS = _parsed_requests_sql(PURCHASE)

REQUESTS_TO_TOP_PRODUCTS = f"""
SELECT period_hours, {place("count(*)", "period_hours")}, product_id, count(*) AS view_count
FROM (VALUES (1), (2), (24)) AS periods(period_hours) JOIN {STORED_REQUESTS}
    ON kind = 'view' AND date_trunc('minute', event_time) >= {NOW} - to_hours(period_hours)
GROUP BY period_hours, product_id QUALIFY place <= 20
"""

BACKFILL_STORE_FROM_REQUESTS = f"""
SELECT kind AS destination, {day_key("event_time")} AS day_key,
    count(*) AS row_count, sum(amount)::BIGINT AS amount, count(*) AS rollup_events
FROM {STORED_REQUESTS} GROUP BY ALL
UNION ALL SELECT 'rejected', {day_key("received_at")}, count(*), NULL, NULL
FROM {_VALIDATED_REQUESTS} WHERE reason IS NOT NULL GROUP BY ALL
"""
