"""DuckDB subqueries for the captured tables, using naive UTC timestamps to be independent of the session time zone."""

from shoptally.functions.ids import NIL_ID
from shoptally.plans.defaults import AS_OF


def _in_utc(table: str, *time_cols: str) -> str:
    return f"(SELECT * REPLACE ({', '.join(f'make_timestamp(epoch_us({c})) AS {c}' for c in time_cols)}) FROM {table})"


def day_key(timestamp: str) -> str:
    """Return SQL that converts a timestamp to an integer date key in yyyymmdd format."""
    return f"strftime({timestamp}, '%Y%m%d')::INTEGER"


def storage_time(epoch_seconds: str) -> str:
    """Return SQL that converts epoch seconds to a timestamp with unsigned 32-bit wraparound."""
    return f"make_timestamp(({epoch_seconds} & {2**32 - 1}) * 1000000)"


def canonical_id(value: str) -> str:
    """Return SQL that normalizes a UUID to lowercase hyphenated form, or yields null if it is invalid."""
    hyphenated_pattern = "[[:xdigit:]]{8}(-[[:xdigit:]]{4}){4}[[:xdigit:]]{8}"
    uuid_pattern = f"(urn:uuid:)?{hyphenated_pattern}|[{{]{hyphenated_pattern}[}}]|[[:xdigit:]]{{32}}"
    parsed = f"try_cast(replace({value}, 'urn:uuid:', '') AS UUID)::VARCHAR"
    return f"CASE WHEN regexp_full_match({value}, '{uuid_pattern}') THEN {parsed} END"


NIL = f"'{NIL_ID}'"
NOW = f"TIMESTAMP '{AS_OF:%Y-%m-%d %H:%M:%S}'"
MIDNIGHT = f"TIMESTAMP '{AS_OF:%Y-%m-%d} 00:00:00'"

REQUESTS = _in_utc("ingest_requests", "received_at")
RECORDS = _in_utc("topic_records", "record_time", "appended_at")
VIEWS = _in_utc("view_events", "event_time", "stored_at")
CLICKS = _in_utc("click_events", "event_time", "stored_at")
PURCHASES = _in_utc("purchase_events", "event_time", "stored_at")
GATEWAY_VIEWS = _in_utc("gateway_views", "event_time", "stored_at")
GATEWAY_CLICKS = _in_utc("gateway_clicks", "event_time", "stored_at")
GATEWAY_PURCHASES = _in_utc("gateway_purchases", "event_time", "stored_at")
VIEW_PARTIALS = _in_utc("view_partials", "minute_start")
REVENUE_PARTIALS = _in_utc("revenue_partials", "minute_start")
CONVERSION_PARTIALS = _in_utc("conversion_partials", "minute_start")
RANKING_CALLS = _in_utc("ranking_requests", "requested_at")
REQUEST_LOG = _in_utc("request_log", "finished_at")
SAMPLES = f"(SELECT DISTINCT * FROM {_in_utc('metric_samples', 'scraped_at')} WHERE sample_value IS NOT NULL)"

EVENTS = f"""(
    SELECT 'view' AS kind, duration_ms AS amount, * FROM {VIEWS}
    UNION ALL BY NAME SELECT 'click' AS kind, list_position AS amount, * FROM {CLICKS}
    UNION ALL BY NAME SELECT 'purchase' AS kind, quantity * price_cents AS amount, * FROM {PURCHASES}
)"""
