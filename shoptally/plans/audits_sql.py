"""DuckDB reference queries for the audit jobs."""

from shoptally.plans.intake_sql import STORED_REQUESTS
from shoptally.plans.log_sql import STORED_RECORDS
from shoptally.plans.tables_sql import EVENTS, NIL, day_key

_EVENT_KEYS = "kind, user_id, product_id, session_id, event_time"

DELIVERY_LOSS_AUDIT = f"""
WITH stages AS (
    SELECT {_EVENT_KEYS}, 1 AS stage FROM {STORED_REQUESTS}
    UNION ALL SELECT {_EVENT_KEYS}, 2 FROM {STORED_RECORDS}
    UNION ALL SELECT {_EVENT_KEYS}, 3 FROM {EVENTS}
), counts AS (
    SELECT {_EVENT_KEYS},
        count(*) FILTER (stage = 1) AS a, count(*) FILTER (stage = 2) AS b, count(*) FILTER (stage = 3) AS c
    FROM stages GROUP BY ALL
)
SELECT kind, {day_key("event_time")} AS day_key,
    sum(a)::BIGINT AS accepted_count, sum(b)::BIGINT AS logged_count, sum(c)::BIGINT AS stored_count,
    sum(greatest(a - b, 0))::BIGINT AS lost_before_log, sum(greatest(b - c, 0))::BIGINT AS lost_before_store,
    sum(greatest(b - a, 0))::BIGINT AS logged_without_request, sum(greatest(c - b, 0))::BIGINT AS stored_without_record
FROM counts GROUP BY ALL
"""

LOG_PARTITION_AUDIT = """
WITH steps AS (
    SELECT *, lag(record_offset) OVER log AS offset_before, lag(record_time) OVER log AS time_before
    FROM topic_records WINDOW log AS (PARTITION BY topic, partition_no ORDER BY record_offset)
)
SELECT topic, partition_no, count(*) AS record_count, count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share,
    min(record_offset) AS first_offset, max(record_offset) AS last_offset,
    count(*) FILTER (record_offset > offset_before + 1) AS gap_count,
    coalesce(sum(record_offset - offset_before - 1), 0)::BIGINT AS missing_offsets,
    count(*) - count(payload) AS null_payloads, coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
    count(*) FILTER (record_time < time_before) AS out_of_order_count
FROM steps GROUP BY topic, partition_no
"""

RESENT_EVENT_AUDIT = f"""
WITH sent AS (
    SELECT * EXCLUDE (stored_at), count(*) AS copies, date_diff('second', min(stored_at), max(stored_at)) AS gap
    FROM {EVENTS} GROUP BY ALL
)
SELECT kind, {day_key("event_time")} AS day_key, sum(copies)::BIGINT AS row_count, count(*) AS event_count,
    count(*) FILTER (copies > 1) AS resent_events, max(copies) AS max_copies, max(gap) AS max_resend_gap_s,
    coalesce(sum((copies - 1) * quantity * price_cents), 0)::BIGINT AS surplus_revenue_cents
FROM sent GROUP BY ALL
"""

FACT_QUALITY_PROFILE = f"""
SELECT kind, stored_at::DATE AS stored_day, count(*) AS row_count, count(*) FILTER (NOT dated) AS epoch_time,
    count(*) FILTER (dated AND delay < 0) AS ahead, count(*) FILTER (dated AND delay BETWEEN 0 AND 59) AS on_time,
    count(*) FILTER (dated AND delay BETWEEN 60 AND 86400) AS late,
    count(*) FILTER (dated AND delay > 86400) AS past_retention,
    count(*) FILTER ({NIL} IN (user_id, product_id, session_id, order_id)) AS nil_id,
    count(*) FILTER ('' IN (source, referrer, category, currency, payment_method)) AS empty_text
FROM (SELECT *, epoch_us(event_time) <> 0 AS dated, date_diff('second', event_time, stored_at) AS delay FROM {EVENTS})
GROUP BY ALL
"""
