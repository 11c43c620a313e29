"""DuckDB reference queries for the rule-based model jobs."""

from shoptally.models.automation import (
    AUTOMATED_SCORE,
    EVIDENCE_VIEWS,
    SHORT_VIEW_MS,
    SIGNAL_RANGES,
)
from shoptally.plans.tables_sql import EVENTS, NIL

_SCALED_FEATURES = ", ".join(
    f"({name} - {low}) / ({high} - {low})"
    for name, (low, high) in SIGNAL_RANGES.items()
)

AUTOMATED_VISITOR_SCORES = f"""
WITH measures AS (
    SELECT user_id, count(duration_ms) AS view_count, max(in_hour) AS peak_hourly_views,
        view_count / greatest(count(DISTINCT session_id) FILTER (kind = 'view'), 1) AS views_per_session,
        count(*) FILTER (duration_ms < {SHORT_VIEW_MS}) / greatest(view_count, 1) AS glance_share,
        (count(*) - view_count) / greatest(view_count, 1) AS actions_per_view
    FROM (
        SELECT *, count(duration_ms) OVER (PARTITION BY user_id, date_trunc('hour', event_time)) AS in_hour
        FROM {EVENTS} WHERE user_id <> {NIL}
    ) GROUP BY user_id
)
SELECT *,
    list_avg([least(greatest(sign, 0), 1) FOR sign IN [{_SCALED_FEATURES}]]) * view_count / (view_count + {EVIDENCE_VIEWS})
        AS score,
    score >= {AUTOMATED_SCORE} AS automated
FROM measures
"""
