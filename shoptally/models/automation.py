"""Rule-based detection of automated traffic, such as crawlers and view inflation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from shoptally.events import EventKind
from shoptally.functions.ids import known
from shoptally.functions.sql import exprs
from shoptally.functions.times import HOUR, slot
from shoptally.operators.journeys import union_facts
from shoptally.operators.relational import lookup, union_all

SHORT_VIEW_MS = 1000

# Each signal scales linearly from 0 to 1 as its metric goes from the first value to the second.
SIGNAL_RANGES = {
    "peak_hourly_views": (40, 150),
    "views_per_session": (20, 100),
    "glance_share": (0.3, 0.8),
    "actions_per_view": (0.1, 0.01),
}

# View count at which the signals get half weight.
EVIDENCE_VIEWS = 20
AUTOMATED_SCORE = 0.4


def automation_scores(facts: Mapping[EventKind, DataFrame]) -> DataFrame:
    """Return each known user's activity metrics, a ``score`` from 0 to 1 and an ``automated`` flag.

    The score is the mean of the signals, discounted for users with few views. A single signal, such as
    never clicking, is not enough to reach the threshold.
    """
    events = union_facts(facts).filter(known("user_id"))
    hourly_counts = events.groupBy(
        *exprs("user_id", f"{slot('event_time', HOUR)} AS hour")
    ).agg(
        *exprs(
            "count_if(kind = 'view') AS views",
            "count_if(kind != 'view') AS actions",
            f"count_if(duration_ms < {SHORT_VIEW_MS}) AS glances",
        )
    )
    sessions = events.filter("kind = 'view'").select("user_id", "session_id").distinct()
    user_metrics = (
        union_all([hourly_counts, sessions])
        .groupBy("user_id")
        .agg(
            *exprs(
                "sum(views) AS view_count",
                "max(views) AS peak_hourly_views",
                "sum(views) / greatest(count(session_id), 1) AS views_per_session",
                "sum(glances) / greatest(sum(views), 1) AS glance_share",
                "sum(actions) / greatest(sum(views), 1) AS actions_per_view",
            )
        )
    )
    signals = (
        f"greatest(0, least(1, ({name} - {low}D) / ({high}D - {low}D)))"
        for name, (low, high) in SIGNAL_RANGES.items()
    )
    score = f"({' + '.join(signals)}) / {len(SIGNAL_RANGES)} * view_count / (view_count + {EVIDENCE_VIEWS})"
    return user_metrics.selectExpr("*", f"{score} AS score").selectExpr(
        "*", f"score >= {AUTOMATED_SCORE} AS automated"
    )


def exclude_automated_users(events: DataFrame, scores: DataFrame) -> DataFrame:
    """Filter out events from users flagged as automated."""
    return lookup(
        events, scores.filter("automated").select("user_id"), ["user_id"], "anti"
    )
