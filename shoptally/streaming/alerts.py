"""Alerts for consecutive minutes in which an endpoint's error rate exceeds a threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shoptally.functions.sql import exprs
from shoptally.functions.times import MINUTE, day_keys, floor_time, slot
from shoptally.operators.relational import over, union_all
from shoptally.operators.rollups import sum_partials
from shoptally.sources.store import Change, Store, Table
from shoptally.sources.warehouse import (
    collect_days_around,
    collect_days_spanned,
    define_minute_rollup,
)
from shoptally.streaming.batches import commit_batches

_ENDPOINT_KEYS = ("job", "endpoint")

ENDPOINT_MINUTES = define_minute_rollup(
    "endpoint_minutes", _ENDPOINT_KEYS, ("request_count", "failed_count")
)
ALERTS = Table(
    "error_alerts",
    {
        **dict.fromkeys(_ENDPOINT_KEYS, "string"),
        "first_minute": "timestamp",
        "last_minute": "timestamp",
        "request_count": "bigint",
        "failed_count": "bigint",
    },
)


def raise_error_alerts(
    requests: DataFrame, store: Store, percent: int = 5, every: str | None = None
) -> StreamingQuery:
    """Maintain one alert per streak of minutes in which an endpoint's error rate exceeds ``percent``.

    Late requests may merge, split or retract alerts, so each batch recomputes the alerts that overlap
    its days. It uses per-minute aggregates, whose row count does not grow with traffic.
    """

    def build_changes(batch: DataFrame) -> list[Change]:
        batch_counts = batch.groupBy(*ENDPOINT_MINUTES.keys).agg(
            *exprs(
                "count(*) AS request_count", "count_if(status >= 500) AS failed_count"
            )
        )
        days = collect_days_around(batch, "minute_start", MINUTE)
        is_affected = f"arrays_overlap({day_keys('first_minute', 'last_minute')}, array({', '.join(map(str, days))}))"
        existing_alerts = store.read(ALERTS)
        days |= collect_days_spanned(
            existing_alerts.filter(is_affected), "first_minute", "last_minute"
        )
        partials = union_all(
            [
                store.read(ENDPOINT_MINUTES, store.folders(ENDPOINT_MINUTES, days)),
                batch_counts,
            ]
        )
        minute_counts = sum_partials(
            partials, ENDPOINT_MINUTES.keys, ENDPOINT_MINUTES.measures
        )
        alerts = union_all(
            [
                existing_alerts.filter(f"NOT {is_affected}"),
                _find_error_streaks(minute_counts, percent).filter(is_affected),
            ]
        )
        return [
            Change(ENDPOINT_MINUTES, batch_counts),
            Change(ALERTS, alerts, store.folders(ALERTS)),
        ]

    statuses = requests.selectExpr(
        f"{floor_time('finished_at', MINUTE)} AS minute_start",
        *_ENDPOINT_KEYS,
        "status",
    )
    return commit_batches(statuses, store, "alerts", build_changes, every)


def _find_error_streaks(minute_counts: DataFrame, percent: int) -> DataFrame:
    streak_id = f"{slot('minute_start', MINUTE)} - row_number() {over(_ENDPOINT_KEYS, 'minute_start')}"
    return (
        minute_counts.filter(f"failed_count * 100 > request_count * {percent}")
        .selectExpr("*", f"{streak_id} AS run")
        .groupBy(*_ENDPOINT_KEYS, "run")
        .agg(
            *exprs(
                "min(minute_start) AS first_minute",
                "max(minute_start) AS last_minute",
                "sum(request_count) AS request_count",
                "sum(failed_count) AS failed_count",
            )
        )
    )
