"""Day-ahead forecast of hourly views per client type."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from shoptally.functions.times import (
    HOUR,
    as_utc,
    epoch_seconds,
    interval_start,
    in_time_range,
)
from shoptally.operators.relational import over
from shoptally.operators.traffic import hourly_series

# Traffic bursts are capped at this many Poisson standard deviations above the median for that hour of day.
BURST_DEVIATIONS = 3

# View count at which a source's own hour-of-day profile has the same weight as the global profile.
PROFILE_PRIOR_VIEWS = 500


def forecast_hourly_views(
    views: DataFrame, day: datetime, history_days: int
) -> DataFrame:
    """Forecast hourly views for a UTC day from the preceding days, alongside actual and previous-day views.

    The model is a daily level times an hour-of-day profile, fitted after capping bursts such as
    crawler traffic. Profiles of low-volume sources are shrunk towards the global profile.
    """
    start = as_utc(day).replace(hour=0, minute=0, second=0, microsecond=0)
    time_range = start - timedelta(days=history_days), start + timedelta(days=1)
    capped_views = f"least(views, median + {BURST_DEVIATIONS} * sqrt(median + 1))"
    fitted = (
        hourly_series(
            views.filter(in_time_range("event_time", *time_range)), *time_range
        )
        .selectExpr("*", "explode(sequence(0, 23)) AS hour")
        .selectExpr(
            "source",
            "hour",
            f"hourly[{24 * history_days} + hour] AS actual_views",
            f"transform(sequence(0, {history_days - 1}), day -> hourly[24 * day + hour]) AS history",
        )
        .selectExpr("*", f"sort_array(history)[{history_days // 2}] AS median")
        .selectExpr(
            "*", f"aggregate(history, 0D, (sum, views) -> sum + {capped_views}) AS own"
        )
        .selectExpr("*", f"sum(own) {over(['hour'])} AS common")
        .selectExpr("*", f"sum(own) {over(['source'])} AS evidence")
        .filter("evidence > 0")
    )
    prior = f"{PROFILE_PRIOR_VIEWS} * common / sum(common) {over(['source'])}"
    return fitted.selectExpr(
        "source",
        f"{interval_start(f'{epoch_seconds(start) // HOUR} + hour', HOUR)} AS hour_start",
        "actual_views",
        "element_at(history, -1) AS previous_day_views",
        f"evidence / {history_days} * (own + {prior}) / (evidence + {PROFILE_PRIOR_VIEWS}) AS forecast_views",
    )
