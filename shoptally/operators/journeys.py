"""Shopper journey analytics: funnels, attribution, session summaries and retention."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from shoptally.events import LINE_REVENUE, EventKind
from shoptally.functions.ids import known
from shoptally.functions.sql import exprs, text
from shoptally.functions.times import DAY, slot, utc_date
from shoptally.operators.relational import (
    VALUES_PER_CHUNK,
    lookup,
    over,
    union_all,
    with_running_total,
)

_SESSION_PRODUCT_KEYS = ["session_id", "product_id"]


def union_facts(facts: Mapping[EventKind, DataFrame]) -> DataFrame:
    """Union all fact tables and add a ``kind`` column. Spark prunes unused columns."""
    return union_all(
        df.selectExpr(f"{text(kind.name)} AS kind", "*") for kind, df in facts.items()
    )


def product_funnel(
    views: DataFrame, clicks: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Count the sessions that viewed, then clicked, then purchased each product."""
    views_and_purchases = union_all(
        [
            views.selectExpr(*_SESSION_PRODUCT_KEYS, "event_time AS viewed_at"),
            purchases.selectExpr(*_SESSION_PRODUCT_KEYS, "event_time AS bought_at"),
        ]
    )
    session_products = (
        views_and_purchases.filter(known(*_SESSION_PRODUCT_KEYS))
        .groupBy(*_SESSION_PRODUCT_KEYS)
        .agg(*exprs("min(viewed_at) AS viewed_at", "max(bought_at) AS bought_at"))
        .filter("viewed_at IS NOT NULL")
    )
    # Deduplicate clicks to one row per second to bound the join fan-out, even for hot keys.
    click_times = (
        clicks.filter(known(*_SESSION_PRODUCT_KEYS))
        .select(*_SESSION_PRODUCT_KEYS, "event_time")
        .distinct()
    )
    return (
        session_products.join(click_times, _SESSION_PRODUCT_KEYS, "left")
        .groupBy(*_SESSION_PRODUCT_KEYS, "bought_at")
        .agg(
            *exprs(
                "min(event_time) FILTER (WHERE event_time >= viewed_at) AS clicked_at"
            )
        )
        .groupBy("product_id")
        .agg(
            *exprs(
                "count(*) AS viewed_sessions",
                "count(clicked_at) AS clicked_sessions",
                "count_if(bought_at >= clicked_at) AS purchased_sessions",
            )
        )
        .selectExpr("*", "purchased_sessions / viewed_sessions AS conversion")
    )


def last_click_attribution(
    purchases: DataFrame, clicks: DataFrame, lookback_seconds: int = DAY
) -> DataFrame:
    """Attribute each purchase line to the buyer's latest click on the product within the lookback window, if any.

    This is an as-of join. Both sides are reduced to one row per user, product and second, then merged
    in time order within lookback-sized buckets, which avoids a many-to-many join.
    """
    join_keys = ["user_id", "product_id"]
    bucket_expr = slot("event_time", lookback_seconds)
    click_struct = (
        "struct(event_time AS click_time, list_position, source, category) AS click"
    )
    events = (
        union_all(
            [
                clicks.selectExpr(*join_keys, "event_time", click_struct),
                purchases.select(*join_keys, "event_time"),
            ]
        )
        .filter(known(*join_keys))
        .groupBy(*join_keys, "event_time")
        .agg(*exprs("min(click) AS click", "any(click IS NULL) AS bought"))
        .selectExpr(
            "*",
            f"explode(IF(click IS NULL, array({bucket_expr}), array({bucket_expr}, {bucket_expr} + 1))) AS block",
        )
    )
    last_click_expr = (
        f"last(click, true) {over([*join_keys, 'block'], 'event_time', running=True)}"
    )
    attributions = (
        events.selectExpr("* EXCEPT (click)", f"{last_click_expr} AS click")
        .filter(f"bought AND block = {bucket_expr}")
        .filter(
            f"unix_seconds(event_time) - unix_seconds(click.click_time) <= {lookback_seconds}"
        )
    )
    return lookup(
        purchases, attributions, [*join_keys, "event_time"], "left"
    ).selectExpr(
        "order_id",
        *join_keys,
        "event_time AS purchase_time",
        "currency",
        f"{LINE_REVENUE} AS revenue_cents",
        *(
            f"click.{column}"
            for column in ("click_time", "source", "list_position", "category")
        ),
    )


def session_summary(facts: Mapping[EventKind, DataFrame]) -> DataFrame:
    """Summarise each session: start and end, user and event counts, time on page, revenue, entry and exit product."""
    view_filter = "FILTER (WHERE kind = 'view')"
    return (
        union_facts(facts)
        .filter(known("session_id"))
        .groupBy("session_id")
        .agg(
            *exprs(
                "min(event_time) AS started_at",
                "max(event_time) AS ended_at",
                f"count(DISTINCT IF({known('user_id')}, user_id, NULL)) AS user_count",
                *(
                    f"count_if(kind = '{kind}') AS {kind}_count"
                    for kind in ("view", "click", "purchase")
                ),
                "coalesce(sum(duration_ms), 0) AS view_ms",
                f"coalesce(sum({LINE_REVENUE}), 0) AS revenue_cents",
                f"(min(struct(unix_seconds(event_time), product_id)) {view_filter}).product_id AS entry_product",
                f"(min(struct(-unix_seconds(event_time), product_id)) {view_filter}).product_id AS exit_product",
            )
        )
    )


def click_position_conversion(clicks: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute each category's click distribution and same-session conversion rate by list position."""
    last_purchases = (
        purchases.filter(known(*_SESSION_PRODUCT_KEYS))
        .groupBy(*_SESSION_PRODUCT_KEYS)
        .agg(*exprs("max(event_time) AS bought_at"))
    )
    position_counts = (
        lookup(clicks, last_purchases, _SESSION_PRODUCT_KEYS, "left")
        .groupBy("category", "list_position")
        .agg(
            *exprs(
                "count(*) AS click_count",
                "count_if(bought_at >= event_time) AS converted_count",
            )
        )
    )
    chunk_expr = f"list_position DIV {VALUES_PER_CHUNK}"
    return with_running_total(
        position_counts, ["category"], "list_position", chunk_expr, "click_count"
    ).selectExpr(
        "* EXCEPT (running_total, grand_total)",
        "converted_count / click_count AS conversion",
        "running_total / grand_total AS cumulative_share",
    )


def retention_cohorts(facts: Mapping[EventKind, DataFrame]) -> DataFrame:
    """Compute daily retention for user cohorts defined by first active day."""
    return (
        union_facts(facts)
        .filter(known("user_id"))
        .selectExpr("user_id", f"{utc_date('event_time')} AS active_day")
        .distinct()
        .selectExpr("active_day", f"min(active_day) {over(['user_id'])} AS cohort_day")
        .groupBy(*exprs("cohort_day", "datediff(active_day, cohort_day) AS day_offset"))
        .agg(*exprs("count(*) AS active_users"))
        .selectExpr("*", f"max(active_users) {over(['cohort_day'])} AS cohort_users")
        .selectExpr("*", "active_users / cohort_users AS retention")
    )
