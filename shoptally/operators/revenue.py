"""Order and revenue aggregations over purchase lines. Amounts are integer cents, never summed across currencies."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoptally.events import LINE_REVENUE, PURCHASE
from shoptally.functions.ids import known
from shoptally.functions.sql import exprs
from shoptally.functions.times import day_key


def order_totals(purchases: DataFrame) -> DataFrame:
    """Total deduplicated lines per order and currency, separately reporting what duplicates add to the rollup."""
    deduplicated_lines = (
        purchases.filter(known("order_id"))
        .groupBy(*PURCHASE.columns)
        .agg(*exprs("count(*) AS copies"))
    )
    return deduplicated_lines.groupBy("order_id", "currency").agg(
        *exprs(
            "min(event_time) AS placed_at",
            "count(*) AS line_count",
            "count(DISTINCT product_id) AS product_count",
            "sum(quantity) AS units",
            f"sum({LINE_REVENUE}) AS order_cents",
            f"sum({LINE_REVENUE} * (copies - 1)) AS resent_cents",
        )
    )


def revenue_by_currency(purchases: DataFrame) -> DataFrame:
    """Aggregate lines, units, revenue, orders and buyers by currency, day and payment method; null marks a subtotal."""
    lines = purchases.selectExpr(
        *PURCHASE.columns, f"{day_key('event_time')} AS day_key"
    )
    grouping_sets = [
        ["currency", *dimensions]
        for dimensions in (
            [],
            ["day_key"],
            ["payment_method"],
            ["day_key", "payment_method"],
        )
    ]
    return lines.groupingSets(grouping_sets, *grouping_sets[-1]).agg(
        *exprs(
            "count(*) AS line_count",
            "sum(quantity) AS units",
            f"sum({LINE_REVENUE}) AS revenue_cents",
            f"count(DISTINCT IF({known('order_id')}, order_id, NULL)) AS order_count",
            f"count(DISTINCT IF({known('user_id')}, user_id, NULL)) AS buyer_count",
        )
    )
