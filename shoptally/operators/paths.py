"""Product transition graph built from shoppers' browsing paths."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoptally.functions.ids import known
from shoptally.functions.sql import exprs
from shoptally.functions.times import MINUTE, slot
from shoptally.operators.fixed_point import solve
from shoptally.operators.relational import (
    lookup,
    over,
    split_large_groups,
    union_all,
    with_previous,
)
from shoptally.session import materialize

# Sessions with more views than this are sorted in one-minute chunks instead of in a single task.
MAX_UNCHUNKED_VIEWS = 10_000


def browsing_steps(
    views: DataFrame, max_unchunked_views: int = MAX_UNCHUNKED_VIEWS
) -> DataFrame:
    """Sequence each session's views, adding ``previous_product_id`` and ``is_last``.

    Views in the same second are ordered by product id, and nil ids are dropped. Duplicate views are
    either adjacent or deduplicated, so they never add a transition between products.
    """
    order_by = "event_time, product_id"
    views = views.filter(known("session_id", "product_id")).select(
        "session_id", "product_id", "event_time"
    )
    regular_views, skewed_views = split_large_groups(
        views, "session_id", max_unchunked_views
    )
    window = over(["session_id"], order_by)
    steps = regular_views.selectExpr(
        "*",
        f"lag(product_id) {window} AS previous_product_id",
        f"lead(false, 1, true) {window} AS is_last",
    )
    if skewed_views is None:
        return steps
    deduplicated_views = skewed_views.select(*views.columns).distinct()
    minute_expr = slot("event_time", MINUTE)
    return union_all(
        [
            steps,
            with_previous(
                deduplicated_views,
                ["session_id"],
                order_by,
                minute_expr,
                ["product_id"],
            ),
        ]
    )


def product_transitions(views: DataFrame) -> DataFrame:
    """Count direct transitions from one product to another within sessions, as ``moves``."""
    return (
        browsing_steps(views)
        .filter("previous_product_id != product_id")
        .groupBy(
            *exprs("previous_product_id AS product_id", "product_id AS next_product_id")
        )
        .agg(*exprs("count(*) AS moves"))
    )


def product_neighbours(views: DataFrame) -> DataFrame:
    """Count consecutive views of two products in either order, returning each pair in both directions."""
    return symmetrize_transitions(product_transitions(views))


def symmetrize_transitions(transitions: DataFrame) -> DataFrame:
    """Sum the ``moves`` to and from each ``neighbour_id``, returning each pair in both directions."""
    stack_expr = "stack(2, product_id, next_product_id, next_product_id, product_id) AS (product_id, neighbour_id)"
    return (
        transitions.selectExpr(stack_expr, "moves")
        .groupBy("product_id", "neighbour_id")
        .agg(*exprs("sum(moves) AS moves"))
    )


def product_pagerank(
    views: DataFrame, damping: float = 0.85, tolerance: float = 2e-4
) -> DataFrame:
    """Compute the weighted PageRank of every viewed product. Scores sum to 1.

    Dangling nodes redistribute their score uniformly, just like teleportation. This only scales the
    solution, so their terms are omitted from the equations and the scores are normalised once at the end.
    """
    transitions = materialize(_count_outgoing_transitions(views))
    nodes = transitions.groupBy("product_id").agg(
        *exprs(
            "sum(IF(next_product_id IS NULL, 0, count)) AS out_weight", "1 AS constant"
        )
    )
    edges = lookup(
        transitions.filter("next_product_id IS NOT NULL"), nodes, ["product_id"]
    ).selectExpr(
        "product_id AS source",
        "next_product_id AS target",
        f"{damping}D * count / out_weight AS weight",
    )
    raw_scores = solve(nodes, "product_id", edges, tolerance)
    (total,) = raw_scores.selectExpr("coalesce(sum(value), 1)").first()
    return raw_scores.selectExpr(
        "product_id", "out_weight", f"value / {total!r}D AS score"
    )


def purchase_reach(
    views: DataFrame, purchases: DataFrame, tolerance: float = 1e-4
) -> DataFrame:
    """Compute the probability that a random walk from each product ends in a session with a purchase.

    The walk follows the observed transition frequencies. The relative error is at most ``tolerance``,
    and the probability is exactly 0 where no purchase is reachable.
    """
    transitions = materialize(_count_outgoing_transitions(views))
    converted_exits = lookup(
        transitions.filter("session_id IS NOT NULL"),
        purchases.select("session_id").distinct(),
        ["session_id"],
        "semi",
    )
    nodes = (
        union_all(
            [transitions, converted_exits.selectExpr("product_id", "count AS bought")]
        )
        .groupBy("product_id")
        .agg(
            *exprs(
                "sum(count) AS stop_count",
                "coalesce(sum(bought), 0) / sum(count) AS constant",
            )
        )
    )
    visit_counts = transitions.groupBy("product_id").agg(
        *exprs("sum(count) AS stop_count")
    )
    edges = lookup(
        transitions.filter("next_product_id IS NOT NULL"), visit_counts, ["product_id"]
    ).selectExpr(
        "next_product_id AS source",
        "product_id AS target",
        "count / stop_count AS weight",
    )
    return solve(nodes, "product_id", edges, tolerance).selectExpr(
        "product_id", "stop_count", "value AS probability"
    )


def _count_outgoing_transitions(views: DataFrame) -> DataFrame:
    """Count each product's transitions by ``next_product_id`` and its session exits by ``session_id``."""
    transition_expr = """stack(
        2,
        IF(previous_product_id != product_id, previous_product_id, NULL), product_id, NULL,
        IF(is_last, product_id, NULL), NULL, session_id
    ) AS (product_id, next_product_id, session_id)"""
    transitions = (
        browsing_steps(views)
        .selectExpr(transition_expr)
        .filter("product_id IS NOT NULL")
    )
    return transitions.groupBy(*transitions.columns).count()
