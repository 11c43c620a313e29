"""Identity resolution: group the user ids that belong to the same visitor."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import count

from pyspark.sql import DataFrame

from shoptally.events import EventKind
from shoptally.functions.ids import known
from shoptally.functions.sql import exprs
from shoptally.operators.journeys import union_facts
from shoptally.operators.relational import lookup
from shoptally.session import checkpoint_iteration, materialize


def linked_user_groups(facts: Mapping[EventKind, DataFrame]) -> DataFrame:
    """Group users transitively connected by shared sessions, using the smallest user id as the group id."""
    user_sessions = materialize(
        union_facts(facts)
        .filter(known("user_id"))
        .select("user_id", "session_id")
        .distinct()
    )
    shared_sessions = (
        user_sessions.filter(known("session_id"))
        .groupBy("session_id")
        .agg(*exprs("min(user_id) AS first_user", "count(*) AS users"))
        .filter("users > 1")
    )
    # Linking each user to the session's smallest user id gives the same components as linking all pairs.
    edges = lookup(user_sessions, shared_sessions, ["session_id"]).selectExpr(
        "user_id AS node", "first_user AS neighbour"
    )
    components = connected_components(edges).withColumnRenamed("node", "user_id")
    groups = components.groupBy("component").agg(
        *exprs("min(user_id) AS group_id", "count(*) AS group_size")
    )
    linked_users = lookup(components, groups, ["component"])
    return (
        user_sessions.select("user_id")
        .distinct()
        .join(linked_users, "user_id", "left")
        .selectExpr(
            "user_id",
            "coalesce(group_id, user_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each ``node`` that has a ``neighbour`` other than itself.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node into
    the one with the lowest hash among itself and its neighbours. This removes a constant fraction of
    the nodes regardless of topology, so even a long chain converges in O(log n) iterations.
    Odd iterations consider only the neighbours, which contracts all the leaves of a star at once.
    """
    mappings = []
    for iteration in count():
        symmetric_edges = edges.selectExpr(
            "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
        )
        edges = checkpoint_iteration(
            symmetric_edges.filter("node != neighbour").distinct(), iteration
        )
        if edges.isEmpty():
            break
        node_rank, neighbour_rank = (
            f"named_struct('rank', xxhash64({iteration}, {column}), 'node', {column})"
            for column in ("node", "neighbour")
        )
        candidate_expr = (
            neighbour_rank if iteration % 2 else f"least({node_rank}, {neighbour_rank})"
        )
        mapping = edges.groupBy("node").agg(
            *exprs(f"min({candidate_expr}).node AS component")
        )
        mappings.append(mapping)
        for _ in range(2):
            edges = lookup(edges, mapping, ["node"]).selectExpr(
                "neighbour AS node", "component AS neighbour"
            )
    labels = (
        mappings.pop()
        if mappings
        else edges.withColumnRenamed("neighbour", "component")
    )
    for mapping in reversed(mappings):
        parent_labels = labels.selectExpr(
            "node AS component", "component AS merged_into"
        )
        labels = lookup(mapping, parent_labels, ["component"], "left")
        labels = labels.selectExpr(
            "node", "coalesce(merged_into, component) AS component"
        )
    return materialize(labels)
