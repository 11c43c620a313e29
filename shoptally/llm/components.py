"""Connected components of an edge list, computed by iteratively contracting task-sized partitions."""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoptally.functions.sql import exprs
from shoptally.llm.arrays import mix64
from shoptally.llm.runtime import prepare_workers, save
from shoptally.operators.relational import lookup

LINKS_PER_TASK = 1_000_000


def label_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each endpoint of the (``node``, ``neighbour``) edges with its component's smallest node as ``component``.

    Self-loops are ignored. Each iteration hash-partitions the edges, finds components per partition, and contracts each
    node into the node with the lowest random rank that any partition connects it to. This removes a constant fraction
    of the nodes regardless of graph topology. Iteration stops once the edges fit in a single partition.
    """
    prepare_workers(edges.sparkSession)
    levels = []
    for iteration in count():
        edges = save(
            edges.filter("node != neighbour").select("node", "neighbour").distinct(),
            "links",
        )
        num_edges = edges.count()
        levels.append(
            save(
                _elect_leaders(edges, iteration, num_edges // links_per_task + 1),
                "leaders",
            )
        )
        if num_edges < links_per_task:
            break
        for _ in range(2):
            edges = lookup(edges, levels[-1], ["node"]).selectExpr(
                "neighbour AS node", "component AS neighbour"
            )
    labels = levels.pop()
    for leaders in reversed(levels):
        parent_labels = labels.selectExpr(
            "node AS component", "component AS merged_into"
        )
        labels = lookup(leaders, parent_labels, ["component"], "left")
        labels = save(
            labels.selectExpr("node", "coalesce(merged_into, component) AS component"),
            "leaders",
        )
    min_nodes = labels.groupBy("component").agg(*exprs("min(node) AS smallest"))
    return lookup(labels, min_nodes, ["component"]).selectExpr(
        "node", "smallest AS component"
    )


def local_components(
    nodes: np.ndarray, neighbours: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest connected node for each node in ``range(num_nodes)``, using vectorized union-find."""
    roots = np.arange(num_nodes)
    while len(nodes):
        np.minimum.at(
            roots, np.maximum(nodes, neighbours), np.minimum(nodes, neighbours)
        )
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[nodes] != roots[neighbours]
        nodes = roots[nodes[unmerged]]
        neighbours = roots[neighbours[unmerged]]
    return roots


def _elect_leaders(edges: DataFrame, iteration: int, num_partitions: int) -> DataFrame:
    def find_local_leaders(partition: pa.Table) -> pa.Table:
        endpoints = np.concatenate([partition["node"], partition["neighbour"]])
        ranks = mix64(mix64(endpoints.view(np.uint64)) + iteration)
        ranks, first_indices, local_ids = np.unique(
            ranks, return_index=True, return_inverse=True
        )
        roots = local_components(*np.split(local_ids, 2), len(ranks))
        nodes = endpoints[first_indices]
        return pa.table(
            {
                "node": nodes,
                "leader": nodes[roots],
                "draw": (ranks[roots] - 2**63).view(np.int64),
            }
        )

    grouped_edges = edges.selectExpr(
        "*", f"pmod(xxhash64(node, neighbour), {num_partitions}) AS part"
    ).groupBy("part")
    candidates = grouped_edges.applyInArrow(
        find_local_leaders, "node bigint, leader bigint, draw bigint"
    )
    return candidates.groupBy("node").agg(*exprs("min_by(leader, draw) AS component"))
