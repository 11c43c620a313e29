"""Brute-force pairwise comparison within groups, using tiles of bounded size and without emitting a row per pair.

A group's ``core`` members are already known to be linked to one another, so only pairs that include a non-core
(fringe) member need to be compared.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shoptally.llm.components import local_components

LinkPredicate = Callable[[pa.Table, pa.Table], np.ndarray]

_SIDES = {"core": "core", "fringe": "NOT core"}


def block_counts(block_fraction_expr: str) -> list[str]:
    """Build SQL aggregates for ``core_blocks`` and ``fringe_blocks`` from the fraction of a block each member uses."""
    return [
        f"int(ceil(sum(IF({condition}, {block_fraction_expr}, 0)))) AS {name}_blocks"
        for name, condition in _SIDES.items()
    ]


def compare_in_tiles(members: DataFrame, link_predicate: LinkPredicate) -> DataFrame:
    """Compare group members tile by tile, returning one row per linked ``node`` per tile.

    ``neighbour`` is the representative of the node's connected component within the tile, and ``links`` is the node's
    link count in that tile, with each link weighted by the other member's ``copies``.

    ``members`` must have ``group``, ``node``, ``copies``, ``core`` and the group's ``block_counts`` columns.
    ``link_predicate`` takes two blocks of members and returns a boolean matrix of linked pairs.
    """

    def compare_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        _, low, high = key
        left, right = (
            tile.filter(pc.equal(tile["block"], block_id)) for block_id in (low, high)
        )
        adjacency = link_predicate(left, right)
        blocks = [left] if low == high else [left, right]
        if low == high:
            np.fill_diagonal(adjacency, False)
        nodes = np.concatenate([block["node"] for block in blocks])
        link_counts = np.concatenate(
            [
                adjacency @ np.asarray(right["copies"]),
                np.asarray(left["copies"]) @ adjacency,
            ]
        )[: len(nodes)]
        rows, columns = np.nonzero(adjacency)
        roots = local_components(rows, columns + len(nodes) - len(right), len(nodes))
        return pa.table(
            {
                "node": nodes[link_counts > 0],
                "neighbour": nodes[roots[link_counts > 0]],
                "links": link_counts[link_counts > 0],
            }
        )

    block_expr = "int(IF(core, fringe_blocks + pmod(xxhash64(node), core_blocks), pmod(xxhash64(node), fringe_blocks)))"
    partner_blocks_expr = "sequence(0, fringe_blocks + IF(core, 0, core_blocks) - 1)"
    return (
        members.filter("fringe_blocks > 0")
        .selectExpr(
            "*", f"{block_expr} AS block", f"explode({partner_blocks_expr}) AS partner"
        )
        .selectExpr(
            "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
        )
        .drop("core", "core_blocks", "fringe_blocks", "partner")
        .groupBy("group", "low", "high")
        .applyInArrow(compare_tile, "node bigint, neighbour bigint, links bigint")
    )
