"""Item co-occurrence in large groups, counted and pruned within tasks to avoid shuffling the expanded pairs."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from shoptally.functions.sql import exprs
from shoptally.operators.relational import lookup, union_all
from shoptally.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIRS_PER_TILE = 2**22

_PAIRS_PER_STRIP = 2**20


def count_overlaps(
    items: DataFrame,
    others: DataFrame,
    asked: DataFrame,
    at_least: int = 1,
    near_best: int | None = None,
    pairs_per_tile: int = PAIRS_PER_TILE,
) -> DataFrame:
    """Compute the exact ``overlap`` (number of shared groups) of co-occurring ``item`` and ``other`` pairs.

    ``items`` and ``others`` must have one row per ``group`` membership. A pair is returned if it is in ``asked`` or
    its overlap reaches ``at_least``. If ``near_best`` is set, a pair not in ``asked`` may be pruned when that many
    pairs of the same item exceed its overlap by more than the item's ``slack``, an extra column of ``items``.

    Both sides are hash-partitioned into blocks, and each pair of blocks forms a tile. A row is sent only to tiles
    where its group has a match on the opposite side, so it is replicated once per block rather than once per match.
    """
    items = materialize(
        items.selectExpr("item", "group", "slack" if near_best else "0 AS slack")
    )
    others = materialize(others.select("other", "group"))
    memberships = union_all([items, others])
    pairs_per_group = memberships.groupBy("group").agg(
        *exprs("double(count(item)) * count(other) AS pairs")
    )
    (total_pairs,) = pairs_per_group.selectExpr("zeroifnull(sum(pairs))").first()
    (matrix_size,) = memberships.selectExpr(
        "double(approx_count_distinct(item)) * approx_count_distinct(other)"
    ).first()
    num_blocks = math.isqrt(int(min(total_pairs, matrix_size)) // pairs_per_tile) + 1

    def block_expr(id_col: str) -> str:
        return f"int(pmod(xxhash64({id_col}), {num_blocks})) AS {id_col}_block"

    def replicate_to_tiles(
        df: DataFrame, id_col: str, opposite_df: DataFrame, opposite_id_col: str
    ) -> DataFrame:
        opposite_blocks = opposite_df.selectExpr(
            "group", block_expr(opposite_id_col)
        ).distinct()
        return lookup(
            df.selectExpr("*", block_expr(id_col)), opposite_blocks, ["group"]
        )

    def count_tile(tile: pa.Table) -> pa.Table:
        return _count_tile_overlaps(tile, at_least, near_best)

    tile_inputs = [
        replicate_to_tiles(items, "item", others, "other"),
        replicate_to_tiles(others, "other", items, "item"),
        asked.selectExpr("item", "other", block_expr("item"), block_expr("other")),
    ]
    by_tile = union_all(tile_inputs).groupBy("item_block", "other_block")
    return by_tile.applyInArrow(count_tile, "item string, other string, overlap bigint")


def _count_tile_overlaps(
    tile: pa.Table, at_least: int, near_best: int | None
) -> pa.Table:
    """Count overlaps within one tile, packing each pair's dictionary codes into a single int64.

    Each input row has a null in one of ``item``, ``other`` and ``group``, which identifies its source.
    """
    encoded = [
        pc.dictionary_encode(tile[name].combine_chunks())
        for name in ("item", "other", "group")
    ]
    item, other, group = (
        np.asarray(column.indices.fill_null(-1), np.int64) for column in encoded
    )
    requested_pairs = pa.array((item << 32 | other)[group < 0])
    slack = np.zeros(len(tile), np.int64)
    results = []
    slack[item[other < 0]] = tile["slack"].filter(other < 0)
    for batch in _iter_cooccurring_pairs(
        item[other < 0], group[other < 0], other[item < 0], group[item < 0]
    ):
        pairs, overlaps = np.unique(batch, return_counts=True)
        keep_mask = overlaps >= at_least
        if near_best:
            keep_mask &= (
                _count_higher_overlaps(
                    pairs >> 32, overlaps, overlaps + slack[pairs >> 32]
                )
                < near_best
            )
        results.append(
            np.stack([pairs, overlaps])[
                :, keep_mask | np.asarray(pc.is_in(pairs, requested_pairs))
            ]
        )
    pairs, overlaps = np.concatenate(results, axis=1)
    decoded = (
        column.dictionary.take(codes)
        for column, codes in zip(encoded, np.divmod(pairs, 2**32), strict=False)
    )
    return pa.table([*decoded, overlaps], ["item", "other", "overlap"])


def _iter_cooccurring_pairs(
    items: np.ndarray,
    item_groups: np.ndarray,
    others: np.ndarray,
    other_groups: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield each packed pair once per shared group, in bounded batches that keep an item's pairs together."""
    item_order = np.argsort(items)
    group_order = np.argsort(other_groups)
    items = items[item_order]
    others = others[group_order]
    starts, ends = (
        np.searchsorted(other_groups[group_order], item_groups[item_order], side)
        for side in ("left", "right")
    )
    batch_ids = (np.cumsum(ends - starts) // _PAIRS_PER_STRIP)[
        np.searchsorted(items, items)
    ]
    for item_indices in np.split(
        np.arange(len(items)), np.flatnonzero(np.diff(batch_ids)) + 1
    ):
        match_counts = ends[item_indices] - starts[item_indices]
        other_indices = np.repeat(
            ends[item_indices] - np.cumsum(match_counts), match_counts
        ) + np.arange(match_counts.sum())
        yield np.repeat(items[item_indices] << 32, match_counts) | others[other_indices]


def _count_higher_overlaps(
    items: np.ndarray, overlaps: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """For each pair, count the pairs of the same item whose overlap exceeds that pair's threshold."""
    sorted_keys = np.sort(items << 32 | overlaps)
    return np.searchsorted(sorted_keys, (items + 1) << 32) - np.searchsorted(
        sorted_keys, items << 32 | thresholds, side="right"
    )
