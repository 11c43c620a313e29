"""Chosen Path candidate generation for a Jaccard similarity join (Christiani, Pagh and Sivertsen, 2018).

Each set is represented by a signature of MinHash tokens. Every repetition starts with all sets in one bucket. A
bucket is split by sampling a few signature positions and grouping sets by the tokens there; each split has two
branches, so a pair at the threshold collides in about one child bucket. Small buckets are compared by brute force,
as are those that splitting would not shrink because most sets are similar. Enough repetitions run to meet the recall.
"""

from __future__ import annotations

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoptally.functions.sql import exprs
from shoptally.llm.arrays import from_list_array, mix64, to_list_array
from shoptally.llm.runtime import save
from shoptally.llm.tiles import block_counts, compare_in_tiles
from shoptally.operators.relational import lookup, union_all

TOKENS = 128
SMALL_BUCKET = 250

_BRANCHES = 2
_DEPTH = 3
_MAX_RUNS = 1000
_MULTIPLIERS = mix64(np.arange(1, TOKENS + 1, dtype=np.uint64)).astype(np.uint32) | 1


def minhash_tokens(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compute the MinHash signature of each run of shingle hashes. Empty runs get an empty signature."""
    non_empty = np.diff(offsets) > 0
    values = shingles.astype(np.uint32) | 1
    starts = offsets[:-1][non_empty]
    minima = np.stack(
        [
            np.minimum.reduceat(values * multiplier, starts)
            for multiplier in _MULTIPLIERS
        ],
        axis=1,
    )
    return to_list_array(
        (minima >> 1).astype(np.int16).ravel(),
        np.append(0, np.cumsum(non_empty)) * TOKENS,
    )


def plan_runs(threshold: float, recall: float) -> tuple[int, int, int]:
    """Return the sample size per split, minimum token matches and repetitions to reach ``recall`` at ``threshold``."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
    sample_size = max(1, int(math.log(_BRANCHES) / -math.log(min(threshold, 0.9))))
    match_counts = np.arange(TOKENS + 1)
    pmf = np.array(
        [
            math.comb(TOKENS, n) * threshold**n * (1 - threshold) ** (TOKENS - n)
            for n in match_counts.tolist()
        ]
    )
    min_matches = int(np.searchsorted(np.cumsum(pmf), (1 - recall) / 10))
    collision_probs = np.ones(TOKENS + 1)
    for _ in range(_DEPTH):
        collision_probs = (
            1
            - (1 - collision_probs * (match_counts / TOKENS) ** sample_size)
            ** _BRANCHES
        )
    for repetitions in count(1):
        if (
            pmf[min_matches:] @ (1 - (1 - collision_probs[min_matches:]) ** repetitions)
            >= recall
        ):
            return sample_size, min_matches, repetitions
        if repetitions == _MAX_RUNS:
            raise ValueError("the threshold is too low for this recall")


def candidate_links(
    signatures: DataFrame, threshold: float, recall: float, block_rows: int
) -> DataFrame:
    """Return (``node``, ``neighbour``) edges that connect all candidate pairs, directly or transitively.

    ``signatures`` has ``node`` and ``tokens``. Only path hashes are shuffled for all nodes; tokens join on collisions.
    """
    sample_size, min_matches, repetitions = plan_runs(threshold, recall)
    signatures = signatures.select("node", "tokens")
    frontier = signatures.selectExpr(
        "*", f"explode(sequence(1L, {repetitions}L)) AS group"
    )
    leaves = []
    for depth in range(1, _DEPTH + 1):
        frontier = _split_buckets(
            frontier, signatures, sample_size, min_matches, block_rows
        )
        is_leaf = f"size <= {min(SMALL_BUCKET, block_rows)} OR 2 * core_size > size OR {depth} = {_DEPTH}"
        leaves.append(frontier.filter(is_leaf))
        frontier = frontier.filter(f"NOT ({is_leaf})")
        if frontier.isEmpty():
            break

    def are_similar(left: pa.Table, right: pa.Table) -> np.ndarray:
        left_tokens, right_tokens = (
            from_list_array(side["tokens"])[0].reshape(-1, TOKENS)
            for side in (left, right)
        )
        chunks = np.array_split(left_tokens, len(left_tokens) // 32 + 1)
        return (
            np.concatenate(
                [(chunk[:, None] == right_tokens).sum(2, np.uint8) for chunk in chunks]
            )
            >= min_matches
        )

    members = union_all(leaves)
    edges = compare_in_tiles(
        members.drop("pivot", "size", "core_size").selectExpr("*", "1L AS copies"),
        are_similar,
    )
    return (
        members.filter("core")
        .selectExpr("node", "pivot AS neighbour")
        .unionByName(edges.drop("links"))
    )


def _split_buckets(
    frontier: DataFrame,
    signatures: DataFrame,
    sample_size: int,
    min_matches: int,
    block_rows: int,
) -> DataFrame:
    """Return the members of the next level's buckets, flagging those similar to the bucket's ``pivot`` as ``core``."""

    def hash_path(branch: int) -> str:
        tokens = (
            f"tokens[int(pmod(xxhash64(group, {branch}, {i}), {TOKENS}))]"
            for i in range(sample_size)
        )
        return f"xxhash64(group, {branch}, {', '.join(tokens)})"

    paths = frontier.selectExpr(
        "node",
        f"explode(array({', '.join(map(hash_path, range(_BRANCHES)))})) AS group",
    )
    pivots = (
        paths.groupBy("group")
        .agg(*exprs("count(*) AS size", "min(node) AS pivot"))
        .filter("size > 1")
        .join(signatures.selectExpr("node AS pivot", "tokens AS pivot_tokens"), "pivot")
    )
    core_expr = f"size(filter(tokens, (token, place) -> token = pivot_tokens[place])) >= {min_matches} AS core"
    collisions = lookup(paths, pivots, ["group"]).join(signatures, "node")
    members = save(
        collisions.selectExpr("group", "node", "pivot", "size", "tokens", core_expr),
        "buckets",
    )
    sizes = members.groupBy("group").agg(
        *exprs("count_if(core) AS core_size", *block_counts(f"1D / {block_rows}"))
    )
    return lookup(members, sizes, ["group"])
