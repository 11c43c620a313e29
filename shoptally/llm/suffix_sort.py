"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized with NumPy across all groups of a level.

Multikey quicksort orders suffixes up to a shallow depth. Groups that are still tied share long prefixes, on which
quicksort is slow, so each is sorted with a blind trie instead. A trie node stores only the depth at which its
suffixes first differ and branches on the byte at that depth. The leaves, from left to right, give the sort order.
"""

from __future__ import annotations

import numpy as np

from shoptally.llm.arrays import mix64, offsets_to_run_ids, run_offsets

SHALLOW_DEPTH = 16

_POWERS_OF_256 = np.array([256**power for power in range(8)], np.uint64)


def suffix_ranks(
    chunks: np.ndarray, starts: np.ndarray, bucket_offsets: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's rank in the suffix array, sorting each bucket independently by the first ``depth`` bytes.

    ``chunks`` is the text as returned by ``uint64_windows``, and every suffix must have at least ``depth`` bytes.
    Suffixes that are equal up to that depth share the lowest rank of their group.
    """
    ranks = bucket_offsets[offsets_to_run_ids(bucket_offsets)]
    shallow_depth = min(SHALLOW_DEPTH, depth - depth % 8)
    tied = (
        _multikey_quicksort(chunks, starts, ranks, shallow_depth)
        if shallow_depth
        else np.arange(len(starts))
    )
    _blind_trie_sort(chunks, starts, ranks, tied, shallow_depth, depth)
    return ranks


def _multikey_quicksort(
    chunks: np.ndarray, starts: np.ndarray, ranks: np.ndarray, depth: int
) -> np.ndarray:
    """Refine ``ranks`` in place by three-way partitioning on eight bytes at a time.

    Returns the indices of the suffixes still tied after ``depth`` bytes.
    """
    n_suffixes = len(starts)
    # Each group's pivot is its last member in this pseudorandom order.
    active = np.argsort(
        mix64(np.arange(n_suffixes, dtype=np.uint64)).astype(np.uint16), kind="stable"
    )
    rank = ranks[active]
    position = starts[active]
    stop = starts[active] + depth
    pivots = np.zeros(n_suffixes, np.uint64)
    tied = [active[:0]]
    while len(active):
        keys = chunks[position].byteswap()
        pivots[rank] = keys
        pivot = pivots[rank]
        equals_pivot = keys == pivot
        partition_ids = 3 * rank + equals_pivot + 2 * (keys > pivot)
        partition_sizes = np.bincount(partition_ids, minlength=3 * n_suffixes)
        rank = (
            rank
            + (keys >= pivot) * partition_sizes[3 * rank]
            + (keys > pivot) * partition_sizes[3 * rank + 1]
        )
        ranks[active], position = rank, position + 8 * equals_pivot
        is_tied = partition_sizes[partition_ids] > 1
        tied.append(active[is_tied & (position == stop)])
        remaining = np.flatnonzero(is_tied & (position < stop))
        active = active[remaining]
        rank = rank[remaining]
        position = position[remaining]
        stop = stop[remaining]
    return np.concatenate(tied)


def _blind_trie_sort(
    chunks: np.ndarray,
    starts: np.ndarray,
    ranks: np.ndarray,
    tied: np.ndarray,
    matched_length: int,
    depth: int,
) -> None:
    """Refine ``ranks`` in place for groups tied on their first ``matched_length`` bytes, one trie level at a time."""
    representatives = np.zeros_like(ranks)
    branch_depths = np.zeros_like(ranks)
    while len(tied):
        nodes, position = ranks[tied], starts[tied]
        representatives[nodes], branch_depths[nodes] = position, depth
        np.minimum.at(
            branch_depths,
            nodes,
            _common_prefix_length(
                chunks, position, representatives[nodes], matched_length, depth
            ),
        )
        is_internal = branch_depths[nodes] < depth
        tied = tied[is_internal]
        nodes = nodes[is_internal]
        edges = nodes * 256 + chunks[starts[tied] + branch_depths[nodes]].astype(
            np.uint8
        )
        order = np.argsort(edges)
        tied, nodes = tied[order], nodes[order]
        node_offsets = run_offsets(nodes)
        child_offsets = run_offsets(edges[order])
        children = offsets_to_run_ids(child_offsets)
        ranks[tied] = (
            nodes
            + child_offsets[children]
            - node_offsets[offsets_to_run_ids(node_offsets)]
        )
        tied = tied[np.diff(child_offsets)[children] > 1]


def _common_prefix_length(
    chunks: np.ndarray,
    left_starts: np.ndarray,
    right_starts: np.ndarray,
    matched_length: int,
    depth: int,
) -> np.ndarray:
    """Return the common prefix length, in bytes, of each pair of suffixes. Only lengths below ``depth`` are exact."""
    lengths = np.full(len(left_starts), depth)
    for offset in reversed(range(matched_length, depth, 8)):
        diff_bits = chunks[left_starts + offset] ^ chunks[right_starts + offset]
        mismatches = np.flatnonzero(diff_bits)
        lengths[mismatches] = (
            offset
            + 8
            - np.searchsorted(
                _POWERS_OF_256, diff_bits[mismatches].byteswap(), side="right"
            )
        )
    return lengths
