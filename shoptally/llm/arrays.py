"""Vectorized NumPy helpers shared by operators that process batches of rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values."""
    values = values ^ (values >> 30)
    values *= _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def hash_columns(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute a hash for each row of equal-length uint64 columns."""
    hashes = GOLDEN
    for column in columns:
        hashes = mix64(column + hashes)
    return hashes


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Compute a signed hash for each row of two 64-bit columns."""
    return hash_columns([first.view(np.uint64), second.view(np.uint64)]).view(np.int64)


def hash_runs(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive hash for each consecutive run of ``values``. Runs must be non-empty."""
    positions = concat_ranges(np.ones_like(sizes), sizes).view(np.uint64)
    return mix64(
        np.add.reduceat(
            mix64(values + positions * GOLDEN), sizes_to_offsets(sizes)[:-1]
        )
    )


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of uint64 keys, optimized for keys that mostly differ in their high bits.

    ``sort`` is several times faster than ``argsort``, so keys are presorted with indices packed into the low bits.
    """
    index_mask = np.uint64(2 ** len(keys).bit_length() - 1)
    order = (
        np.sort(keys & ~index_mask | np.arange(len(keys), dtype=np.uint64)) & index_mask
    ).view(np.int64)
    return order[np.argsort(keys[order], kind="stable")]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run sizes to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the run index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1] * step, sizes) + np.arange(
        0, offsets[-1] * step, step
    )


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal rows."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def span_mask(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the positions covered by any of the half-open spans, which may overlap."""
    deltas = np.zeros(length + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size exceeds ``limit`` by at most one item."""
    for start, end in pairwise(
        run_offsets(sizes_to_offsets(sizes)[:-1] // limit).tolist()
    ):
        yield slice(start, end)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array, treating null lists as empty."""
    sizes = np.asarray(pc.list_value_length(column).fill_null(0))
    return np.asarray(pc.list_flatten(column)), sizes_to_offsets(sizes)
