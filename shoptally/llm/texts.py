"""Store a batch of texts as one flat byte array for vectorized word splitting and hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoptally.llm.arrays import (
    sizes_to_offsets,
    hash_runs,
    slice_by_size,
    concat_ranges,
)

BLOCK_BYTES = 2**20

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(1, 9)], np.uint64)


def byte_set(members: Iterable[int]) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that is true for ``members``."""
    return np.isin(np.arange(256), list(members))


NOT_SPACE = ~byte_set(b" \t\n\v\f\r")


class Words(NamedTuple):
    """The byte spans of all words in a batch. ``bounds`` holds each text's offsets into the word arrays."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class Texts:
    """The concatenated UTF-8 ``data`` of a batch. Each text is followed by a line feed, included in its ``bounds``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Build from an Arrow string or binary column, which must not contain nulls."""
        return cls(
            *flat_bytes(
                pc.binary_join_element_wise(column.cast(pa.binary()), b"", b"\n")
            )
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds) - 1

    def words(self, word_bytes: np.ndarray = NOT_SPACE) -> Words:
        """Split the texts into words, defined as maximal runs of ``word_bytes``."""
        boundaries = np.flatnonzero(np.diff(word_bytes[self.data], prepend=False))
        starts, ends = boundaries.reshape(-1, 2).T.copy()
        return Words(starts, ends, np.searchsorted(starts, self.bounds))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte span. Spans must be non-empty."""
        sizes = ends - starts
        chunk_counts = (sizes + 7) >> 3
        chunks = uint64_windows(self.data)[concat_ranges(starts, chunk_counts, step=8)]
        chunks[np.cumsum(chunk_counts) - 1] &= _LOW_BYTE_MASKS[(sizes - 1) & 7]
        return hash_runs(chunks, chunk_counts) + sizes.view(np.uint64)

    def without(self, remove_mask: np.ndarray) -> pa.Array:
        """Return the texts as a binary column, dropping the bytes selected by ``remove_mask``."""
        keep_mask = ~remove_mask
        keep_mask[self.bounds[1:] - 1] = False
        return binary_column(
            self.data[keep_mask],
            sizes_to_offsets(
                np.add.reduceat(keep_mask, self.bounds[:-1], dtype=np.int32)
            ),
        )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield the input rows in batches of about ``target_bytes`` bytes of ``text``. A text is never split."""
    for batch in batches:
        for row_slice in slice_by_size(
            np.asarray(pc.binary_length(batch["text"])), target_bytes
        ):
            yield batch[row_slice]
    # Workers are reused across tasks. Release Arrow's unused pool memory so the next task's NumPy arrays can use it.
    pa.default_memory_pool().release_unused()


def shingle_hashes(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every shingle of ``width`` words after ASCII lowercasing, and return the hashes with per-text offsets.

    A text with fewer than ``width`` words produces one shingle, and a text with no words produces none.
    """
    texts = Texts.of(pc.ascii_lower(column))
    words = texts.words()
    word_counts = np.diff(words.bounds)
    widths = np.minimum(word_counts, width)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    shingle_sizes = np.repeat(widths, shingle_counts)
    word_indices = concat_ranges(
        concat_ranges(words.bounds[:-1], shingle_counts), shingle_sizes
    )
    return hash_runs(
        texts.hashes(words.starts, words.ends)[word_indices], shingle_sizes
    ), sizes_to_offsets(shingle_counts)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte chunk starting at each byte offset as a little-endian uint64, zero-padded past the end."""
    return np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary column and the offsets of its values."""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, column.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary column from bytes and offsets. This is the inverse of ``flat_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
