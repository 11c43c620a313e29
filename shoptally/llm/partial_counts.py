"""Shuffle partial n-gram counts as compressed payloads, with one row per task and destination shard.

Small payloads compress poorly. With many shards, counts therefore go through a tree aggregation, where each shuffle
limits the number of groups that a task writes to.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData

from shoptally.llm.arrays import (
    sizes_to_offsets,
    hash_columns,
    run_offsets,
    stable_argsort,
)
from shoptally.llm.hash_arrays import get_shard_ids

FAN_OUT = 512

# A row holds either a payload for a shard or the metadata of a written shard.
PAYLOAD_SCHEMA = "shard bigint, parcel binary, file string, tally array<bigint>"


@dataclass(frozen=True)
class PartialCounts:
    """Hash-partitions rows of ``length`` token ids and ``width`` counters into shards."""

    shards: int
    fan_out: int
    length: int
    width: int

    def send(
        self,
        ngrams: np.ndarray,
        counters: Sequence[np.ndarray],
        first_counter: int = 0,
        sender: int | None = None,
        hop: int = 0,
    ) -> pa.RecordBatch:
        """Sum the counters by n-gram and serialize them for the shuffle.

        Omitted counters are 0. ``sender`` defaults to the current task's partition id.
        """
        hashes, ngrams, sums = _aggregate_counts(ngrams, np.stack(counters))
        span = self._spans()[hop]
        sender = TaskContext.get().partitionId() if sender is None else sender
        columns = [
            *ngrams,
            *[None] * first_counter,
            *sums,
            *[None] * (self.width - first_counter - len(sums)),
        ]
        group_ids, payloads = _serialize_counts(
            get_shard_ids(hashes, self.shards) // span, columns
        )
        null_columns = (
            pa.nulls(len(payloads), dtype)
            for dtype in (pa.string(), pa.list_(pa.int64()))
        )
        fields = [
            group_ids.astype(np.int64) * span + sender % span,
            pa.array(payloads, pa.binary()),
            *null_columns,
        ]
        return pa.record_batch(fields, names=["shard", "parcel", "file", "tally"])

    def by_shard(self, payloads: DataFrame) -> GroupedData:
        """Run any intermediate aggregation stages and group the payloads by their final shard."""

        def add_merge_stage(df: DataFrame, hop: int) -> DataFrame:
            def merge_payloads(table: pa.Table) -> pa.Table:
                merged = self.send(
                    *self._columns(table), sender=table["shard"][0].as_py(), hop=hop
                )
                return pa.Table.from_batches([merged])

            return df.groupBy("shard").applyInArrow(merge_payloads, PAYLOAD_SCHEMA)

        for hop in range(1, len(self._spans())):
            payloads = add_merge_stage(payloads, hop)
        return payloads.groupBy("shard")

    def receive(self, table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge a shard's payloads and return its hashes, n-grams and counters in ascending hash order."""
        return _aggregate_counts(*self._columns(table))

    def _columns(self, table: pa.Table) -> list[np.ndarray]:
        return np.split(
            _deserialize_counts(table, self.length + self.width), [self.length]
        )

    def _spans(self) -> list[int]:
        """Return the number of adjacent shards that each group spans after each shuffle."""
        spans = [1]
        while spans[0] * self.fan_out < self.shards:
            spans.insert(
                0,
                min(
                    spans[0] * self.fan_out,
                    -(-self.shards // (spans[0] * self.fan_out)) * spans[0],
                ),
            )
        return spans


def _aggregate_counts(
    ngrams: np.ndarray, counters: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes, distinct n-grams and summed counters in ascending hash order."""
    hashes = hash_columns(ngrams)
    order = stable_argsort(hashes)
    hashes = hashes[order]
    is_first = np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]
    first_indices = order[is_first]
    duplicates = np.flatnonzero(~is_first)
    sums = counters.take(first_indices, axis=1)
    for total, column in zip(sums, counters, strict=True):
        np.add.at(
            total,
            duplicates - np.arange(1, len(duplicates) + 1),
            column[order[duplicates]],
        )
    return hashes[is_first], ngrams.take(first_indices, axis=1), sums


def _serialize_counts(
    group_ids: np.ndarray, columns: Sequence[np.ndarray | None]
) -> tuple[np.ndarray, list[bytes]]:
    """Serialize the columns into one payload per group.

    After sorting, delta encoding and compression by byte plane, an n-gram takes about five bytes. The payload header
    stores the number of planes in each column; a ``None`` column has no planes.
    """
    order = stable_argsort(
        columns[0] << (64 - int(columns[0].max(initial=1)).bit_length())
    )
    order = order[np.argsort(group_ids[order], kind="stable")]
    offsets = run_offsets(group_ids[order])
    first_column = columns[0][order]
    deltas = np.diff(first_column, prepend=np.uint64(0))
    deltas[offsets[:-1]] = first_column[offsets[:-1]]
    planes = [
        _byte_planes(deltas),
        *(
            [] if column is None else _byte_planes(column, order)
            for column in columns[1:]
        ),
    ]
    header = bytes(map(len, planes))
    compressor = zstandard.ZstdCompressor(level=1)
    planes = np.stack([plane for column in planes for plane in column])
    payloads = [
        header + compressor.compress(planes[:, start:end].copy())
        for start, end in pairwise(offsets)
    ]
    return group_ids[order[offsets[:-1]]], payloads


def _byte_planes(
    column: np.ndarray, order: np.ndarray | slice = slice(None)
) -> list[np.ndarray]:
    max_value = int(column.max(initial=1))
    values = column.astype(np.min_scalar_type(max_value))[order]
    return [
        (values >> shift).astype(np.uint8)
        for shift in range(0, max_value.bit_length(), 8)
    ]


def _deserialize_counts(table: pa.Table, column_count: int) -> np.ndarray:
    decompressor = zstandard.ZstdDecompressor()
    payloads = table["parcel"].to_pylist()
    plane_masks = (
        np.arange(8)
        < np.array([list(payload[:column_count]) for payload in payloads])[:, :, None]
    )
    buffers = [
        np.frombuffer(decompressor.decompress(payload[column_count:]), np.uint8)
        for payload in payloads
    ]
    offsets = sizes_to_offsets(
        np.array([len(buffer) for buffer in buffers]) // plane_masks.sum(axis=(1, 2))
    )
    is_present = plane_masks.any(axis=0)
    planes = np.zeros((is_present.sum(), offsets[-1]), np.uint8)
    for mask, buffer, (start, end) in zip(
        plane_masks[:, is_present], buffers, pairwise(offsets), strict=True
    ):
        planes[mask, start:end] = buffer.reshape(-1, end - start)
    columns = np.zeros((column_count, offsets[-1], 8), np.uint8)
    for plane, (column, byte_index) in zip(
        planes, np.argwhere(is_present), strict=True
    ):
        columns[column, :, byte_index] = plane
    columns = columns.view("<u8")[:, :, 0]
    prefix_sums = np.append(np.uint64(0), np.cumsum(columns[0]))
    columns[0] = prefix_sums[1:] - np.repeat(
        prefix_sums[offsets[:-1]], np.diff(offsets)
    )
    return columns
