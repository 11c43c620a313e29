"""Sharded, sorted hash arrays on shared storage. Each task writes one shard, and workers memory-map the shards."""

from __future__ import annotations

import os
import posixpath
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from shoptally.llm.arrays import hash_columns, run_offsets, to_list_array

_LOCAL_FILE_SCHEME = "file:"


@dataclass(frozen=True)
class HashArray:
    """Lookup table from 64-bit hashes to ``width`` counters, partitioned by hash modulo ``shards``."""

    folder: str
    shards: int
    files: Mapping[int, str]
    width: int

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the hashes and return one array per counter, with zeros for missing hashes."""
        shard_ids = get_shard_ids(hashes, self.shards)
        order = np.argsort(shard_ids, kind="stable")
        offsets = run_offsets(shard_ids[order])
        hashes, counters = hashes[order], np.zeros((len(hashes), self.width), np.int64)
        for shard, start, end in zip(
            shard_ids[order[offsets[:-1]]].tolist(),
            offsets[:-1],
            offsets[1:],
            strict=True,
        ):
            if shard in self.files:
                counters[start:end] = _lookup_counters(
                    hashes[start:end],
                    **_memory_map_shard(self.folder, self.files[shard]),
                )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return counters.take(inverse_order, axis=0).T


def get_shard_ids(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    return (hashes % np.uint64(num_shards)).astype(np.min_scalar_type(num_shards))


def write_shard(
    folder: str, hashes: np.ndarray, counters: np.ndarray, whole_hashes: bool = False
) -> str:
    """Write hashes, given in ascending order, and their counter columns to a new shard file and return its name.

    The leading bits of a hash select a bucket of about eight entries and are not stored. The rest is truncated to
    32 bits unless ``whole_hashes`` is set, giving a lookup error probability below 2e-9. Counter rows are
    dictionary-encoded. Each task attempt writes a uniquely named file, so retries cannot collide.
    """
    bucket_bits = max(len(hashes).bit_length() - 3, 1)
    buckets, tails = _split_hashes(
        hashes, bucket_bits, np.dtype(np.uint64 if whole_hashes else np.uint32)
    )
    codes = np.asarray(pa.array(hash_columns(counters)).dictionary_encode().indices)
    row_by_code = np.zeros(codes.max() + 1, np.int64)
    row_by_code[codes] = np.arange(len(codes))
    arrays = {
        "directory": _downcast(np.searchsorted(buckets, np.arange(2**bucket_bits + 1))),
        "tails": tails,
        "codes": _downcast(codes),
        "counters": pa.FixedSizeListArray.from_arrays(
            _downcast(counters[:, row_by_code].T.ravel()), len(counters)
        ),
    }
    batch = pa.record_batch(
        {
            name: to_list_array(values, np.array([0, len(values)]))
            for name, values in arrays.items()
        }
    )
    is_local = folder.startswith(_LOCAL_FILE_SCHEME)
    filesystem, path = (
        (fs.LocalFileSystem(), folder.removeprefix(_LOCAL_FILE_SCHEME))
        if is_local
        else fs.FileSystem.from_uri(folder)
    )
    name = f"{uuid.uuid4().hex}.arrow"
    with filesystem.open_output_stream(f"{path}/{name}") as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write(batch)
    return name


def distribute_to_executors(spark: SparkSession, folder: str) -> None:
    """Have Spark copy the folder to every executor, unless it is on a locally mounted file system."""
    if not folder.startswith(_LOCAL_FILE_SCHEME):
        spark.sparkContext.addFile(folder, recursive=True)


@lru_cache(maxsize=2**15)
def _memory_map_shard(folder: str, name: str) -> dict[str, np.ndarray]:
    is_local = folder.startswith(_LOCAL_FILE_SCHEME)
    local_dir = (
        folder.removeprefix(_LOCAL_FILE_SCHEME)
        if is_local
        else SparkFiles.get(posixpath.basename(folder))
    )
    with pa.memory_map(os.path.join(local_dir, name)) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    counter_rows = batch["counters"].values
    arrays = {
        column: batch[column].values.to_numpy()
        for column in ("directory", "tails", "codes")
    }
    return arrays | {
        "counters": counter_rows.values.to_numpy().reshape(len(counter_rows), -1)
    }


def _lookup_counters(
    hashes: np.ndarray,
    directory: np.ndarray,
    tails: np.ndarray,
    codes: np.ndarray,
    counters: np.ndarray,
) -> np.ndarray:
    """Return the counter row for each hash, using a vectorized binary search within its bucket."""
    buckets, query_tails = _split_hashes(
        hashes, len(directory).bit_length() - 1, tails.dtype
    )
    first = directory[buckets].astype(np.int64)
    last = directory[buckets + 1].astype(np.int64) - 1
    positions = np.minimum(first, last)
    for power in reversed(range(int((last - positions).max()).bit_length())):
        probe = np.minimum(positions + 2**power, last)
        positions = np.where(tails[probe] <= query_tails, probe, positions)
    is_match = (first <= last) & (tails[positions] == query_tails)
    return counters.take(codes[positions], axis=0) * is_match[:, None]


def _split_hashes(
    hashes: np.ndarray, bucket_bits: int, tail_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    tails = (hashes << bucket_bits) >> (64 - 8 * tail_dtype.itemsize)
    return (hashes >> (64 - bucket_bits)).view(np.int64), tails.astype(tail_dtype)


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max())))
