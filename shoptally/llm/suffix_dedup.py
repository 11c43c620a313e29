"""Exact substring deduplication with a distributed suffix array (based on Lee et al., 2022).

Suffixes are bucketed by their anchor (a minimizer): the minimum hash of the short substrings in their first window
of bytes. Equal windows have equal anchors, so buckets can be sorted independently, and a bucket with only one
document has no matches. Adjacent suffixes usually share an anchor and are shuffled together as one text segment.

1. Shuffle only the anchors to find the buckets shared by multiple documents.
2. Shuffle those buckets' segments and sort their suffixes. A suffix that ties with one from an earlier document is
   a duplicate.
3. Join the duplicate ranges (``cuts``) back to their documents and remove them.

Before the shuffle in step 2, each batch sorts its own suffixes and excludes segments that are already known to be
duplicates, so a passage is shuffled once per batch regardless of how often it occurs. A frequent anchor that occurs
in many different contexts is split by the hash of each full window to reduce skew.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shoptally.functions.sql import exprs
from shoptally.llm.arrays import (
    GOLDEN,
    sizes_to_offsets,
    span_mask,
    from_list_array,
    hash_pairs,
    mix64,
    offsets_to_run_ids,
    slice_by_size,
    concat_ranges,
    run_offsets,
    stable_argsort,
    to_list_array,
)
from shoptally.llm.hash_arrays import get_shard_ids
from shoptally.llm.runtime import save, text_bytes, prepare_texts
from shoptally.llm.suffix_sort import suffix_ranks
from shoptally.llm.texts import Texts, rebatch_by_bytes, uint64_windows, flat_bytes
from shoptally.operators.relational import broadcast_if_small, lookup, union_all

BYTES_PER_SHARD = 8 * 2**20
SUFFIXES_PER_BUCKET = 2**19

_SEGMENT_SUFFIXES = 1024
_SALTS = 1024
_SAMPLED_SUFFIXES_PER_BUCKET = 2**13
_SUFFIXES_PER_SORT = 2**16
_BYTES_PER_SCAN = 2**16
_BLOCK_BYTES = 2 * 2**20
# Segments overlap, so they are several times the size of their text. Shuffling them in waves bounds scratch space.
_WAVES = 2


class _Segments(NamedTuple):
    """Runs of ``counts`` consecutive suffixes sharing an anchor, with their batch ``rows`` and byte ``starts``."""

    rows: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray

    def only(self, selection: np.ndarray) -> _Segments:
        return _Segments(*(column[selection] for column in self))


def remove_repeated_bytes(
    documents: DataFrame,
    window: int = 50,
    bytes_per_shard: int = BYTES_PER_SHARD,
    suffixes_per_bucket: int = SUFFIXES_PER_BUCKET,
) -> DataFrame:
    """Remove every substring of ``window`` bytes that also occurs in a document with a smaller ``doc_id``.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the ``kept`` bytes (which may split a multi-byte
    character) and the maximal ``removed`` ranges, each with a ``start`` and ``end``.

    Substrings are matched against the original input and never cross document boundaries. Rows that share an id are
    not deduplicated against each other, and rows with a null id are left unchanged. ``bytes_per_shard`` and
    ``suffixes_per_bucket`` limit memory per task and do not affect the result.
    """
    if window < 8:
        raise ValueError("window must be at least 8 bytes")
    # The version distinguishes different texts that share a doc_id.
    texts = prepare_texts(documents).selectExpr("*", "hash(text) AS version")
    texts_with_id = texts.filter("doc_id IS NOT NULL")
    n_shards = (
        text_bytes(texts_with_id) // bytes_per_shard
        + 16 * texts.sparkSession.sparkContext.defaultParallelism
    )
    anchors = save(
        _shared_anchors(texts_with_id, window, n_shards),
        "anchors",
        batch_dependent=True,
    )
    segments = save(
        _deduplicate_within_batches(texts_with_id.join(anchors, "doc_id"), window),
        "segments",
    )
    unresolved_segments = _salt_frequent_anchors(
        segments.filter("bytes IS NOT NULL"), window, suffixes_per_bucket
    )
    sharded = unresolved_segments.selectExpr(
        "*", f"int(pmod(anchor, {n_shards})) AS shard"
    )
    wave_results = [
        save(
            _find_shard_duplicates(
                sharded.filter(f"shard % {_WAVES} = {wave}"), window
            ),
            "cuts",
        )
        for wave in range(_WAVES)
    ]
    duplicate_ranges = (
        union_all(
            [*wave_results, segments.filter("bytes IS NULL").drop("anchor", "bytes")]
        )
        .groupBy("doc_id", "version")
        .agg(*exprs("collect_set(shiftleft(bigint(start), 32) + count) AS cuts"))
    )

    def remove_duplicates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _remove_duplicate_bytes(batch, window)
            for batch in rebatch_by_bytes(batches)
        )

    schema = "doc_id bigint, n_bytes bigint, kept binary, removed array<struct<start: bigint, end: bigint>>"
    return texts.join(duplicate_ranges, ["doc_id", "version"], "left").mapInArrow(
        remove_duplicates, schema
    )


def _shared_anchors(texts: DataFrame, window: int, n_shards: int) -> DataFrame:
    """For each ``doc_id``, return the ``anchors`` that also occur in other rows."""

    def partition_anchors(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _BLOCK_BYTES):
            segments = _build_segments(Texts.of(batch["text"]), window)
            segments = segments.only(stable_argsort(segments.anchors.view(np.uint64)))
            rows, _, _, anchors = segments.only(
                run_offsets(segments.anchors, segments.rows)[:-1]
            )
            doc_ids, offsets = np.asarray(batch["doc_id"])[rows], run_offsets(anchors)
            # Route only the batch's first row for each anchor to that anchor's shard. The other rows are already
            # known to be shared, so they can go to any shard.
            shard_keys = hash_pairs(doc_ids, anchors)
            is_shared = (np.diff(offsets) > 1)[offsets_to_run_ids(offsets)]
            shard_keys[offsets[:-1]] = anchors[offsets[:-1]]
            shard_ids = get_shard_ids(shard_keys.view(np.uint64), n_shards)
            order = np.argsort(shard_ids, kind="stable")
            offsets, columns = run_offsets(shard_ids[order]), {
                "anchors": anchors,
                "doc_ids": doc_ids,
                "known": is_shared,
            }
            list_columns = {
                name: to_list_array(column[order], offsets)
                for name, column in columns.items()
            }
            yield pa.record_batch(
                {
                    "shard": shard_ids[order[offsets[:-1]]].astype(np.int32),
                    **list_columns,
                }
            )

    def filter_shared_anchors(shard: pa.Table) -> pa.Table:
        anchors, doc_ids, is_shared = (
            from_list_array(column)[0] for column in shard.drop_columns("shard").columns
        )
        anchor_ids = np.asarray(pc.dictionary_encode(anchors).indices)
        return pa.table({"doc_id": doc_ids, "anchor": anchors}).filter(
            is_shared | (np.bincount(anchor_ids)[anchor_ids] > 1)
        )

    return (
        texts.mapInArrow(
            partition_anchors,
            "shard int, anchors array<bigint>, doc_ids array<bigint>, known array<boolean>",
        )
        .groupBy("shard")
        .applyInArrow(filter_shared_anchors, "doc_id bigint, anchor bigint")
        .groupBy("doc_id")
        .agg(*exprs("collect_set(anchor) AS anchors"))
    )


def _deduplicate_within_batches(texts: DataFrame, window: int) -> DataFrame:
    """Return the segments with shared anchors. ``bytes`` is null for those fully duplicated within their batch."""

    def deduplicate_segments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _BLOCK_BYTES):
            batch_texts, (shared_anchors, offsets) = Texts.of(
                batch["text"]
            ), from_list_array(batch["anchors"])
            segments = _build_segments(batch_texts, window)
            is_shared = pc.is_in(
                hash_pairs(segments.rows, segments.anchors),
                pa.array(hash_pairs(offsets_to_run_ids(offsets), shared_anchors)),
            )
            segments = segments.only(np.asarray(is_shared))
            duplicates = _find_duplicate_runs(
                batch_texts.data, segments, np.asarray(batch["doc_id"]), window
            )
            is_unresolved = (
                np.bincount(duplicates.rows, duplicates.counts, len(segments.rows))
                < segments.counts
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(segments.rows),
                    "version": batch["version"].take(segments.rows),
                    "start": (
                        segments.starts - batch_texts.bounds[segments.rows]
                    ).astype(np.int32),
                    "count": segments.counts.astype(np.int32),
                    "anchor": pa.array(segments.anchors, mask=~is_unresolved),
                    "bytes": pa.array(
                        _segment_bytes(batch_texts.data.tobytes(), segments, window),
                        pa.binary(),
                        mask=~is_unresolved,
                    ),
                }
            )

    return texts.mapInArrow(
        deduplicate_segments,
        "doc_id bigint, version int, start int, count int, anchor bigint, bytes binary",
    )


def _salt_frequent_anchors(
    segments: DataFrame, window: int, suffixes_per_bucket: int
) -> DataFrame:
    """Split segments with frequent anchors into single suffixes, keyed by a hash of the full window and a salt.

    A window's earliest occurrence is replicated to each of its salts; these replicas are never marked as duplicates.
    Anchor frequency only affects where suffixes are sorted, so a sampled estimate is sufficient.
    """
    sample_interval = suffixes_per_bucket // _SAMPLED_SUFFIXES_PER_BUCKET + 1
    sampled_sizes = (
        segments.filter(f"pmod(hash(doc_id, start), {sample_interval}) = 0")
        .groupBy("anchor")
        .agg(*exprs("sum(count) size"))
    )
    frequent_anchors = broadcast_if_small(
        save(
            sampled_sizes.filter(f"size * {sample_interval} > {suffixes_per_bucket}"),
            "anchors",
        )
    )
    window_bytes_expr = f"substring(bytes, skipped + 1, {window}) AS bytes"
    suffixes = (
        lookup(segments, frequent_anchors, ["anchor"], "semi")
        .selectExpr(
            "*",
            "explode(sequence(0, count - 1)) AS skipped",
            f"pmod(hash(doc_id), {_SALTS}) AS salt",
        )
        .selectExpr(
            "doc_id", "version", "salt", "start + skipped AS start", window_bytes_expr
        )
    )
    suffixes = save(suffixes, "suffixes")
    earliest = suffixes.groupBy("bytes").agg(
        *exprs("min(doc_id) AS doc_id", "collect_set(salt) AS salts")
    )
    replicas = earliest.selectExpr(
        "doc_id", "0 AS start", "bytes", "explode(salts) AS salt"
    )
    salted = union_all([suffixes, replicas]).selectExpr(
        "* EXCEPT (salt)", "xxhash64(bytes, salt) AS anchor"
    )
    return union_all(
        [lookup(segments, frequent_anchors, ["anchor"], "anti").drop("count"), salted]
    )


def _find_shard_duplicates(segments: DataFrame, window: int) -> DataFrame:
    """Find duplicate ranges per shard. Identical segments have identical suffixes, so only the earliest is sorted."""

    def find_duplicates(shard: pa.Table) -> pa.Table:
        encoded = pc.dictionary_encode(shard["bytes"].combine_chunks())
        doc_ids = np.asarray(shard["doc_id"])
        (data, offsets), segment_ids = flat_bytes(encoded.dictionary), np.asarray(
            encoded.indices
        )
        order = np.lexsort((doc_ids, segment_ids))
        group_starts = run_offsets(segment_ids[order])[:-1]
        min_doc_ids = doc_ids[order[group_starts]]
        anchors = np.asarray(shard["anchor"])[order[group_starts]]
        distinct_segments = _Segments(
            np.arange(len(group_starts)),
            offsets[:-1],
            np.diff(offsets) - window + 1,
            anchors,
        )
        duplicates = _find_duplicate_runs(data, distinct_segments, min_doc_ids, window)
        is_later_doc = doc_ids > min_doc_ids[segment_ids]
        repeats = np.bincount(segment_ids[~is_later_doc])[duplicates.rows]
        rows = np.append(
            order[concat_ranges(group_starts[duplicates.rows], repeats)],
            np.flatnonzero(is_later_doc),
        )
        relative_starts = np.pad(
            np.repeat(duplicates.starts - offsets[duplicates.rows], repeats),
            (0, is_later_doc.sum()),
        )
        counts = np.append(
            np.repeat(duplicates.counts, repeats),
            distinct_segments.counts[segment_ids[is_later_doc]],
        )
        columns = {name: shard[name].take(rows) for name in ("doc_id", "version")}
        starts = np.asarray(shard["start"])[rows] + relative_starts
        return pa.table(
            columns
            | {"start": starts.astype(np.int32), "count": counts.astype(np.int32)}
        )

    return segments.groupBy("shard").applyInArrow(
        find_duplicates, "doc_id bigint, version int, start int, count int"
    )


def _build_segments(texts: Texts, window: int) -> _Segments:
    """Group all suffixes of at least ``window`` bytes into segments of bounded length."""
    anchors = np.zeros(len(texts.data), np.uint64)
    for start in range(0, len(texts.data) - window + 1, _BYTES_PER_SCAN):
        minimizers = _minimizer_hashes(
            texts.data[start : start + _BYTES_PER_SCAN + window - 1], window
        )
        anchors[start : start + len(minimizers)] = minimizers
    stops = np.maximum(texts.bounds[1:] - window, texts.bounds[:-1])
    is_boundary = np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
    is_boundary[texts.bounds] = is_boundary[stops] = is_boundary[
        ::_SEGMENT_SUFFIXES
    ] = True
    offsets = np.flatnonzero(is_boundary)
    starts = offsets[:-1]
    rows = offsets_to_run_ids(np.searchsorted(offsets, texts.bounds))
    return _Segments(
        rows, starts, np.diff(offsets), mix64(anchors[starts]).view(np.int64)
    ).only(starts < stops[rows])


def _minimizer_hashes(data: np.ndarray, window: int) -> np.ndarray:
    """Return the minimum byte n-gram hash in each window, where n is about half the window length."""
    ngram_size = 8 * max(1, window // 16)
    chunk_hashes = uint64_windows(data) * GOLDEN
    chunk_hashes ^= chunk_hashes >> 32
    hashes = np.zeros(len(data) - ngram_size + 1, np.uint64)
    for offset in range(0, ngram_size, 8):
        hashes += chunk_hashes[offset : offset + len(hashes)]
        hashes *= GOLDEN
    n_covered = 1
    ngrams_per_window = window - ngram_size + 1
    while n_covered < ngrams_per_window:
        step = min(n_covered, ngrams_per_window - n_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered = n_covered + step
    return hashes


def _find_duplicate_runs(
    data: np.ndarray, segments: _Segments, doc_ids: np.ndarray, window: int
) -> _Segments:
    """Find runs of suffixes whose first ``window`` bytes match a suffix with a smaller ``doc_id``.

    The returned ``rows`` are indices into ``segments``.
    """
    order = np.argsort(segments.anchors)
    chunks = uint64_windows(data)
    bucket_offsets = run_offsets(segments.anchors[order])
    order = order[(np.diff(bucket_offsets) > 1)[offsets_to_run_ids(bucket_offsets)]]
    bucket_offsets = run_offsets(segments.anchors[order])
    duplicate_runs = [np.zeros((3, 0), np.int64)]
    bucket_sizes = np.add.reduceat(segments.counts[order], bucket_offsets[:-1])
    for bucket_slice in slice_by_size(bucket_sizes, _SUFFIXES_PER_SORT):
        selected = order[
            bucket_offsets[bucket_slice.start] : bucket_offsets[bucket_slice.stop]
        ]
        counts = segments.counts[selected]
        segment_ids = np.repeat(selected, counts)
        starts = concat_ranges(segments.starts[selected], counts)
        ranks = suffix_ranks(
            chunks, starts, sizes_to_offsets(bucket_sizes[bucket_slice]), window
        )
        suffix_doc_ids = doc_ids[segments.rows[segment_ids]]
        min_doc_ids = np.full(len(starts), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, ranks, suffix_doc_ids)
        is_duplicate = min_doc_ids[ranks] < suffix_doc_ids
        offsets = run_offsets(segment_ids, is_duplicate)
        duplicate_runs.append(
            np.stack(
                [segment_ids[offsets[:-1]], starts[offsets[:-1]], np.diff(offsets)]
            )[:, is_duplicate[offsets[:-1]]]
        )
    segment_ids, starts, counts = np.concatenate(duplicate_runs, axis=1)
    return _Segments(segment_ids, starts, counts, segments.anchors[segment_ids])


def _segment_bytes(data: bytes, segments: _Segments, window: int) -> list[bytes]:
    ends = segments.starts + segments.counts + window - 1
    return [
        data[start:end]
        for start, end in zip(segments.starts.tolist(), ends.tolist(), strict=True)
    ]


def _remove_duplicate_bytes(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    texts, (packed_ranges, offsets) = Texts.of(batch["text"]), from_list_array(
        batch["cuts"]
    )
    starts = texts.bounds[offsets_to_run_ids(offsets)] + (packed_ranges >> 32)
    is_removed = span_mask(
        len(texts.data), starts, starts + (packed_ranges & 0xFFFFFFFF) + window - 1
    )
    boundaries = np.flatnonzero(np.diff(is_removed, prepend=False)).reshape(-1, 2).T
    offsets = np.searchsorted(boundaries[0], texts.bounds)
    removed_ranges = pa.StructArray.from_arrays(
        list(boundaries - texts.bounds[offsets_to_run_ids(offsets)]), ["start", "end"]
    )
    columns = [
        batch["doc_id"],
        texts.sizes,
        texts.without(is_removed),
        to_list_array(removed_ranges, offsets),
    ]
    return pa.record_batch(columns, names=["doc_id", "n_bytes", "kept", "removed"])
