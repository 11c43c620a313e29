"""Bin-pack tokenized documents into fixed-length training sequences, splitting only those that exceed one sequence.

Token ids are stored in ``ids``, a binary column of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.functions.sql import exprs
from shoptally.llm.arrays import sizes_to_offsets, offsets_to_run_ids, concat_ranges
from shoptally.llm.packing_plan import Pattern, plan_packing
from shoptally.llm.runtime import prepare_workers, save, prepare_texts
from shoptally.llm.texts import binary_column, rebatch_by_bytes
from shoptally.llm.word_tokenizer import WordTokenizer
from shoptally.operators.relational import with_running_total

SEQUENCE_TOKENS = 2048

_BLOCK_BYTES = 2 * 2**20
_PIECES_PER_LANE = 2**20
_MIN_LANES = 256


def split_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and return ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Only documents longer than ``capacity`` tokens are split, with the remainder in the first piece. An empty text
    yields only ``eos_id``. Each input row is processed independently, regardless of its ``doc_id``.
    """
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(
        WordTokenizer(Path(tokenizer_file).read_text("utf-8"))
    )

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _BLOCK_BYTES):
            ids, offsets = broadcast_tokenizer.value.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            rows = offsets_to_run_ids(sizes_to_offsets(piece_counts))
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            ends = (
                doc_lengths[rows] - (piece_counts[rows] - 1 - piece_indices) * capacity
            )
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "piece": piece_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": binary_column(
                        ids.view(np.uint8), 4 * sizes_to_offsets(lengths)
                    ),
                }
            )

    return prepare_texts(documents).mapInArrow(
        tokenize_and_split,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign a ``sequence_id`` and a contiguous ``offset`` to each row with ``doc_id``, ``piece`` and ``length``.

    Only the length histogram is collected to the driver. The resulting plan has a slot for the n-th piece of each
    length, and pieces are numbered in hash buckets so that a common length is not sorted in a single task. Other
    columns are preserved, existing assignments are overwritten, and duplicate rows each get their own slot.
    Raises ``ValueError`` if a length is not between 1 and ``capacity``.
    """
    prepare_workers(pieces.sparkSession)
    materialized = save(pieces.drop("sequence_id", "offset"), "pieces")
    histogram = np.zeros(capacity + 1, np.int64)
    length_or_zero = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    for length, count in materialized.groupBy(length_or_zero).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    broadcast_slots = pieces.sparkSession.sparkContext.broadcast(
        _slots(plan_packing(histogram))
    )
    rank_offsets = sizes_to_offsets(histogram)

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def assign_slots(lengths: pa.Array, row_numbers: pa.Array) -> pa.Array:
        lengths, (first_ranks, first_sequences, offsets, copies) = (
            np.asarray(lengths),
            broadcast_slots.value,
        )
        ranks = rank_offsets[lengths] + np.asarray(row_numbers) - 1
        slot = np.searchsorted(first_ranks, ranks, side="right") - 1
        repeat_index, copy_index = np.divmod(ranks - first_ranks[slot], copies[slot])
        columns = [
            first_sequences[slot] + repeat_index,
            offsets[slot] + copy_index * lengths,
        ]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    bucket_expr = f"pmod(xxhash64(row.doc_id, row.piece), {max(_MIN_LANES, histogram.max() // _PIECES_PER_LANE)})"
    rows = materialized.selectExpr("struct(*) AS row", "length", "1 AS one")
    numbered = with_running_total(
        rows, ["length"], "row.doc_id, row.piece", bucket_expr, "one"
    )
    return numbered.select(
        "row", assign_slots("length", "running_total").alias("place")
    ).select("row.*", "place.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, plus ``doc_ids`` and ``lengths`` for attention masks."""
    parts_expr = (
        "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS parts"
    )
    ids_expr = (
        "aggregate(parts.ids, X'', (joined, part) -> concat(joined, part)) AS ids"
    )
    grouped = packed.groupBy("sequence_id").agg(*exprs(parts_expr))
    return grouped.selectExpr(
        "sequence_id", ids_expr, "parts.doc_id AS doc_ids", "parts.length AS lengths"
    )


def _slots(patterns: Sequence[Pattern]) -> tuple[np.ndarray, ...]:
    """Return each pattern part's first piece rank, first sequence, offset and pieces per sequence, sorted by length."""
    slots, sequence_id = [], 0
    for repeats, parts in patterns:
        offset = 0
        for length, copies in parts:
            slots.append((length, sequence_id, offset, copies, repeats))
            offset += length * copies
        sequence_id += repeats
    _, first_sequences, offsets, copies, repeats = (
        np.array(sorted(slots), np.int64).reshape(-1, 5).T
    )
    return sizes_to_offsets(copies * repeats)[:-1], first_sequences, offsets, copies
