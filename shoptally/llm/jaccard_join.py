"""Near-duplicate clustering using a Jaccard similarity self-join on word shingles.

Identical texts are deduplicated into one shingle set. The Chosen Path algorithm then groups candidate sets, and
similarity is verified exactly within each group. Links are counted in the task that finds them and are never
materialized as pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoptally.functions.sql import exprs
from shoptally.llm.arrays import (
    sizes_to_offsets,
    from_list_array,
    offsets_to_run_ids,
    to_list_array,
)
from shoptally.llm.chosen_path import candidate_links, minhash_tokens
from shoptally.llm.components import label_components
from shoptally.llm.runtime import save, prepare_texts
from shoptally.llm.texts import rebatch_by_bytes, shingle_hashes
from shoptally.llm.tiles import block_counts, compare_in_tiles
from shoptally.operators.relational import broadcast_if_small, lookup

BLOCK_ROWS = 1024

_BLOCK_BYTES = 2**18
_SHINGLES_PER_BLOCK = 2**20
_CENTRE_SAMPLE_SIZE = 32
_COLUMNS_PER_PRODUCT = 4096
_FINGERPRINT = "unhex(sha2(text, 256)) AS fingerprint"


def near_duplicate_classes(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.99,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster near-duplicates and return one row per ``doc_id`` with its ``class_id`` and ``n_links``.

    Two documents are linked if the Jaccard similarity of their shingles is at least ``threshold``; ``n_links`` includes
    exact duplicates. A class is a connected component, labelled with its smallest id. There are no false positives. A
    link exactly at the threshold is found with probability at least ``recall``, rising steeply above the threshold.

    A text shorter than a shingle counts as one shingle, and a text without words has no links. Rows are deduplicated
    by id, keeping the text with the smallest hash, and rows with a null id are dropped.
    """
    texts = (
        prepare_texts(documents)
        .filter("doc_id IS NOT NULL")
        .selectExpr("*", _FINGERPRINT)
    )

    def compute_sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _BLOCK_BYTES):
            tokens = minhash_tokens(*shingle_hashes(batch["text"], shingle_words))
            yield batch.drop_columns("text").append_column("tokens", tokens)

    sketches = texts.mapInArrow(
        compute_sketches, "doc_id bigint, fingerprint binary, tokens array<smallint>"
    )
    deduplicated = sketches.groupBy("doc_id").agg(
        *exprs("min(struct(fingerprint, tokens)) AS chosen")
    )
    doc_sketches = save(deduplicated.select("doc_id", "chosen.*"), "sketches")
    dedup_aggs = exprs(
        "min(doc_id) AS node", "count(*) AS copies", "any_value(tokens) AS tokens"
    )
    sets = save(
        doc_sketches.filter("size(tokens) > 0").groupBy("fingerprint").agg(*dedup_aggs),
        "sets",
    )

    groups = label_components(candidate_links(sets, threshold, recall, block_rows))
    candidates = groups.join(sets, "node").selectExpr(
        "node AS doc_id", "fingerprint", "copies", "component AS group"
    )
    shingled = _shingle_sets(texts, save(candidates, "candidates"), shingle_words)
    links = save(
        _exact_links(
            shingled, Fraction(str(threshold)).limit_denominator(10**6), block_rows
        ),
        "links",
    )

    classes = (
        sets.select("fingerprint", "node", "copies")
        .join(label_components(links), "node", "left")
        .join(links.groupBy("node").agg(*exprs("sum(links) AS links")), "node", "left")
    )
    return lookup(
        doc_sketches.drop("tokens"), classes, ["fingerprint"], "left"
    ).selectExpr(
        "doc_id",
        "coalesce(component, node, doc_id) AS class_id",
        "coalesce(links, 0) + coalesce(copies - 1, 0) AS n_links",
    )


def _shingle_sets(
    texts: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Rescan the texts and compute distinct ``shingles`` for the candidate documents only."""

    def compute_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _BLOCK_BYTES):
            hashes, offsets = shingle_hashes(batch["text"], shingle_words)
            sets = [
                np.unique(hashes[start:end]).view(np.int64)
                for start, end in pairwise(offsets)
            ]
            shingles = to_list_array(
                np.concatenate(sets),
                sizes_to_offsets([len(shingles) for shingles in sets]),
            )
            yield batch.drop_columns("text").append_column("shingles", shingles)

    matched = texts.join(
        broadcast_if_small(candidates), ["doc_id", "fingerprint"]
    ).dropDuplicates(["doc_id"])
    candidate_texts = matched.selectExpr("group", "doc_id AS node", "copies", "text")
    shingled = candidate_texts.mapInArrow(
        compute_shingles,
        "group bigint, node bigint, copies bigint, shingles array<bigint>",
    )
    return save(shingled.selectExpr("*", "bigint(size(shingles)) AS size"), "shingles")


def _exact_links(
    shingled: DataFrame, threshold: Fraction, block_rows: int
) -> DataFrame:
    """Return ``node``, ``neighbour`` and ``links`` rows that connect each class and sum to each node's link count.

    A group too large for one block gets a centre: the shingles present in the majority of a sample of its members.
    Members are stored compactly as their symmetric difference from it. By the triangle inequality, all members within
    half the maximum Jaccard distance of the centre are linked without pairwise comparison.
    """
    load_template = (
        f"least(1, greatest(1D / {block_rows}, {{}} / {_SHINGLES_PER_BLOCK}))"
    )
    totals = shingled.groupBy("group").agg(
        *exprs("count(*) AS members", f"sum({load_template.format('size')}) AS load")
    )
    large_group_members = lookup(
        shingled,
        broadcast_if_small(save(totals.filter("load > 1"), "groups")),
        ["group"],
    )
    centres = (
        large_group_members.filter(
            f"pmod(xxhash64(node), members) < {_CENTRE_SAMPLE_SIZE}"
        )
        .selectExpr("group", "members", "explode(shingles) AS shingle")
        .groupBy("group", "members", "shingle")
        .count()
        .filter(f"2 * count > least(members, {_CENTRE_SAMPLE_SIZE})")
        .groupBy("group")
        .agg(*exprs("collect_list(shingle) AS centre"))
    )
    numerator, denominator = threshold.as_integer_ratio()
    diff_expr = "coalesce(array_except(shingles, centre) || array_except(centre, shingles), shingles) AS difference"
    is_core = f"4L * {denominator} * size(difference) <= {denominator - numerator} * (size + array_size(centre) + size(difference))"
    centred = lookup(shingled, save(centres, "centres"), ["group"], "left").selectExpr(
        "*", diff_expr
    )
    members = centred.selectExpr(
        "group",
        "node",
        "copies",
        "size",
        "difference",
        f"coalesce({is_core}, false) AS core",
    )
    members = save(members, "differences")
    core_aggs = [
        "min(IF(core, node, NULL)) AS first_core",
        "sum(IF(core, copies, 0)) AS core_copies",
    ]
    group_stats = members.groupBy("group").agg(
        *exprs(*core_aggs, *block_counts(load_template.format("size(difference)")))
    )
    members = lookup(members, group_stats, ["group"])

    def is_similar(left: pa.Table, right: pa.Table) -> np.ndarray:
        diff_sizes = _symmetric_differences(left["difference"], right["difference"])
        size_sums = np.asarray(left["size"])[:, None] + np.asarray(right["size"])
        return denominator * (size_sums - diff_sizes) >= numerator * (
            size_sums + diff_sizes
        )

    core_links = members.filter("core").selectExpr(
        "node", "first_core AS neighbour", "core_copies - copies AS links"
    )
    return core_links.unionByName(
        compare_in_tiles(members.drop("first_core", "core_copies"), is_similar)
    )


def _symmetric_differences(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Compute the symmetric difference size for every pair of sets by multiplying their incidence matrices."""
    (left_values, left_offsets), (right_values, right_offsets) = from_list_array(
        left
    ), from_list_array(right)
    common = np.intersect1d(left_values, right_values)
    sides = []
    for values, offsets in ((left_values, left_offsets), (right_values, right_offsets)):
        columns = np.searchsorted(common, values)
        is_common = columns < np.searchsorted(common, values, side="right")
        sides.append(
            (
                len(offsets) - 1,
                offsets_to_run_ids(offsets)[is_common],
                *np.divmod(columns[is_common], _COLUMNS_PER_PRODUCT),
            )
        )
    diff_sizes = np.diff(left_offsets)[:, None] + np.diff(right_offsets)
    for chunk_id in range(-(-len(common) // _COLUMNS_PER_PRODUCT)):
        matrices = [
            np.zeros((size, min(len(common), _COLUMNS_PER_PRODUCT)), np.float32)
            for size, *_ in sides
        ]
        for matrix, (_, rows, chunk_ids, columns) in zip(matrices, sides, strict=True):
            matrix[rows[chunk_ids == chunk_id], columns[chunk_ids == chunk_id]] = 1
        diff_sizes -= 2 * (matrices[0] @ matrices[1].T).astype(np.int64)
    return diff_sizes
