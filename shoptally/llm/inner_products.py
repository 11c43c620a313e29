"""Exact top-k maximum inner product search with FEXIPRO pruning (Li et al., 2017).

Queries and vectors are partitioned into blocks, with one task per pair of blocks. Each task scans the vectors in
descending norm order, so a query terminates early once no remaining norm is large enough. Until then, most pairs are
pruned by an upper bound: the partial inner product over the top singular vectors plus the Cauchy-Schwarz bound on the
residuals. Exact integer inner products are computed only for the remaining pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoptally.functions.sql import exprs
from shoptally.llm.arrays import from_list_array, run_offsets
from shoptally.llm.runtime import prepare_workers, save
from shoptally.operators.relational import over, top_rows

CELLS_PER_BLOCK = 2**21

_EXPLAINED_ENERGY_RATIO = 0.85
_STRIP_ROWS = 256
_NO_SCORE = np.iinfo(np.int64).min
# Bounds are widened by this fraction of the product of the norms, which far exceeds any rounding error.
_TOLERANCE = 1e-9


class _Block(NamedTuple):
    ids: np.ndarray
    vectors: np.ndarray
    leading: np.ndarray
    residual_norms: np.ndarray
    norms: np.ndarray

    def rows(self, indices: slice | np.ndarray) -> _Block:
        return _Block(*(column[indices] for column in self))


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` holding ``floor(scale * x)`` for each component of ``embedding``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    is_valid = (
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(double(x)) < double('inf'))"
    )
    vector_expr = f"transform(embedding, x -> floor({scale} * double(x))) AS vector"
    return embeddings.filter(is_valid).selectExpr(
        "bigint(vec_id) AS vec_id", vector_expr
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    cells_per_block: int = CELLS_PER_BLOCK,
) -> DataFrame:
    """Return each query's top ``k`` vectors by inner product, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have the schema returned by ``quantize``. Ties go to the smaller id, and a vector with the query's own
    id is excluded. Rows are deduplicated by id, keeping the minimum vector. Vectors with fewer dimensions are
    zero-padded. The job fails if norms are so large that a score could overflow 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    prepare_workers(vectors.sparkSession)
    queries, vectors = (
        df.groupBy("vec_id").agg(*exprs("min(vector) AS vector"))
        for df in (queries, vectors)
    )
    # Duplicate vectors tie, so only the first k + 1 can be returned (one extra in case the query is among them).
    numbered = vectors.selectExpr(
        "*", f"row_number() {over(['vector'], 'vec_id')} AS copy"
    )
    vectors = numbered.filter(f"copy <= {k + 1}").drop("copy")
    queries, vectors = save(queries, "queries"), save(vectors, "vectors")
    num_queries = queries.count()
    num_vectors, dim = vectors.selectExpr(
        "count(*)", "greatest(max(size(vector)), 1)"
    ).first()
    broadcast_basis = vectors.sparkSession.sparkContext.broadcast(
        _top_singular_vectors(vectors, dim)
    )
    num_query_blocks = num_queries * dim // cells_per_block + 1
    cores_per_block = math.ceil(
        vectors.sparkSession.sparkContext.defaultParallelism / num_query_blocks
    )
    num_vector_blocks = max(num_vectors * dim // cells_per_block + 1, cores_per_block)

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_block_col: str,
        num_other_blocks: int,
    ):
        block_expr = f"int(pmod(xxhash64(vec_id), {num_blocks})) AS {block_col}"
        replicated = df.selectExpr(
            "*",
            block_expr,
            f"explode(sequence(0, {num_other_blocks - 1})) AS {other_block_col}",
        )
        return replicated.groupBy("query_block", "vector_block")

    def search_tile(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
        query_block = _block(query_table, broadcast_basis.value)
        candidates = _block(vector_table, broadcast_basis.value)
        starts = range(0, len(query_block.ids) or 1, _STRIP_ROWS)
        return pa.concat_tables(
            _search_top_k(query_block.rows(slice(i, i + _STRIP_ROWS)), candidates, k)
            for i in starts
        )

    tile_matches = (
        group_by_tile(
            queries, "query_block", num_query_blocks, "vector_block", num_vector_blocks
        )
        .cogroup(
            group_by_tile(
                vectors,
                "vector_block",
                num_vector_blocks,
                "query_block",
                num_query_blocks,
            )
        )
        .applyInArrow(search_tile, "query_id bigint, vec_id bigint, score bigint")
    )
    top_matches = top_rows(tile_matches, "score", "vec_id", k, per=["query_id"])
    return top_matches.selectExpr("query_id", "place AS rank", "vec_id", "score")


def _top_singular_vectors(vectors: DataFrame, dim: int) -> np.ndarray:
    """Compute the right singular vectors that capture most of the energy, from the Gram matrix of all vectors."""

    def compute_partial_gram(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dim, dim))
        for batch in batches:
            matrix = _to_matrix(batch["vector"], dim).astype(float)
            gram += matrix.T @ matrix
        yield pa.record_batch({"cell": np.arange(dim * dim), "part": gram.ravel()})

    cells = (
        vectors.mapInArrow(compute_partial_gram, "cell bigint, part double")
        .groupBy("cell")
        .sum("part")
        .toArrow()
        .sort_by("cell")
    )
    basis, energies, _ = np.linalg.svd(
        np.asarray(cells[1]).reshape(dim, dim), hermitian=True
    )
    return basis[
        :,
        : np.searchsorted(np.cumsum(energies), _EXPLAINED_ENERGY_RATIO * energies.sum())
        + 1,
    ]


def _to_matrix(column: pa.Array, dim: int) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to ``dim``. Truncated components would only multiply zeros."""
    values, offsets = from_list_array(column)
    sizes = np.diff(offsets)
    matrix = np.zeros((len(sizes), sizes.max(initial=dim)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix[:, :dim]


def _block(table: pa.Table, basis: np.ndarray) -> _Block:
    """Project the table's vectors onto ``basis`` and return a block sorted by descending norm."""
    vectors = _to_matrix(table["vector"], len(basis))
    projections = vectors @ basis
    residual_norms, norms = (
        np.linalg.norm(matrix, axis=1)
        for matrix in (vectors - projections @ basis.T, vectors)
    )
    return _Block(
        np.asarray(table["vec_id"]), vectors, projections, residual_norms, norms
    ).rows(np.argsort(-norms))


def _search_top_k(queries: _Block, candidates: _Block, k: int) -> pa.Table:
    if (
        queries.norms.max(initial=0)
        * candidates.norms.max(initial=0)
        * (1 + _TOLERANCE)
        >= 2**63
    ):
        raise OverflowError("the vectors are too long for 64-bit inner products")
    query_indices = np.repeat(np.arange(len(queries.ids)), k)
    scores = np.full(len(query_indices), _NO_SCORE)
    ids = np.zeros(len(query_indices), np.int64)
    for start in range(0, len(candidates.ids), _STRIP_ROWS):
        strip = candidates.rows(slice(start, start + _STRIP_ROWS))
        thresholds = scores[k - 1 :: k]
        active_indices = np.flatnonzero(
            queries.norms * strip.norms[0] * (1 + _TOLERANCE) >= thresholds
        )
        if not len(active_indices):
            break
        active = queries.rows(active_indices)
        upper_bounds = active.leading @ strip.leading.T + np.outer(
            active.residual_norms, strip.residual_norms
        )
        unpruned = (
            upper_bounds
            >= (
                thresholds[active_indices] - _TOLERANCE * active.norms * strip.norms[0]
            )[:, None]
        )
        rows, columns = np.nonzero(unpruned & (active.ids[:, None] != strip.ids))
        exact_scores = np.einsum(
            "ij,ij->i", active.vectors[rows], strip.vectors[columns]
        )
        merged_indices = np.append(query_indices, active_indices[rows])
        scores = np.append(scores, exact_scores)
        ids = np.append(ids, strip.ids[columns])
        order = np.lexsort((ids, ~scores, merged_indices))
        top_k = order[
            (run_offsets(merged_indices[order])[:-1, None] + np.arange(k)).ravel()
        ]
        scores, ids = scores[top_k], ids[top_k]
    has_score = scores != _NO_SCORE
    return pa.table(
        {
            "query_id": queries.ids[query_indices[has_score]],
            "vec_id": ids[has_score],
            "score": scores[has_score],
        }
    )
