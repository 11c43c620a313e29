"""Block-max inverted index (Ding and Suel, 2011) for exact top-k cosine search over sparse vectors."""

from __future__ import annotations

import numpy as np

from shoptally.llm.arrays import sizes_to_offsets, offsets_to_run_ids, concat_ranges

BLOCK_ROWS = 128

# Round similarities to this many decimals so that ties don't depend on floating-point summation order.
_DIGITS = 12


class BlockMaxIndex:
    """Postings segmented by term and row block, with the maximum weight of each segment."""

    def __init__(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        bounds: np.ndarray,
        term_count: int,
    ):
        """Index sparse vectors in CSR layout, with ``bounds`` as the row offsets. Weights must be positive."""
        rows = offsets_to_run_ids(bounds)
        self._blocks = (len(bounds) - 1) // BLOCK_ROWS + 1
        segment_ids = terms * self._blocks + rows // BLOCK_ROWS
        order = np.argsort(segment_ids, kind="stable")
        self._places = (rows[order] % BLOCK_ROWS).astype(np.uint8)
        self._weights = weights[order]
        self._stretch_bounds = sizes_to_offsets(
            np.bincount(segment_ids, minlength=term_count * self._blocks)
        )
        self._maxima = np.zeros((term_count, self._blocks))
        np.maximum.at(self._maxima.reshape(-1), segment_ids, weights)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return up to ``k`` top rows with positive similarity and their scores, breaking ties by lowest row index.

        Blocks are scored in descending order of upper bound until no remaining block can reach the k-th best score.
        """
        upper_bounds = weights @ self._maxima[terms]
        pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        rows = np.zeros(0, np.int64)
        similarities = np.zeros(0)
        batch_size = 2
        while len(pending):
            new_rows, new_similarities = self._score(
                terms, weights, pending[:batch_size]
            )
            rows = np.append(rows, new_rows)
            similarities = np.append(similarities, new_similarities)
            top_k = np.lexsort((rows, -similarities))[:k]
            rows = rows[top_k]
            similarities = similarities[top_k]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            if len(rows) == k:
                pending = pending[
                    upper_bounds[pending] + 10**-_DIGITS >= similarities[-1]
                ]
        return rows, similarities

    def _score(
        self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        segment_ids = (terms[:, None] * self._blocks + blocks).ravel()
        starts = self._stretch_bounds[segment_ids]
        sizes = self._stretch_bounds[segment_ids + 1] - starts
        postings, (term, block) = concat_ranges(starts, sizes), np.divmod(
            offsets_to_run_ids(sizes_to_offsets(sizes)), len(blocks)
        )
        scores = np.bincount(
            block * BLOCK_ROWS + self._places[postings],
            weights[term] * self._weights[postings],
        )
        hits = np.flatnonzero(scores)
        return blocks[hits // BLOCK_ROWS] * BLOCK_ROWS + hits % BLOCK_ROWS, scores[
            hits
        ].round(_DIGITS)
