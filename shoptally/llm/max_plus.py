"""Viterbi decoding of chunked text, implemented as a prefix scan over max-plus transfer matrices.

A state at a chunk boundary is a piece that covers the last character before the boundary. A chunk's matrix holds the
best score from each entry state to each exit state, so it can be computed independently of other chunks. The matrix
product is associative; once the scan has fixed the state at every boundary, each chunk can be backtracked on its own.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from math import inf
from typing import NamedTuple

import numpy as np

from shoptally.llm.pieces import PieceModel, split_words


class TransferMatrix(NamedTuple):
    """A chunk's ``scores`` by entry and exit state, and how far each entry state's piece extends into the chunk.

    For each exit state, ``preferences`` ranks the entry paths by the model's tie-breaking rule; higher is better.
    """

    scores: Sequence[Sequence[float]]
    preferences: Sequence[Sequence[int]]
    reaches: Sequence[int]


def compute_transfer_matrix(
    model: PieceModel, before: str, chunk: str, after: str
) -> TransferMatrix:
    """Compute the transfer matrix of a normalised chunk.

    ``before`` and ``after`` each hold one maximum piece length of context, or are empty at the ends of the text.
    Whole words inside the chunk are skipped, since all paths agree on them and they add a constant to every score.
    """
    margin = model.longest
    words = split_words(chunk[margin:-margin])
    if len(words) > 3:
        chunk = chunk[:margin] + words[0] + words[1] + words[-1] + chunk[-margin:]
    text = before + chunk + after
    entries = _boundary_states(model, text, len(before)) if before else [(0, "")]
    exits = (
        _boundary_states(model, text, len(before + chunk))
        if after
        else [(len(text), "")]
    )
    forward_passes = {
        start: model.sweep(text[start:]) for start in {end for end, _ in entries}
    }
    scores = np.full((len(entries), len(exits)), -inf)
    tie_break_ranks = np.zeros((len(entries), len(exits)), int)
    for column, (end, exit_piece) in enumerate(exits):
        paths = {
            start: [*forward.path(end - len(exit_piece) - start), exit_piece]
            for start, forward in forward_passes.items()
        }
        for row, (start, entry_piece) in enumerate(entries):
            transitions = [(entry_piece, paths[start][0]), *pairwise(paths[start][-2:])]
            if all(model.may_follow(*transition) for transition in transitions):
                scores[row, column] = forward_passes[start].scores[
                    end - len(exit_piece) - start
                ] + model.weight(exit_piece)
        reversed_lengths = {
            start: [len(piece) for piece in reversed(path)]
            for start, path in paths.items()
        }
        sort_keys = [
            [*reversed_lengths[start], len(entry_piece)]
            for start, entry_piece in entries
        ]
        tie_break_ranks[
            sorted(range(len(entries)), key=sort_keys.__getitem__), column
        ] = range(len(entries))
    return TransferMatrix(
        scores.tolist(),
        tie_break_ranks.tolist(),
        [end - len(before) for end, _ in entries],
    )


def best_boundary_offsets(transfers: Sequence[TransferMatrix]) -> list[int]:
    """Return how many leading characters of each chunk belong to a piece that starts in the previous chunk."""
    matrices = [np.array(transfer.scores) for transfer in transfers]
    prefix_scores = [np.zeros((1, 1)), *prefix_products(matrices)]
    state, offsets = 0, []
    for i in reversed(range(len(transfers))):
        path_scores = prefix_scores[i][0] + matrices[i][:, state]
        state = np.lexsort((np.array(transfers[i].preferences)[:, state], path_scores))[
            -1
        ]
        offsets.append(transfers[i].reaches[state])
    return offsets[::-1]


def prefix_products(matrices: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Compute the max-plus product of every prefix by combining adjacent pairs in a tree of logarithmic depth."""
    if len(matrices) == 1:
        return list(matrices)
    pair_prefixes = prefix_products(
        [
            _max_plus_product(*matrices[i : i + 2])
            for i in range(0, len(matrices) - 1, 2)
        ]
    )
    remaining_prefixes = (
        (
            pair_prefixes[i // 2]
            if i % 2
            else _max_plus_product(pair_prefixes[i // 2 - 1], matrices[i])
        )
        for i in range(1, len(matrices))
    )
    return [matrices[0], *remaining_prefixes]


def _max_plus_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left[:, :, None] + right).max(axis=1)


def _boundary_states(
    model: PieceModel, text: str, boundary: int
) -> list[tuple[int, str]]:
    """Return ``(end offset, piece)`` for each piece that covers the character before ``boundary``."""
    offset = boundary - model.longest
    matches = model.matches(text[offset : boundary + model.longest])
    return [
        (offset + last + 1, piece)
        for last, (piece, length, _) in matches
        if 0 <= offset + last + 1 - boundary < length
    ]
