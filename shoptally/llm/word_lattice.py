"""Vectorized Viterbi decoding over a batch of word lattices, advancing one character per NumPy step."""

from __future__ import annotations

from functools import lru_cache
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa

from shoptally.llm.arrays import sizes_to_offsets, offsets_to_run_ids, run_offsets
from shoptally.llm.pieces import SPACE_MARK, PieceModel

# Longer words are too rare to vectorize well, so they fall back to the model's per-word path, with the same result.
_MAX_VECTORIZED_LENGTH = 48
_PAIR_SLOTS = 2**21 - 9


class WordLattice:
    """Computes token counts or token ids for batches of normalised words with a given model."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._pieces = ["", *model.ids]
        self._ids = np.array([0, *model.ids.values()], "<u4")
        self._lengths = np.array([len(piece) for piece in self._pieces])
        self._weights = np.array([model.weight(piece) for piece in self._pieces])
        self._automaton = ahocorasick.Automaton()
        for index, piece in enumerate(self._pieces):
            self._automaton.add_word(piece, index)
        self._automaton.make_automaton()
        self._pair_verdicts = np.zeros(_PAIR_SLOTS, np.int64)

    def counts(self, words: list[str]) -> list[int]:
        """Return each word's token count. The forward pass tracks counts, so no backtracking is needed."""
        vectorizable = [word if self._is_plain(word) else "" for word in words]
        _, counts, ends = self._sweep(vectorizable)
        return [
            count if word == vectorized_word else self._model.count(word)
            for word, vectorized_word, count in zip(
                words, vectorizable, counts[ends].tolist(), strict=True
            )
        ]

    def encodings(self, words: list[str]) -> list[bytes]:
        """Return each word's token ids packed as little-endian uint32."""
        vectorizable = [word if self._is_plain(word) else "" for word in words]
        last_pieces, counts, ends = self._sweep(vectorizable)
        on_path = np.zeros(len(counts), bool)
        positions = ends
        while len(positions := positions[last_pieces[positions] > 0]):
            on_path[positions] = True
            positions = positions - self._lengths[last_pieces[positions]]
        ids = self._ids[last_pieces[on_path]].tobytes()
        spans = pairwise((4 * sizes_to_offsets(counts[ends])).tolist())
        return [
            (
                ids[start:end]
                if word == vectorized_word
                else np.array(self._model.encode(word), "<u4").tobytes()
            )
            for word, vectorized_word, (start, end) in zip(
                words, vectorizable, spans, strict=True
            )
        ]

    def _is_plain(self, word: str) -> bool:
        return len(word) <= _MAX_VECTORIZED_LENGTH and self._model.alphabet.issuperset(
            word
        )

    def _sweep(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the Viterbi forward pass over the space-joined words.

        Return the best path's last piece and token count at each position, and each word's end position.
        """
        offsets = sizes_to_offsets(np.fromiter(map(len, words), np.int64) + 1)
        matches = np.fromiter(
            chain.from_iterable(self._automaton.iter(" ".join(words))), np.int64
        ).reshape(-1, 2)
        depths = (np.arange(offsets[-1]) - offsets[offsets_to_run_ids(offsets)]).astype(
            np.uint8
        )[matches[:, 0]]
        matches = matches.take(np.argsort(depths, kind="stable"), axis=0)
        scores, (last_pieces, counts) = np.zeros(offsets[-1]), np.zeros(
            (2, offsets[-1]), np.int64
        )
        for lo, hi in pairwise(sizes_to_offsets(np.bincount(depths))):
            ends = matches[lo:hi, 0] + 1
            pieces = matches[lo:hi, 1]
            starts = ends - self._lengths[pieces]
            candidate_scores = scores[starts] + self._weights[pieces]
            if self._model.merging:
                multi_char = np.flatnonzero(ends - starts > 1)
                candidate_scores[
                    multi_char[
                        ~self._may_follow(
                            last_pieces[starts[multi_char]], pieces[multi_char]
                        )
                    ]
                ] = -np.inf
            scores[ends] = -np.inf
            np.maximum.at(scores, ends, candidate_scores)
            # Matches at each position are ordered longest first, so ties go to the longest piece.
            best = np.flatnonzero(candidate_scores == scores[ends])
            best = best[run_offsets(ends[best])[:-1]]
            last_pieces[ends[best]], counts[ends[best]] = (
                pieces[best],
                counts[starts[best]] + 1,
            )
        return last_pieces, counts, offsets[1:] - 1

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether the model allows each pair of adjacent pieces, using a direct-mapped cache."""
        pair_keys = left * len(self._pieces) + right
        entries = self._pair_verdicts[pair_keys % _PAIR_SLOTS]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        new_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
        piece_strings = (
            [self._pieces[index] for index in side.tolist()]
            for side in np.divmod(new_keys, len(self._pieces))
        )
        new_entries = 2 * new_keys + np.fromiter(
            map(self._model.judge_pair, *piece_strings), bool
        )
        self._pair_verdicts[new_keys % _PAIR_SLOTS], entries[misses] = (
            new_entries,
            new_entries[inverse],
        )
        return entries & 1 == 1


@lru_cache(maxsize=1)
def lattice_of(model: PieceModel) -> WordLattice:
    """Return the model's lattice, cached per process."""
    return WordLattice(model)


def normalize_texts(model: PieceModel, column: pa.Array) -> pa.Array:
    """Apply the model's normalisation rules to a text column."""
    return pa.array([model.normalize(text) for text in column.to_pylist()], pa.string())


def word_starts(data: np.ndarray) -> np.ndarray:
    """Return the byte offset at which each run of ``SPACE_MARK`` starts in normalised UTF-8."""
    first, second, third = SPACE_MARK.encode()
    offsets = np.flatnonzero(data == first)
    offsets = offsets[(data[offsets + 1] == second) & (data[offsets + 2] == third)]
    return offsets[np.diff(offsets, prepend=-4) > 3]
