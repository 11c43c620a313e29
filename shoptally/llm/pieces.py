"""Lattice-based SentencePiece tokenization: Aho-Corasick finds every piece in a text, and Viterbi selects the path.

Both model types reduce to best-path problems over that lattice:

- A unigram model selects the path with the highest total score. Ties are broken by the longest last piece, then the
  piece before it, and so on. Scores are summed exactly, whereas the library rounds them to single precision.
- A BPE model selects the unique path in which every adjacent pair of pieces re-encodes to the same two pieces
  (Berglund and van der Merwe, 2023). Pieces have zero weight, and all other pairs are disallowed.

No piece crosses a word boundary, so words are encoded independently and cached.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from math import inf
from pathlib import Path

import ahocorasick
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import SparkSession

SPACE_MARK = "▁"

_PAIR_CACHE_SIZE = 2**16


@dataclass(frozen=True)
class ViterbiResult:
    """The score, piece count and last piece of the best path for each prefix of a text."""

    scores: Sequence[float]
    counts: Sequence[int]
    last_pieces: Sequence[str]

    def path(self, end: int) -> list[str]:
        """Backtrack from ``end`` and return the pieces of the best path for that prefix."""
        pieces = []
        while end:
            pieces.append(self.last_pieces[end])
            end -= len(pieces[-1])
        return pieces[::-1]


class PieceModel:
    """A unigram or BPE model with byte fallback and without user-defined symbols."""

    def __init__(self, content: bytes):
        self.library = processor = sentencepiece.SentencePieceProcessor(
            model_proto=content
        )
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        token_ids = range(processor.get_piece_size())
        self.ids = {
            processor.id_to_piece(i): i
            for i in token_ids
            if not any(check(i) for check in special_checks)
        }
        self.byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        # Single-byte characters missing from the vocabulary, such as the line feed, use their byte fallback id.
        self.ids = {
            chr(byte): self.byte_ids[byte] for byte in range(1, 128) if byte != ord(" ")
        } | self.ids
        self.alphabet = frozenset(piece for piece in self.ids if len(piece) == 1)
        if not all(map(processor.is_byte, self.byte_ids)):
            raise ValueError("the model must have byte fallback")
        if any(
            SPACE_MARK in piece.lstrip(SPACE_MARK)
            or not self.alphabet.issuperset(piece)
            for piece in self.ids
        ):
            raise ValueError(
                "every piece must lie within a word and consist of characters that are pieces"
            )
        self.longest = max(map(len, self.ids))
        self.merging = not _supports_nbest(processor)
        self._priorities = {
            piece: processor.get_score(token_id) for piece, token_id in self.ids.items()
        }
        self._automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self._automaton.add_word(piece, (piece, len(piece), self.weight(piece)))
        self._automaton.make_automaton()
        self.may_follow = lru_cache(_PAIR_CACHE_SIZE)(self.judge_pair)

    def normalize(self, text: str) -> str:
        """Apply the model's normalisation rules, replacing spaces with ``SPACE_MARK``."""
        return self.library.normalize(text)

    def weight(self, piece: str) -> float:
        """Return a piece's contribution to the path score. Unknown characters score 0, as all paths share them."""
        return 0.0 if self.merging else self._priorities.get(piece, 0.0)

    def matches(self, text: str) -> Iterator[tuple[int, tuple[str, int, float]]]:
        """Find every piece and unknown character in the text, with its length and weight.

        Matches are ordered by end position, then by descending length.
        """
        if self.alphabet.issuperset(text):
            return self._automaton.iter(text)
        unknown_matches = (
            (index, (char, 1, 0.0))
            for index, char in enumerate(text)
            if char not in self.alphabet
        )
        return heapq.merge(
            self._automaton.iter(text), unknown_matches, key=lambda match: match[0]
        )

    def sweep(self, text: str) -> ViterbiResult:
        """Run the Viterbi forward pass. Ties keep the first path found, matching the model's tie-breaking rule."""
        text_length = len(text)
        is_bpe = self.merging
        may_follow = self.may_follow
        scores = [0.0] + [-inf] * text_length
        counts = [0] * (text_length + 1)
        last_pieces = [""] * (text_length + 1)
        for end, (piece, length, weight) in self.matches(text):
            end += 1
            start = end - length
            score = scores[start] + weight
            if score > scores[end] and (
                not is_bpe or length == 1 or may_follow(last_pieces[start], piece)
            ):
                scores[end], counts[end], last_pieces[end] = (
                    score,
                    counts[start] + 1,
                    piece,
                )
        return ViterbiResult(scores, counts, last_pieces)

    def count(self, text: str) -> int:
        """Count the tokens in a normalised text. Unknown characters count as one token per byte."""
        unknown_chars = "".join(char for char in text if char not in self.alphabet)
        return (
            self.sweep(text).counts[-1]
            + len(unknown_chars.encode())
            - len(unknown_chars)
        )

    def encode(self, text: str) -> list[int]:
        """Encode a normalised text as token ids."""
        ids = []
        for piece in self.sweep(text).path(len(text)):
            ids += (
                [self.ids[piece]]
                if piece in self.ids
                else [self.byte_ids[byte] for byte in piece.encode()]
            )
        return ids

    def judge_pair(self, left: str, right: str) -> bool:
        """Return whether two pieces can be adjacent. An empty piece represents the start or end of the text."""
        if not self.merging:
            return True
        symbols = list(left + right)
        while len(symbols) > 1:
            priorities = [
                self._priorities.get(first + second, -inf)
                for first, second in pairwise(symbols)
            ]
            merge_index = priorities.index(max(priorities))
            if priorities[merge_index] == -inf:
                break
            symbols[merge_index : merge_index + 2] = [
                symbols[merge_index] + symbols[merge_index + 1]
            ]
        return symbols == [piece for piece in (left, right) if piece]


def split_words(normalized_text: str) -> list[str]:
    """Split a normalised text before each run of ``SPACE_MARK``. The first word may be empty."""
    return (
        normalized_text.replace(SPACE_MARK, f" {SPACE_MARK}")
        .replace(f"{SPACE_MARK} ", SPACE_MARK)
        .split(" ")
    )


def broadcast_model(spark: SparkSession, model_file: str) -> Broadcast:
    """Validate a model file and broadcast its bytes. The broadcast size is bounded by the vocabulary."""
    content = Path(model_file).read_bytes()
    load_model(content)
    return spark.sparkContext.broadcast(content)


@lru_cache(maxsize=1)
def load_model(content: bytes) -> PieceModel:
    """Load a model from its serialized bytes, caching it per process."""
    return PieceModel(content)


def _supports_nbest(processor: sentencepiece.SentencePieceProcessor) -> bool:
    """Check for n-best encoding, which only unigram models support. The library does not expose the model type."""
    try:
        processor.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return False
    return True
