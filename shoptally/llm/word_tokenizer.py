"""Batch text encoding with the ``tokenizers`` library, caching the token ids of each distinct word."""

from __future__ import annotations

import json
import re
from array import array
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from shoptally.llm.word_memo import WordCache

_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))
_PUNCTUATION = ".,;:!?"
# The byte-level pre-tokenizer splits a matching word into exactly these two groups, so it can be bypassed.
_PLAIN_WORD = re.compile(f"( ?[{_LETTERS}]*)([{_PUNCTUATION}]*)")


@dataclass
class WordTokenizer:
    """A caching tokenizer built from a JSON definition.

    Broadcast it before first use, so that each worker builds its own cache, which is released with the job.
    """

    definition: str

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids and per-text offsets, without adding special tokens."""
        return self._memo.numbers(
            texts, _word_ends if self._by_word else lambda data: np.zeros(0, np.int64)
        )

    @cached_property
    def _by_word(self) -> bool:
        return _respects_word_boundaries(json.loads(self.definition))

    @cached_property
    def _memo(self) -> WordCache:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode(text: str) -> bytes:
            return array(
                "I", tokenizer.encode(text, add_special_tokens=False).ids
            ).tobytes()

        if not self._by_word:
            return WordCache(partial(map, encode))
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        model = tokenizer.model
        byte_level_table = {
            ord(char): pre_tokenize(char)[0][0] for char in f" {_LETTERS}"
        }

        def encode_word(word: str) -> bytes:
            if not (match := _PLAIN_WORD.fullmatch(word)) or match[1] == " ":
                return encode(word)
            tokens = model.tokenize(
                match[1].translate(byte_level_table)
            ) + model.tokenize(match[2])
            return array("I", [token.id for token in tokens]).tobytes()

        return WordCache(partial(map, encode_word))


def _respects_word_boundaries(definition: dict) -> bool:
    """Return whether the tokenizer is byte-level and safe to apply word by word.

    Tokenization must not cross the space after a word, and no added token may match inside a ``_PLAIN_WORD``.
    """
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("add_prefix_space"),
            pre_tokenizer.get("use_regex"),
        )
        == ("ByteLevel", False, True)
        and not any(
            token["rstrip"]
            or re.search(r"\s", token["content"])
            or _PLAIN_WORD.fullmatch(token["content"])
            for token in definition["added_tokens"]
        )
    )


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return the offsets of spaces and line feeds that follow visible ASCII or U+00C0 to U+07FF (never whitespace)."""
    spaces = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    prev_byte = data[spaces - 1]
    lead_byte = data[spaces - 2]
    return spaces[
        ((prev_byte > 0x20) & (prev_byte < 0x7F))
        | ((lead_byte >= 0xC3) & (lead_byte <= 0xDF))
    ]
