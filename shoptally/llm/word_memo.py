"""Word-level tokenization cache. Most words in a corpus are repeats, so each distinct word is tokenized once."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoptally.llm.texts import Texts, binary_column, flat_bytes

_WORDS_PER_CALL = 4096
_SLOTS = 2**22
_CAPACITY_BYTES = 64 * 2**20


class WordCache:
    """Memoizes ``encode_words``, which returns packed little-endian uint32 values for each word in a list.

    Words and results are stored in two Arrow columns, indexed by a hash table that keeps the latest word per slot.
    The whole cache is cleared once the columns exceed a fixed size.
    """

    def __init__(self, encode_words: Callable[[list[str]], Iterable[bytes]]):
        self._solve = encode_words
        self._forget()

    def numbers(
        self, column: pa.Array, find_boundaries: Callable[[np.ndarray], np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split texts into words with ``find_boundaries`` and return the flat encoded values and per-text offsets."""
        data, text_offsets = flat_bytes(column)
        word_offsets = np.sort(
            np.append(text_offsets, find_boundaries(data)), kind="stable"
        )
        dict_encoded = pc.dictionary_encode(binary_column(data, word_offsets))
        results = self._results(dict_encoded.dictionary)
        values, value_offsets = flat_bytes(results.take(dict_encoded.indices))
        return (
            values.view("<u4"),
            value_offsets[np.searchsorted(word_offsets, text_offsets)] // 4,
        )

    def _results(self, words: pa.Array) -> pa.Array:
        if self._known.nbytes > _CAPACITY_BYTES:
            self._forget()
        texts = Texts.of(words)
        slots = (texts.hashes(texts.bounds[:-1], texts.bounds[1:]) & _SLOTS - 1).view(
            np.int64
        )
        rows = self._rows[slots]
        misses = np.flatnonzero(pc.not_equal(self._known["word"].take(rows), words))
        uncached_words = (
            words.take(misses).cast(pa.string()).to_numpy(zero_copy_only=False)
        )
        results = [
            result
            for batch in batched(uncached_words, _WORDS_PER_CALL)
            for result in self._solve(list(batch))
        ]
        self._rows[slots[misses]] = rows[misses] = len(self._known) + np.arange(
            len(misses)
        )
        new_entries = pa.record_batch(
            {"word": words.take(misses), "result": pa.array(results, pa.binary())}
        )
        self._known = pa.concat_batches([self._known, new_entries])
        return self._known["result"].take(rows)

    def _forget(self) -> None:
        self._known, self._rows = pa.record_batch(
            {"word": [b""], "result": [b""]}
        ), np.zeros(_SLOTS, np.int32)
