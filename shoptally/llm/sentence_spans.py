"""Substring deduplication using a sliding window of sentences.

Each span of consecutive sentences is hashed, the hashes are joined across the corpus, and all sentences inside a
duplicate span are removed. Only hashes and ids take part in that join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shoptally.functions.sql import exprs
from shoptally.llm.arrays import (
    span_mask,
    from_list_array,
    hash_pairs,
    hash_runs,
    offsets_to_run_ids,
    concat_ranges,
    run_offsets,
)
from shoptally.llm.runtime import save, prepare_texts
from shoptally.llm.texts import Texts, rebatch_by_bytes, byte_set
from shoptally.operators.relational import lookup

_SENTENCE_TERMINATORS = byte_set(b".!?")
_CLOSING_PUNCTUATION = byte_set(b"\"')]")


@dataclass(frozen=True)
class SpanRule:
    """Size limits for the spans built forward and backward from each sentence.

    A span normally covers ``sentences`` sentences, or the whole text if it has fewer. It is extended until it has
    ``min_words`` words, since a few short sentences can repeat by chance. It ends early once it has ``enough_words``
    words, so that duplicate passages made of long sentences are also detected.
    """

    sentences: int = 3
    min_words: int = 12
    enough_words: int = 24


class _Spans(NamedTuple):
    """Sentence offsets for a batch, plus each span's row, first sentence, end sentence (exclusive) and hash."""

    sentence_starts: np.ndarray
    sentence_bounds: np.ndarray
    rows: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray


def remove_repeated_spans(
    documents: DataFrame, rule: SpanRule = SpanRule(), keep_columns: bool = False
) -> DataFrame:
    """Remove duplicate sentence spans, keeping the first occurrence by ``doc_id`` and then by position.

    Returns one row per input row with ``doc_id``, the remaining ``text``, and the original and removed sentence
    counts ``n_sentences`` and ``n_removed``. ``keep_columns`` adds the extra input columns as a struct ``other``.

    Spans are matched against the original input word by word, so spacing does not matter. A sentence ends at a line
    break or at a word that ends in ``.``, ``!`` or ``?``, and is removed with its trailing whitespace. Rows that share
    an id are not deduplicated against each other, and a row with a null id is compared only with itself.
    """

    def hash_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            spans = _spans(Texts.of(batch["text"]), rule)
            first_indices = np.unique(
                hash_pairs(spans.rows, spans.hashes), return_index=True
            )[1]
            doc_ids = batch["doc_id"].take(spans.rows[first_indices])
            yield pa.record_batch(
                {"span": spans.hashes[first_indices].view(np.int64), "doc_id": doc_ids}
            )

    def remove_duplicates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            text, n_sentences, n_removed = _remove_duplicate_spans(
                Texts.of(batch["text"]), batch["seen"], rule
            )
            columns = [batch["doc_id"], text, n_sentences, n_removed, batch["other"]]
            yield pa.record_batch(
                columns, names=["doc_id", "text", "n_sentences", "n_removed", "other"]
            )

    hashed = (
        prepare_texts(documents)
        .filter("doc_id IS NOT NULL")
        .mapInArrow(hash_spans, "span bigint, doc_id bigint")
    )
    spans = save(hashed, "spans")
    shared_spans = (
        spans.groupBy("span")
        .agg(*exprs("min(doc_id) AS owner", "count(*) AS holders"))
        .filter("holders > 1")
    )
    duplicates = lookup(spans, shared_spans, ["span"], where="doc_id > owner")
    duplicates_by_doc = save(
        duplicates.groupBy("doc_id").agg(*exprs("collect_set(span) AS seen")),
        "repeated-spans",
    )
    texts = prepare_texts(
        documents, f"struct({'* EXCEPT (text)' if keep_columns else 'doc_id'}) AS other"
    )
    schema = StructType.fromDDL(
        "doc_id bigint, text string, n_sentences bigint, n_removed bigint"
    )
    cleaned = texts.join(duplicates_by_doc, "doc_id", "left").mapInArrow(
        remove_duplicates, schema.add(texts.schema["other"])
    )
    return cleaned if keep_columns else cleaned.drop("other")


def _spans(texts: Texts, rule: SpanRule) -> _Spans:
    words = texts.words()
    last_bytes = texts.data[words.ends - 1]
    is_boundary = np.zeros(len(words.starts) + 1, bool)
    is_boundary[1:] = _SENTENCE_TERMINATORS[last_bytes] | (
        _CLOSING_PUNCTUATION[last_bytes]
        & _SENTENCE_TERMINATORS[texts.data[words.ends - 2]]
    )
    is_boundary[
        np.append(
            0, np.searchsorted(words.starts, np.flatnonzero(texts.data == ord("\n")))
        )
    ] = True
    word_offsets = np.flatnonzero(is_boundary)
    sentence_offsets = np.searchsorted(word_offsets, words.bounds)
    n_sentences = len(word_offsets) - 1
    forward_ranges = _span_ranges(word_offsets, sentence_offsets, rule)
    backward_ranges = (
        n_sentences
        - _span_ranges(
            word_offsets[-1] - word_offsets[::-1],
            n_sentences - sentence_offsets[::-1],
            rule,
        )[::-1]
    )
    packed_ranges = np.sort(
        np.concatenate(
            [
                (ranges[0] << 32) + ranges[1]
                for ranges in (forward_ranges, backward_ranges)
            ]
        )
    )
    starts, ends = np.divmod(packed_ranges[run_offsets(packed_ranges)[:-1]], 2**32)
    rows = offsets_to_run_ids(sentence_offsets)[starts]
    sentence_hashes = hash_runs(
        texts.hashes(words.starts, words.ends), np.diff(word_offsets)
    )
    span_hashes = hash_runs(
        sentence_hashes[concat_ranges(starts, ends - starts)], ends - starts
    )
    return _Spans(
        words.starts[word_offsets[:-1]],
        sentence_offsets,
        rows,
        starts,
        ends,
        span_hashes,
    )


def _span_ranges(
    word_offsets: np.ndarray, sentence_offsets: np.ndarray, rule: SpanRule
) -> np.ndarray:
    """Return the ``[start, end)`` sentence range of the span starting at each sentence, if it fits in the text."""
    rows = offsets_to_run_ids(sentence_offsets)
    starts = np.arange(len(word_offsets) - 1)
    ends = starts + np.minimum(rule.sentences, np.diff(sentence_offsets))[rows]
    ends = np.minimum(
        ends, np.searchsorted(word_offsets, word_offsets[:-1] + rule.enough_words)
    )
    ends = np.maximum(
        ends, np.searchsorted(word_offsets, word_offsets[:-1] + rule.min_words)
    )
    return np.stack([starts, ends])[:, ends <= sentence_offsets[rows + 1]]


def _remove_duplicate_spans(
    texts: Texts, seen: pa.Array, rule: SpanRule
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Remove spans that occur in an earlier document (listed in ``seen``) or earlier in the same text."""
    spans = _spans(texts, rule)
    keys, (seen_hashes, seen_offsets) = hash_pairs(
        spans.rows, spans.hashes
    ), from_list_array(seen)
    is_duplicate = np.ones(len(keys), bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    is_duplicate |= np.asarray(
        pc.is_in(
            keys, pa.array(hash_pairs(offsets_to_run_ids(seen_offsets), seen_hashes))
        )
    )
    is_removed = span_mask(
        len(spans.sentence_starts), spans.firsts[is_duplicate], spans.ends[is_duplicate]
    )
    rows = offsets_to_run_ids(spans.sentence_bounds)
    sentence_ends = np.minimum(
        np.append(spans.sentence_starts, len(texts.data))[1:], texts.bounds[rows + 1]
    )
    remaining = texts.without(
        span_mask(
            len(texts.data),
            spans.sentence_starts[is_removed],
            sentence_ends[is_removed],
        )
    )
    return (
        remaining.cast(pa.string()),
        np.diff(spans.sentence_bounds),
        np.bincount(rows[is_removed], minlength=len(seen)),
    )
