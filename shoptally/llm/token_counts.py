"""Count SentencePiece tokens per document without materializing the tokens."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoptally.llm.arrays import sizes_to_offsets
from shoptally.llm.pieces import PieceModel, load_model, broadcast_model
from shoptally.llm.runtime import prepare_texts
from shoptally.llm.texts import rebatch_by_bytes
from shoptally.llm.word_lattice import lattice_of, normalize_texts, word_starts
from shoptally.llm.word_memo import WordCache


def count_tokens(documents: DataFrame, model_file: str) -> DataFrame:
    """Count the tokens in each document's full text, returning ``doc_id``, ``n_bytes`` and ``n_tokens``.

    The Viterbi pass tracks the piece count alongside the best score, so no backtracking is needed. An
    out-of-vocabulary character counts as one token per byte, and an empty text has 0 tokens. Each input row produces
    one output row regardless of its ``doc_id``, and no shuffle is required.
    """
    model_broadcast = broadcast_model(documents.sparkSession, model_file)

    def count_batch_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        model = load_model(model_broadcast.value)
        for batch in rebatch_by_bytes(batches):
            counts, offsets = _build_cached_counter(model).numbers(
                normalize_texts(model, batch["text"]), word_starts
            )
            yield batch.drop_columns("text").append_column(
                "n_tokens", pa.array(np.diff(sizes_to_offsets(counts)[offsets]))
            )

    texts = prepare_texts(documents).selectExpr(
        "*", "bigint(octet_length(text)) AS n_bytes"
    )
    return texts.mapInArrow(
        count_batch_tokens, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )


@lru_cache(maxsize=1)
def _build_cached_counter(model: PieceModel) -> WordCache:
    lattice = lattice_of(model)
    return WordCache(
        lambda words: [count.to_bytes(4, "little") for count in lattice.counts(words)]
    )
