"""SentencePiece encoding and decoding, with giant documents spread over the cluster by a max-plus scan."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptally.functions.sql import exprs
from shoptally.llm.arrays import to_list_array
from shoptally.llm.max_plus import (
    TransferMatrix,
    best_boundary_offsets,
    compute_transfer_matrix,
)
from shoptally.llm.pieces import SPACE_MARK, PieceModel, load_model, broadcast_model
from shoptally.llm.runtime import save, prepare_texts
from shoptally.llm.texts import rebatch_by_bytes
from shoptally.llm.word_lattice import lattice_of, normalize_texts, word_starts
from shoptally.llm.word_memo import WordCache

CHUNK_CHARS = 2**15

# Pieces are spelt with one Latin-1 character per byte, so the next character can separate them.
_SEPARATOR = "\u0100"
_CHUNK_FIELDS = pa.schema(
    {
        "doc_id": pa.int64(),
        "giant": pa.int64(),
        "chunk_no": pa.int32(),
        "before": "str",
        "chunk": "str",
        "after": "str",
    }
)
_CHUNKS_SCHEMA = "doc_id bigint, giant bigint, chunk_no int, before string, chunk string, after string"
_TRANSFERS_SCHEMA = (
    "giant bigint, chunk_no int, "
    "transfer struct<scores: array<array<double>>, preferences: array<array<bigint>>, reaches: array<bigint>>"
)


def encode_documents(
    documents: DataFrame, model_file: str, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """``doc_id`` and the ``ids`` of the whole text, the same that the SentencePiece library gives.

    A text of more than ``chunk_chars`` characters is cut into chunks at arbitrary places, also inside a word, and
    these are worked on by different tasks. A shorter text is its own only chunk and needs no shuffle. An empty text
    has no ids. Every input row gives one row, whatever its ``doc_id``.
    """
    shared = broadcast_model(documents.sparkSession, model_file)
    if chunk_chars < 2 * load_model(shared.value).longest:
        raise ValueError("a chunk must be at least twice as long as the longest piece")

    def encode_whole(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(shared.value)
        for block in rebatch_by_bytes(batches):
            yield block.select(["doc_id"]).append_column(
                "ids", _encode_normalized(model, normalize_texts(model, block["text"]))
            )

    texts = prepare_texts(documents)
    is_giant = F.length("text") > chunk_chars
    whole = texts.filter(~is_giant).mapInArrow(
        encode_whole, "doc_id bigint, ids array<int>"
    )
    return whole.unionByName(
        _encode_long_texts(texts.filter(is_giant), shared, chunk_chars)
    )


def decode_ids(ids: Column | str, model_file: str) -> Column:
    """The texts of a column of id arrays, in built-in expressions.

    Null ids and control tokens are skipped, a null array is an empty text, bytes that are not UTF-8 become U+FFFD,
    and an id outside the vocabulary reads like the unknown token. Decoding undoes encoding, except for the model's
    normalisation and for U+2581, which stands for a space.
    """
    model = load_model(Path(model_file).read_bytes())
    surfaces = [surface.decode("latin-1") for surface in _token_bytes(model)]
    table = F.split(F.lit(_SEPARATOR.join(surfaces)), _SEPARATOR)
    unknown = surfaces[model.library.unk_id()]
    parts = F.transform(
        ids,
        lambda number: F.coalesce(
            F.get(table, number), F.when(number.isNotNull(), unknown)
        ),
    )
    text = F.make_valid_utf8(
        F.encode(F.concat_ws("", parts), "ISO-8859-1").cast("string")
    )
    return (
        F.regexp_replace(text, r"\A ", "")
        if model.normalize("a").startswith(SPACE_MARK)
        else text
    )


def _encode_long_texts(
    texts: DataFrame, shared: Broadcast, chunk_chars: int
) -> DataFrame:
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(shared.value)
        for batch in batches:
            for row in batch.to_pylist():
                chunks = _split_into_chunks(
                    model.normalize(row.pop("text")), chunk_chars, model.longest
                )
                yield pa.RecordBatch.from_pylist(
                    [row | chunk for chunk in chunks], _CHUNK_FIELDS
                )

    def summarize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(shared.value)
        for batch in batches:
            parts = batch.select(["before", "chunk", "after"]).to_pylist()
            fields = zip(
                *(compute_transfer_matrix(model, **part) for part in parts), strict=True
            )
            transfers = pa.StructArray.from_arrays(
                map(pa.array, fields), TransferMatrix._fields
            )
            yield batch.select(["giant", "chunk_no"]).append_column(
                "transfer", transfers
            )

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reaches = [
                best_boundary_offsets([TransferMatrix(**part) for part in parts])
                for parts in batch["transfers"].to_pylist()
            ]
            yield batch.select(["giant"]).append_column(
                "reaches", pa.array(reaches, pa.list_(pa.int32()))
            )

    def trace_back(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(shared.value)
        for block in rebatch_by_bytes(batches):
            yield block.drop_columns("text").append_column(
                "ids", _encode_normalized(model, block["text"])
            )

    # Numbers tell the giants apart even where ids do not. Once they are written, a retry cannot change them.
    chunks = save(
        texts.withColumn("giant", F.monotonically_increasing_id()).mapInArrow(
            cut, _CHUNKS_SCHEMA
        ),
        "chunks",
    )
    spread = chunks.repartition("giant", "chunk_no")
    reaches = (
        spread.mapInArrow(summarize, _TRANSFERS_SCHEMA)
        .groupBy("giant")
        .agg(
            *exprs(
                "sort_array(collect_list(struct(chunk_no, transfer))).transfer AS transfers"
            )
        )
        .mapInArrow(scan, "giant bigint, reaches array<int>")
        .selectExpr("giant", "reaches", "posexplode(reaches) AS (chunk_no, reach)")
        .selectExpr(
            "giant",
            "chunk_no",
            "reach",
            "coalesce(get(reaches, chunk_no + 1), 0) AS next_reach",
        )
    )
    return (
        spread.join(reaches, ["giant", "chunk_no"])
        .selectExpr(
            "doc_id",
            "giant",
            "chunk_no",
            "substring(chunk, reach + 1) || left(after, next_reach) AS text",
        )
        .mapInArrow(
            trace_back, "doc_id bigint, giant bigint, chunk_no int, ids array<int>"
        )
        .groupBy("doc_id", "giant")
        .agg(
            *exprs(
                "flatten(sort_array(collect_list(struct(chunk_no, ids))).ids) AS ids"
            )
        )
        .drop("giant")
    )


def _split_into_chunks(text: str, chunk_chars: int, margin: int) -> Iterator[dict]:
    """The last chunk takes the remainder, so that none is shorter than ``chunk_chars`` unless it is the only one."""
    cuts = [0, *range(chunk_chars, len(text) - chunk_chars + 1, chunk_chars), len(text)]
    for number, (start, end) in enumerate(pairwise(cuts)):
        before = text[max(start - margin, 0) : start]
        after = text[end : end + margin]
        yield {
            "chunk_no": number,
            "before": before,
            "chunk": text[start:end],
            "after": after,
        }


def _encode_normalized(model: PieceModel, normalized_texts: pa.Array) -> pa.Array:
    ids, bounds = _build_cached_encoder(model).numbers(normalized_texts, word_starts)
    return to_list_array(ids.view(np.int32), bounds)


@lru_cache(maxsize=1)
def _build_cached_encoder(model: PieceModel) -> WordCache:
    return WordCache(lattice_of(model).encodings)


def _token_bytes(model: PieceModel) -> list[bytes]:
    """The bytes that each id stands for."""
    surfaces = [b""] * model.library.get_piece_size()
    surfaces[model.library.unk_id()] = model.library.decode(
        [model.library.unk_id()]
    ).encode()
    for piece, number in model.ids.items():
        surfaces[number] = piece.replace(SPACE_MARK, " ").encode()
    for value, number in enumerate(model.byte_ids):
        surfaces[number] = bytes([value])
    return surfaces
