import hashlib
import random
from functools import reduce

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from shoptally.llm import jobs
from shoptally.llm.max_plus import prefix_products
from shoptally.llm.piece_encoding import decode_ids, encode_documents
from shoptally.llm.runtime import tokenizer_file
from shoptally.llm.token_counts import count_tokens
from tests.compare import assert_rows_equal, rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
)


@pytest.fixture(params=["merges", "unigram"])
def model_file(request, tmp_path) -> str:
    """Return the public model's path, or a unigram variant's with small integer scores that sum exactly and often tie."""
    public_model_path = tokenizer_file(jobs.PIECE_MODEL)
    if request.param == "merges":
        return public_model_path
    model = sentencepiece_model_pb2.ModelProto.FromString(
        library(public_model_path).serialized_model_proto()
    )
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for piece_id, piece in enumerate(model.pieces):
        if piece.type == piece.NORMAL:
            piece.score = -2 - piece_id % 3
    (tmp_path / "unigram.model").write_bytes(model.SerializeToString())
    return str(tmp_path / "unigram.model")


def library(model_file: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


def make_split_edge_case_rows():
    """Return rows whose chunk boundaries are far from any word boundary or crossed by many candidate segmentations."""
    rng = random.Random(3)
    texts = [
        " " * 333,
        "=" * 401,
        "a" + " " * 170 + "b",
        "ab" * 200,
        generate_text(1, 400).replace(" ", ""),
        "🙂\n" * 90,
    ]
    texts += [
        "".join(rng.choices(alphabet, k=600))
        for alphabet in ("ab", "et n", "-=_ .*", "in g\U0001f9a9漢") * 4
    ]
    return [
        (doc_id, text and text[:9000]) for doc_id, text in make_edge_case_rows()
    ] + [*enumerate(texts, 100)]


@pytest.mark.parametrize("chunk_chars", [32, 101])
def test_chunked_encoding_matches_sentencepiece(spark, model_file, chunk_chars):
    encode = library(model_file).encode
    expected = [
        (doc_id, encode(text or "")) for doc_id, text in make_split_edge_case_rows()
    ]
    assert_rows_equal(
        rows(
            encode_documents(
                make_documents_df(spark, make_split_edge_case_rows()),
                model_file,
                chunk_chars,
            )
        ),
        expected,
    )


def test_token_counts_match_sentencepiece(spark, model_file):
    documents = make_edge_case_rows() + make_split_edge_case_rows()
    encode = library(model_file).encode
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in documents
    ]
    assert_rows_equal(
        rows(count_tokens(make_documents_df(spark, documents), model_file)), expected
    )


def test_encode_decode_round_trip(spark, model_file):
    decoded_df = encode_documents(
        make_documents_df(spark, make_edge_case_rows()), model_file
    ).select("doc_id", decode_ids("ids", model_file))
    assert_rows_equal(
        rows(decoded_df),
        [(doc_id, text or "") for doc_id, text in make_edge_case_rows()],
    )


def test_decoding_handles_null_special_and_invalid_token_ids(spark):
    model_file = tokenizer_file(jobs.PIECE_MODEL)
    hello_ids = library(model_file).encode("hello")
    edge_case_ids = [None, [1, None, *hello_ids, 2], [258], [*hello_ids, 10**6]]
    ids_df = spark.createDataFrame(enumerate(edge_case_ids), "n int, ids array<int>")
    decoded_df = ids_df.select("n", decode_ids("ids", model_file))
    assert rows(decoded_df) == [(0, ""), (1, "hello"), (2, "�"), (3, "hello ⁇ ")]


def test_handles_empty_input(spark):
    model_file = tokenizer_file(jobs.PIECE_MODEL)
    assert encode_documents(make_documents_df(spark, []), model_file).count() == 0
    assert count_tokens(make_documents_df(spark, []), model_file).count() == 0


@pytest.mark.parametrize("count", [1, 2, 7, 16])
def test_prefix_scan_matches_sequential_max_plus_product(count):
    rng = np.random.default_rng(count)
    sizes = rng.integers(1, 5, count + 1)
    matrices = [rng.integers(-9, 0, sizes[i : i + 2]) for i in range(count)]
    for end, product in enumerate(prefix_products(matrices), 1):
        assert np.array_equal(
            product,
            reduce(lambda a, b: (a[:, :, None] + b).max(axis=1), matrices[:end]),
        )


def test_jobs_match_sentencepiece(spark, data_dir):
    encode = library(tokenizer_file(jobs.PIECE_MODEL)).encode
    encoded = [
        (doc_id, (text or "").encode(), encode(text or ""))
        for doc_id, text in read_stored_rows(data_dir)
    ]
    expected = [
        (doc_id, len(ids), ids, hashlib.sha256(text).hexdigest())
        for doc_id, text, ids in encoded
    ]
    assert_rows_equal(rows(jobs.sentencepiece_round_trip(spark, data_dir)), expected)
    assert_rows_equal(
        rows(jobs.token_counts(spark, data_dir)),
        [(row[0], *map(len, row[1:])) for row in encoded],
    )
