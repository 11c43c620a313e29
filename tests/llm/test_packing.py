import math
import zlib
from collections import defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoptally.llm import jobs
from shoptally.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from shoptally.llm.packing_plan import plan_packing
from shoptally.llm.runtime import tokenizer_file
from shoptally.llm.word_tokenizer import WordTokenizer
from tests.compare import assert_rows_equal, rows
from tests.llm.corpus import make_documents_df, make_edge_case_rows, read_stored_rows


@pytest.fixture(scope="module")
def by_word() -> WordTokenizer:
    return WordTokenizer(Path(tokenizer_file(jobs.BYTE_TOKENIZER)).read_text("utf-8"))


@pytest.fixture(scope="module")
def library(by_word) -> Tokenizer:
    return Tokenizer.from_str(by_word.definition)


def reference_pieces(documents, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    for doc_id, text in documents:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, end in enumerate(
            range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
        ):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def get_sequence_lengths(packed_df) -> list[int]:
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


def count_planned_sequences(histogram) -> int:
    patterns = plan_packing(histogram)
    planned_counts = np.zeros_like(histogram)
    for repeats, parts in patterns:
        assert repeats > 0 and 0 < sum(length * count for length, count in parts) < len(
            histogram
        )
        for length, count in parts:
            planned_counts[length] += repeats * count
    assert np.array_equal(planned_counts, histogram)
    return sum(pattern.repeats for pattern in patterns)


@settings(deadline=None, max_examples=60, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**10]), min_size=1, max_size=24)
)
def test_packing_plan_covers_histogram_exactly(counts):
    count_planned_sequences(np.array([0, *counts]))


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*"   \n\n\t.,!'séЯ漢7\xa0\x85", "the", "<|endoftext|>"])
        ).map("".join)
    )
)
def test_per_word_tokenization_matches_full_text_tokenization(by_word, library, texts):
    ids, offsets = by_word.encode(pa.array(texts, pa.string()))
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@pytest.mark.parametrize("scale", [1, 10**6])
def test_packing_plan_is_near_optimal(scale):
    lengths = np.random.default_rng(0).lognormal(5.2, 1, 30_000).astype(int) % 512 + 1
    assert (
        count_planned_sequences(np.bincount(lengths, minlength=513) * scale)
        <= 1.002 * lengths.sum() * scale / 512
    )


@pytest.mark.parametrize("name", [jobs.BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_edge_case_rows_round_trip_through_packing(spark, name):
    documents = make_edge_case_rows() + [
        (100 + n, "the same length") for n in range(300)
    ]
    packed_df = pack_pieces(
        split_into_pieces(
            make_documents_df(spark, documents), tokenizer_file(name), 64
        ),
        64,
    )
    assert max(get_sequence_lengths(packed_df)) <= 64
    sequences = dict(rows(assemble_sequences(packed_df), "sequence_id", "ids"))
    unpacked = [
        (*piece, sequences[sequence_id][4 * offset : 4 * (offset + piece[-1])])
        for *piece, sequence_id, offset in rows(
            packed_df, "doc_id", "piece", "start", "length", "sequence_id", "offset"
        )
    ]
    assert_rows_equal(
        rows(packed_df, "doc_id", "piece", "start", "length", "ids"), unpacked
    )
    assert_rows_equal(
        rows(packed_df, "doc_id", "piece", "start", "length", "ids"),
        reference_pieces(documents, name, 64),
    )


def test_preserves_extra_columns_and_rejects_oversized_pieces(spark):
    pieces_df = spark.range(1, 5).selectExpr(
        "id AS doc_id", "0 AS piece", "id AS length"
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "7 AS row", "8 AS chunk", "9 AS offset"), 5
    )
    assert get_sequence_lengths(packed_df) == [5, 5] and set(
        rows(packed_df, "row", "chunk")
    ) == {(7, 8)}
    with pytest.raises(ValueError):
        pack_pieces(pieces_df, 3)


def test_handles_empty_input(spark):
    assert jobs.packing_layout(make_documents_df(spark, [])).count() == 0


def test_job_packs_all_tokens_efficiently(spark, data_dir):
    packed_df = jobs.packed_sequences(spark, data_dir)
    pieces = reference_pieces(read_stored_rows(data_dir), jobs.BYTE_TOKENIZER, 2048)
    expected = [(*piece, zlib.crc32(ids)) for *piece, ids in pieces]
    assert_rows_equal(
        rows(packed_df, "doc_id", "piece", "start", "length", "ids_crc32"), expected
    )
    lengths = get_sequence_lengths(packed_df)
    assert max(lengths) <= 2048 and len(lengths) <= 1.005 * math.ceil(
        sum(lengths) / 2048
    )
