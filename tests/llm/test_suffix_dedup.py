import hashlib
import random
import re
from bisect import bisect_left

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptally.llm import jobs
from shoptally.llm.suffix_dedup import remove_repeated_bytes
from shoptally.llm.suffix_sort import suffix_ranks
from shoptally.llm.texts import uint64_windows
from tests.compare import assert_rows_equal, rows
from tests.llm.corpus import (
    replace_random_words,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
)


def reference_substring_dedup(documents, window):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    min_doc_ids = {}
    for doc_id, data in sorted(row for row in encoded_docs if row[0] is not None):
        for i in range(len(data) - window + 1):
            min_doc_ids.setdefault(data[i : i + window], doc_id)
    for doc_id, data in encoded_docs:
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if doc_id is not None and min_doc_ids[data[i : i + window]] < doc_id:
                duplicate_mask[i : i + window] = b"x" * window
        deduped_bytes = bytes(
            value
            for value, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        removed_spans = list(re.finditer(b"x+", duplicate_mask))
        yield doc_id, len(data), deduped_bytes, [
            span.start() for span in removed_spans
        ], [span.end() for span in removed_spans]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"\xff", b"a" * 20, b"ab" * 9]),
        min_size=60,
        max_size=90,
    ),
    st.integers(1, 55),
)
def test_deep_shallow_suffix_sort_matches_naive_sort(parts, depth):
    data = b"".join(parts)
    starts = np.arange(len(data) - depth + 1)
    keys = [(start >= 3, data[start : start + depth]) for start in starts]
    ranks = suffix_ranks(
        uint64_windows(np.frombuffer(data, np.uint8)),
        starts,
        np.array([0, 3, len(starts)]),
        depth,
    )
    sorted_keys = sorted(keys)
    assert ranks.tolist() == [bisect_left(sorted_keys, key) for key in keys]


@pytest.mark.parametrize(
    ("window", "suffixes_per_bucket"), [(50, 2**18), (50, 40), (11, 500)]
)
def test_matches_brute_force_on_edge_cases_and_repetitive_text(
    spark, window, suffixes_per_bucket
):
    rng = random.Random(5)
    shared = "".join(random.Random(6).choices("abcdefgh", k=50))
    texts = [
        f"<{shared}>",
        f"[{shared}]",
        f"({shared[:49]})",
        shared[:25],
        shared[25:],
        "é" * 25 + "è",
        "ê" + "é" * 26,
    ]
    texts += [
        f"{generate_text(n, 12)} {shared[:30]} {generate_text(n + 500, 12)} {generate_text(0, 20)}"
        for n in range(1, 200)
    ]
    texts += [
        replace_random_words(generate_text(1, 150), seed, 3) for seed in range(30)
    ] + ["z" * size for size in (49, 50, 3000)]
    texts += ["".join(rng.choices(["a" * 9, "b"], k=120)) for _ in range(20)]
    documents = make_edge_case_rows() + list(
        zip(rng.sample(range(20, 999), len(texts)), texts, strict=True)
    )
    result_df = remove_repeated_bytes(
        make_documents_df(spark, documents),
        window,
        suffixes_per_bucket=suffixes_per_bucket,
    )
    actual = rows(
        result_df, "doc_id", "n_bytes", "kept", "removed.start", "removed.end"
    )
    assert_rows_equal(actual, reference_substring_dedup(documents, window))


def test_handles_empty_input_and_texts_shorter_than_window(spark):
    assert remove_repeated_bytes(make_documents_df(spark, [])).count() == 0
    assert rows(
        remove_repeated_bytes(make_documents_df(spark, [(1, None), (2, "ab")]))
    ) == [(1, 0, b"", []), (2, 2, b"ab", [])]


def test_job_matches_brute_force(spark, data_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped_bytes),
            len(starts),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, n_bytes, deduped_bytes, starts, _ in reference_substring_dedup(
            read_stored_rows(data_dir), 50
        )
    ]
    assert_rows_equal(rows(jobs.repeated_substring_report(spark, data_dir)), expected)
