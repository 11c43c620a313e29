import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from shoptally.llm import jobs
from shoptally.llm.arrays import mix64
from shoptally.llm.hash_arrays import HashArray, get_shard_ids, write_shard
from shoptally.llm.language_model import score_documents, train_language_model
from tests.compare import assert_rows_equal, rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
    split_words,
)

START, END = " start", " end"


class ReferenceKneserNeyModel:
    """Pure-Python reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.tokens = Counter(
            token for text in texts for token in [*split_words(text, lower=True), END]
        )
        self.levels = []
        for _ in range(order):
            n, discounts = Counter(counts.values()), [0]
            for k in (1, 2, 3):
                discount = (
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    if n[1] and n[k]
                    else 0
                )
                discounts.append(discount if 0 < discount < k else k / 2)
            totals = Counter()
            backoff_mass = defaultdict(float)
            for ngram, count in counts.items():
                totals[ngram[:-1]] += count
                backoff_mass[ngram[:-1]] += discounts[min(count, 3)]
            self.levels.insert(0, (counts, discounts, totals, backoff_mass))
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        tokens = [START] * (self.order - 1) + split_words(text, lower=True) + [END]
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    def probability(self, ngram):
        prob = 1 / (len(self.tokens) + 1)
        for length, (counts, discounts, totals, backoff_mass) in enumerate(
            self.levels, 1
        ):
            count = counts[ngram[-length:]]
            context = ngram[-length:-1]
            if totals[context]:
                prob = (
                    count - discounts[min(count, 3)] + backoff_mass[context] * prob
                ) / totals[context]
        return prob

    def scores(self, documents):
        smoothed_total = self.tokens.total() + len(self.tokens) + 1
        for doc_id, text in documents:
            ngrams = self.grams(text)
            counts = [self.tokens[ngram[-1]] for ngram in ngrams]
            unigram_score = sum(
                math.log10((count + 1) / smoothed_total) for count in counts
            )
            yield doc_id, len(ngrams), sum(map(bool, counts)), unigram_score, sum(
                math.log10(self.probability(g)) for g in ngrams
            )


COLUMNS = ("doc_id", "n_tokens", "n_known", "base_score", "score")


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceKneserNeyModel([generate_text(seed, 300) for seed in range(10)], 3)
    for context in [
        (START, START),
        ("unseen", "e"),
        model.grams(generate_text(0, 300))[50][:2],
    ]:
        assert sum(
            model.probability((*context, token)) for token in [*model.tokens, "unseen"]
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 5])
def test_sharded_model_matches_reference_on_edge_cases(spark, order):
    train_docs = make_edge_case_rows()
    eval_docs = [
        *make_edge_case_rows(),
        (20, generate_text(20, 200)),
        (21, "never seen ONE"),
    ]
    model = train_language_model(
        make_documents_df(spark, train_docs), order, grams_per_shard=1_000, fan_out=3
    )
    assert model.vocabulary.shards > 1 and model.levels[-1].grams.shards > 1
    expected = ReferenceKneserNeyModel([text for _, text in train_docs], order).scores(
        eval_docs
    )
    assert_rows_equal(
        rows(score_documents(make_documents_df(spark, eval_docs), model), *COLUMNS),
        expected,
    )


def test_handles_empty_input(spark):
    model = train_language_model(make_documents_df(spark, []))
    assert score_documents(make_documents_df(spark, []), model).count() == 0
    assert rows(
        score_documents(make_documents_df(spark, [(1, "two words")]), model)
    ) == [(1, 3, 0, 0.0, 0.0, 1.0)]


def test_job_matches_reference_and_beats_unigram_baseline_on_held_out_documents(
    spark, data_dir
):
    documents = read_stored_rows(data_dir)
    held_out_ids = {
        doc_id for doc_id, _ in documents if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceKneserNeyModel(
        [text for doc_id, text in documents if doc_id not in held_out_ids], 3
    )
    result_df = jobs.language_model_scores(spark, data_dir)
    assert_rows_equal(rows(result_df, *COLUMNS), reference.scores(documents))
    held_out_rows = result_df.filter("held_out").collect()
    assert {(row.doc_id, row.train_tokens) for row in held_out_rows} == {
        (doc_id, reference.tokens.total()) for doc_id in held_out_ids
    }
    assert sum(row.score for row in held_out_rows) > sum(
        row.base_score for row in held_out_rows
    )


@pytest.mark.parametrize("size", [1, 2, 17, 5_000])
def test_hash_array_returns_stored_values_and_zero_for_missing_keys(tmp_path, size):
    hashes = mix64(np.arange(2 * size, dtype=np.uint64))
    shard_dir = f"file:{tmp_path}"
    keys = np.sort(hashes[:size])
    keys_by_shard = {
        shard: keys[get_shard_ids(keys, 3) == shard]
        for shard in set(get_shard_ids(keys, 3).tolist())
    }
    files = {
        shard: write_shard(shard_dir, shard_keys, (shard_keys % 1000 + 1)[None])
        for shard, shard_keys in keys_by_shard.items()
    }
    assert HashArray(shard_dir, 3, files, 1).find(hashes)[0].tolist() == [
        *(hashes[:size] % 1000 + 1),
        *[0] * size,
    ]
