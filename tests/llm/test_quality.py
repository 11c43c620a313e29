from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shoptally.llm import jobs
from shoptally.llm.quality import evaluate_quality
from shoptally.llm.robust_covariance import chi_square_quantile, fit_robust_covariance
from tests.compare import assert_rows_equal, rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
    split_words,
)

COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_statistics(documents):
    for doc_id, text, *_ in documents:
        words = split_words(text)
        lines = [line for line in (text or "").split("\n") if split_words(line)]
        trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        trigram_counts = Counter(trigrams)
        n_repeat_words = len(
            {
                i + offset
                for i, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        )
        n_symbols = sum(char in "#*$%&|<>" for char in text or "")
        base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
        yield doc_id, len(words), len("".join(words)), n_symbols, len(lines) - len(
            set(lines)
        ), n_repeat_words, base_failed


def test_detects_outliers_per_language_and_source(spark):
    clean = [(100 + n, generate_text(n, 60 + 5 * n), "xx", "books") for n in range(80)]
    duplicates = [(300 + n, generate_text(999, 200), "xx", "books") for n in range(150)]
    uppercase = [
        (500 + n, generate_text(500 + n, 150).upper(), None, "telegrams")
        for n in range(60)
    ]
    rare_source = [(600, generate_text(600, 150), "xx", None)]
    outliers = [
        *(
            (700 + n, generate_text(700 + n, 150).upper(), "xx", "books")
            for n in range(15)
        ),
        (720, generate_text(720, 150).replace(" ", "### "), "xx", "books"),
        (721, generate_text(721, 150).replace(" ", " | "), "xx", "rare"),
        (722, generate_text(722, 150), None, "telegrams"),
    ]
    edge_cases = [
        (*row, "odd", None)
        for row in [*make_edge_case_rows(), (30, "a b\n\na b\n \n \na b\r\nc a b")]
    ]
    documents = clean + duplicates + uppercase + rare_source + outliers + edge_cases
    result_df = evaluate_quality(make_documents_df(spark, documents))
    assert_rows_equal(rows(result_df, *COLUMNS), reference_statistics(documents))
    result_rows = result_df.collect()
    assert {row.doc_id for row in result_rows if not (row.kept or row.base_failed)} == {
        row[0] for row in outliers
    }
    assert all(
        row.distance is None and row.kept != row.base_failed
        for row in result_rows
        if row.lang == "odd"
    )
    assert not any(
        keyword in result_df._jdf.queryExecution().executedPlan().toString()
        for keyword in ("Python", "Arrow")
    )


def test_robust_fit_recovers_distribution_with_20_percent_outliers(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[2.0, 1.2, 0.0], [1.2, 1.0, 0.1], [0.0, 0.1, 0.5]])
    inliers = rng.multivariate_normal([1, 2, 3], covariance, 4000)
    vectors = np.concatenate([inliers, rng.normal([4, -2, 3], 0.3, (1000, 3))])
    points_df = spark.createDataFrame(
        pa.table({"cohort": ["all"] * len(vectors), "vector": vectors.tolist()})
    )
    (fit,) = fit_robust_covariance(
        points_df, [0.01] * 3, support=0.75, min_rows=10
    ).collect()
    assert fit.centre == pytest.approx([1, 2, 3], abs=0.08)
    assert np.linalg.inv(np.reshape(fit.precision, (3, 3))) == pytest.approx(
        covariance, abs=0.15
    )


def test_chi_square_quantiles():
    assert [chi_square_quantile(0.975, dof) for dof in (1, 6)] == pytest.approx(
        [5.0239, 14.4494], abs=1e-4
    )


def test_handles_empty_input(spark):
    assert evaluate_quality(make_documents_df(spark, [])).count() == 0


def test_job_matches_reference_statistics_and_quality_labels(spark, data_dir):
    result_df = jobs.quality_verdicts(spark, data_dir)
    labels = dict(read_stored_rows(data_dir, "labels", "quality"))
    assert_rows_equal(
        rows(result_df, *COLUMNS), reference_statistics(read_stored_rows(data_dir))
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept)
        for row in result_df.filter("n_words >= 50").collect()
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
