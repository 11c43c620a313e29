import random

import numpy as np
import pytest

from shoptally.llm import jobs
from shoptally.llm.arrays import sizes_to_offsets
from shoptally.llm.block_max import BlockMaxIndex
from shoptally.llm.toxicity import SampleBounds, fit_toxicity, score_toxicity
from tests.compare import rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
)

# Synthetic placeholders for abusive words.
INSULTS = ["grubwort", "snarkle", "blightmop", "Œufpourri"]


def generate_toxic_text(seed: int, num_words: int) -> str:
    return f"{generate_text(seed, num_words)} {' and '.join(random.Random(seed).sample(INSULTS, 2))}!"


def make_labels_df(spark, labels):
    return spark.createDataFrame(labels, "doc_id bigint, toxic int")


def test_block_max_search_matches_brute_force():
    rng = np.random.default_rng(4)
    matrix = rng.integers(1, 3, (3000, 30)) * (
        rng.random((3000, 30)) < 0.4 / np.arange(1, 31)
    )
    matrix = matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)
    matrix = matrix[np.lexsort(matrix.T)]
    index = BlockMaxIndex(
        np.nonzero(matrix)[1],
        matrix[matrix > 0],
        sizes_to_offsets((matrix > 0).sum(axis=1)),
        30,
    )
    for query in matrix[::13]:
        cosines = (matrix @ query).round(12)
        expected = [
            row for row in np.argsort(-cosines, kind="stable")[:7] if cosines[row] > 0
        ]
        actual, similarities = index.nearest(np.flatnonzero(query), query[query > 0], 7)
        assert actual.tolist() == expected and similarities == pytest.approx(
            cosines[expected]
        )


@pytest.mark.parametrize(
    "bounds", [SampleBounds(), SampleBounds(examples=300, postings=100, terms=6)]
)
def test_detects_toxic_terms_at_any_position_without_bias_from_duplicates(
    spark, bounds
):
    toxic_docs = [(100 + n, generate_toxic_text(n, 80)) for n in range(60)]
    toxic_docs += [
        (200 + n, f"harmless {generate_toxic_text(77, 80)}") for n in range(40)
    ]
    clean_docs = [(300 + n, generate_text(300 + n, 80)) for n in range(300)]
    labels = [(row[0], 1) for row in toxic_docs] + [(row[0], 0) for row in clean_docs]
    labels += [(100, 0), (1, 0), (4, None), (None, 1), (99, 1)]
    model = fit_toxicity(
        make_documents_df(spark, toxic_docs + clean_docs + make_edge_case_rows()),
        make_labels_df(spark, labels),
        bounds=bounds,
    )
    assert len(model.terms) <= bounds.terms and len(model.example_ids) <= min(
        bounds.examples, bounds.postings
    )
    unseen_toxic_docs = [
        (900, generate_toxic_text(900, 20_000)),
        (901, "“SNARKLE”—œufpourri"),
    ]
    scored = score_toxicity(
        make_documents_df(
            spark, [*unseen_toxic_docs, (902, "harmless"), *make_edge_case_rows()]
        ),
        model,
    ).collect()
    assert len(scored) == 3 + len(make_edge_case_rows()) and all(
        0 < row.score < 1 for row in scored
    )
    assert {row.doc_id for row in scored if row.score >= 0.5} == {900, 901}
    assert {row.doc_id for row in scored if row.evidence} == {900, 901}
    assert all(
        example.toxic == 1 and example.doc_id < 300
        for row in scored
        for example in row.evidence
    )


@pytest.mark.parametrize("documents", [[], [(1, None), (2, "fine words")]])
def test_flags_nothing_without_toxic_training_examples(spark, documents):
    model = fit_toxicity(
        make_documents_df(spark, documents), make_labels_df(spark, [(1, 0)])
    )
    scores = rows(score_toxicity(make_documents_df(spark, documents), model), "score")
    assert [score < 0.5 for (score,) in scores] == [True] * len(documents)


def test_job_is_accurate_and_calibrated_on_held_out_labels(spark, data_root):
    # Evaluate on prose only: some low-quality documents are labelled toxic but contain no abusive words.
    corpus_dir = str(data_root / "sf0.1")
    is_prose = dict(read_stored_rows(corpus_dir, "labels", "quality"))
    labels = {
        doc_id: toxic
        for doc_id, toxic in read_stored_rows(corpus_dir, "labels", "toxic")
        if is_prose[doc_id]
    }
    scored = jobs.toxicity_scores(spark, corpus_dir).collect()
    assert len(scored) == len(read_stored_rows(corpus_dir))
    held_out = [row for row in scored if row.held_out and row.doc_id in labels]
    y_true, y_pred, scores = np.array(
        [(labels[row.doc_id], row.predicted, row.score) for row in held_out]
    ).T
    assert y_true @ y_pred >= 0.98 * max(y_true.sum(), y_pred.sum())
    assert np.mean((scores - y_true) ** 2) < 0.01
