import pytest

import corpus_pipeline
from shoptally.llm.runtime import save
from tests.compare import rows
from tests.llm.corpus import (
    replace_random_words,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.llm.test_toxicity import generate_toxic_text, make_labels_df


@pytest.fixture
def folder(spark, tmp_path) -> str:
    make_labels_df(spark, [(n, int(n >= 200)) for n in range(100, 230)]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    return str(tmp_path)


def test_each_stage_removes_only_targeted_content(spark, folder):
    clean = {n: generate_text(n, 120) for n in range(100, 200)}
    toxic = {n: generate_toxic_text(n, 120) for n in range(200, 240)}
    low_quality = {
        300: generate_text(300, 120).upper().replace(" ", "!! "),
        301: "too short",
        302: None,
    }
    duplicates = {400: clean[100], 401: replace_random_words(clean[101], 1, 1)}
    partial_duplicates = {
        500: f"{generate_text(500, 200)}\n{clean[102]}",
        501: f"{clean[103]}\n{clean[104]}",
    }
    texts = clean | toxic | low_quality | duplicates | partial_duplicates
    docs_df = make_documents_df(spark, [*texts.items(), (105, clean[105])]).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    schema, remaining_ids = docs_df.dtypes, set(texts)
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [toxic, low_quality, duplicates, [501]], strict=False
    ):
        docs_df, remaining_ids = save(
            stage(spark, docs_df, folder), name
        ), remaining_ids - set(removed_ids)
        assert (
            docs_df.dtypes == schema
            and {doc_id for (doc_id,) in rows(docs_df, "doc_id")} == remaining_ids
        )
    expected = clean | {500: f"{generate_text(500, 200)}\n"}
    actual = rows(docs_df, "doc_id", "text", "n_chars", "other")
    assert actual == [(n, text, len(text), "clash") for n, text in expected.items()]
    assert rows(corpus_pipeline.STAGES[-1][1](spark, docs_df, folder), "doc_id") == [
        (n,) for n in expected
    ]


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_each_stage_handles_edge_cases_and_keeps_long_clean_document(
    spark, folder, stage
):
    assert (7,) in rows(
        stage(spark, make_documents_df(spark, make_edge_case_rows()), folder), "doc_id"
    )


def test_empty_corpus_produces_no_sequences(spark, folder):
    make_documents_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
