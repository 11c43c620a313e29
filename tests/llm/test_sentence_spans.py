import re
from collections import defaultdict

from shoptally.llm import jobs
from shoptally.llm.sentence_spans import remove_repeated_spans
from tests.compare import assert_rows_equal, rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
    split_words,
)


def split_sentences(text: str) -> list[str]:
    sentences, is_sentence_start = [], True
    for word, whitespace in re.findall(r"(\S+)(\s*)", text, re.ASCII):
        sentences += (
            [word + whitespace]
            if is_sentence_start
            else [sentences.pop() + word + whitespace]
        )
        is_sentence_start = "\n" in whitespace or re.search(
            r"""[.!?]["')\]]?\Z""", word
        )
    return sentences


def extract_spans(sentences: list[str]):
    words = [tuple(split_words(sentence)) for sentence in sentences]
    span_indices = set()
    for order in (range(len(words)), range(len(words))[::-1]):
        for start in range(len(words)):
            for end in range(start + 1, len(words) + 1):
                n_words = sum(len(words[i]) for i in order[start:end])
                if n_words >= 24 or n_words >= 12 and end - start >= min(3, len(words)):
                    span_indices.add(tuple(sorted(order[start:end])))
                    break
    return [
        (tuple(words[i] for i in indices), indices) for indices in sorted(span_indices)
    ]


def reference_span_dedup(documents):
    doc_ids_by_span = defaultdict(list)
    for doc_id, text in documents:
        for span, _ in extract_spans(split_sentences(text or "")):
            doc_ids_by_span[span] += [] if doc_id is None else [doc_id]
    min_doc_ids = {
        span: min(ids, default=None) for span, ids in doc_ids_by_span.items()
    }
    for doc_id, text in documents:
        sentences, seen, removed = split_sentences(text or ""), set(), set()
        for span, indices in extract_spans(sentences):
            if span in seen or doc_id is not None and min_doc_ids[span] < doc_id:
                removed.update(indices)
            seen.add(span)
        deduped_text = "".join(
            sentence for i, sentence in enumerate(sentences) if i not in removed
        )
        yield doc_id, re.match(r"\s*", text or "", re.ASCII)[0] + deduped_text, len(
            sentences
        ), len(removed)


def test_keeps_first_occurrence_and_ignores_short_phrases(spark):
    passage = (
        "Rain fell all through the night. The river rose a lot! Nobody could cross it. "
    )
    documents = [
        (7, f"Yes. No. Maybe. {passage}Then it stopped."),
        (
            3,
            f"Yes. No. Maybe. Hear this now, all of you good people of the town.\n{passage}",
        ),
        (9, f"A glued start {passage}"),
    ]
    assert rows(remove_repeated_spans(make_documents_df(spark, documents))) == [
        (3, documents[1][1], 7, 0),
        (7, "Yes. No. Maybe. Then it stopped.", 7, 3),
        (9, documents[2][1], 3, 0),
    ]


def test_handles_edge_cases_and_heavily_duplicated_passage(spark):
    documents = make_edge_case_rows() + [
        (
            n,
            f"{generate_text(n, 40)} {generate_text(0, 70)} {generate_text(-n - 900, 30)}",
        )
        for n in range(100, 400)
    ]
    assert_rows_equal(
        rows(remove_repeated_spans(make_documents_df(spark, documents))),
        reference_span_dedup(documents),
    )


def test_handles_empty_input_and_null_text(spark):
    assert remove_repeated_spans(make_documents_df(spark, [])).count() == 0
    assert rows(remove_repeated_spans(make_documents_df(spark, [(1, None)]))) == [
        (1, "", 0, 0)
    ]


def test_job_matches_brute_force(spark, data_dir):
    assert_rows_equal(
        rows(jobs.deduplicated_texts(spark, data_dir)),
        reference_span_dedup(read_stored_rows(data_dir)),
    )
