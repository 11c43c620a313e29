import random
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest

from shoptally.llm import jobs
from shoptally.llm.components import label_components
from shoptally.llm.jaccard_join import near_duplicate_classes
from tests.compare import assert_rows_equal, rows
from tests.llm.corpus import (
    replace_random_words,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
    split_words,
)


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_duplicate_clusters(documents):
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in documents:
        words = split_words(text, lower=True)
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter()
    for doc_ids, n_shingles in Counter(map(tuple, inverted_index.values())).items():
        for pair in combinations(doc_ids, 2):
            overlaps[pair] += n_shingles
    edges = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if 5 * overlap >= 4 * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (doc_id, cluster_id, degrees[doc_id])
        for doc_id, cluster_id in reference_connected_components(
            shingles, edges
        ).items()
    ]


def test_large_groups_are_split_into_blocks_and_counted_exactly(spark):
    original = generate_text(1, 300)
    template = generate_text(2, 60)
    texts = [replace_random_words(original, seed, seed % 9) for seed in range(250)] + [
        original
    ] * 100
    texts += [f"{template} {generate_text(seed, 25)}" for seed in range(10, 210)] + [
        original.upper(),
        f" {original}\n",
    ]
    chain = [generate_text(3, 200)]
    for seed in range(25):
        chain.append(replace_random_words(chain[-1], 1000 + seed, 2))
    documents = list(enumerate(texts + chain))
    assert_rows_equal(
        rows(
            near_duplicate_classes(make_documents_df(spark, documents), block_rows=32)
        ),
        reference_duplicate_clusters(documents),
    )


def test_matches_pairs_at_similarity_threshold_but_not_below(spark):
    documents = []
    for pair in range(600):
        words = [f"w{pair}n{i}" for i in range(104)]
        documents += [
            (2 * pair, " ".join(words)),
            (2 * pair + 1, " ".join(words[: 84 if pair < 500 else 83])),
        ]
    matched_ids = [
        doc_id
        for doc_id, _, degree in rows(
            near_duplicate_classes(make_documents_df(spark, documents))
        )
        if degree
    ]
    assert max(matched_ids) < 1000 and len(matched_ids) >= 980


def test_handles_edge_case_rows(spark):
    actual = rows(
        near_duplicate_classes(
            make_documents_df(
                spark, [*make_edge_case_rows(), (11, ""), (12, "ONE"), (13, "la " * 9)]
            )
        )
    )
    unique_id_rows = [
        row for row in make_edge_case_rows() if row[0] not in (None, 9, 10)
    ] + [(11, ""), (12, "ONE"), (13, "la " * 9)]
    candidate_texts = (generate_text(9, 80), generate_text(10, 70))
    assert actual in [
        sorted(
            reference_duplicate_clusters(
                [*unique_id_rows, (9, generate_text(9, 80)), (10, text)]
            )
        )
        for text in candidate_texts
    ]


def test_handles_empty_input(spark):
    assert near_duplicate_classes(make_documents_df(spark, [])).count() == 0


def test_labels_path_and_star_components_spanning_multiple_tasks(spark):
    nodes = random.Random(0).sample(range(-5000, 5000), 1500)
    edges = [
        *zip(nodes[:799], nodes[1:800], strict=True),
        *((nodes[800], leaf) for leaf in nodes[801:]),
    ]
    edges_df = spark.createDataFrame(
        pa.table(list(map(list, zip(*edges, strict=True))), ["node", "neighbour"])
    )
    assert dict(
        rows(label_components(edges_df, links_per_task=200))
    ) == reference_connected_components(nodes, edges)


def test_rejects_unreachable_recall(spark):
    with pytest.raises(ValueError):
        near_duplicate_classes(make_documents_df(spark, []), recall=1)


def test_job_matches_brute_force(spark, data_dir):
    assert_rows_equal(
        rows(jobs.near_duplicates(spark, data_dir)),
        reference_duplicate_clusters(read_stored_rows(data_dir)),
    )
