import math

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoptally.llm import jobs
from shoptally.llm.inner_products import quantize, top_inner_products
from tests.compare import assert_rows_equal, rows
from tests.llm.corpus import CONFLICTING_COLUMNS


def make_quantized_vectors(spark, embeddings):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in embeddings], schema
    )
    return quantize(
        spark.createDataFrame(table).withColumns(
            {name: F.lit("clash") for name in CONFLICTING_COLUMNS}
        )
    )


def reference_top_k_search(embeddings, k):
    vectors = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in embeddings
    }
    for query_id in (vec_id for vec_id in vectors if vec_id % 10 == 0):
        scores = {
            vec_id: sum(map(int.__mul__, vectors[query_id], vectors[vec_id]))
            for vec_id in vectors
            if vec_id != query_id
        }
        for rank, match_id in enumerate(
            sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k], 1
        ):
            yield query_id, rank, match_id, scores[match_id]


@pytest.mark.parametrize("cells_per_block", [2**21, 1_500])
def test_pruned_search_is_exact_with_varied_norms_duplicates_and_ties(
    spark, cells_per_block
):
    rng = np.random.default_rng(2)
    matrix = (
        rng.normal(size=(5000, 8))
        * 0.6 ** np.arange(8)
        * rng.lognormal(0, 0.7, (5000, 1))
    )
    matrix[::3], matrix[1::17], matrix[20] = (
        3 * matrix[1],
        rng.integers(-1, 2, matrix[1::17].shape),
        0,
    )
    embeddings = list(enumerate(matrix.tolist(), -100))
    vectors_df = make_quantized_vectors(spark, embeddings)
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, 5, cells_per_block
    )
    assert_rows_equal(rows(result_df), reference_top_k_search(embeddings, 5))


def test_handles_edge_case_vectors(spark):
    valid = [
        (0, [1.0, -0.001]),
        (1, [0.5]),
        (1, [0.5]),
        (2, []),
        (10, [-1.0, 2.0, 3.0]),
    ]
    invalid = [
        (None, [9.0]),
        (20, None),
        (30, [1.0, None]),
        (40, [math.nan]),
        (50, [-math.inf]),
    ]
    vectors_df = make_quantized_vectors(spark, valid + invalid)
    assert_rows_equal(
        rows(top_inner_products(vectors_df.filter("vec_id % 10 = 0"), vectors_df, 5)),
        reference_top_k_search(valid, 5),
    )


def test_empty_input_returns_no_rows_and_score_overflow_raises(spark):
    empty_df = make_quantized_vectors(spark, [])
    large_norm_df = make_quantized_vectors(spark, [(0, [1e12]), (1, [2e12])])
    assert (
        top_inner_products(empty_df, large_norm_df, 5).count()
        == top_inner_products(large_norm_df, empty_df, 5).count()
        == 0
    )
    with pytest.raises(Exception, match="too long"):
        top_inner_products(large_norm_df, large_norm_df, 5).collect()


def test_job_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        assert_rows_equal(
            rows(jobs.nearest_embeddings(spark, data_dir)),
            connection.sql(jobs.NEAREST_EMBEDDINGS).fetchall(),
        )
