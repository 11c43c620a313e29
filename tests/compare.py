"""Helpers for comparing DataFrames with DuckDB results and plain Python values."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from shoptally.sources.tables import SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, converting timestamps to naive UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def sort_rows(records) -> list[tuple]:
    """Normalize and sort rows, nulls first. Float columns are compared last, as rounding may change their order."""
    normalized = [tuple(map(_normalize_value, row)) for row in records]
    float_indices = {
        i
        for row in normalized
        for i, value in enumerate(row)
        if isinstance(value, float)
    }

    def sort_key(row: tuple) -> list:
        return [
            (row[i] is not None, row[i])
            for i in sorted(range(len(row)), key=float_indices.__contains__)
        ]

    return sorted(normalized, key=sort_key)


def assert_rows_equal(actual: list[tuple], expected, tolerance: float = 1e-9) -> None:
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        if not all(
            _is_close(*values, tolerance)
            for values in zip(actual_row, expected_row, strict=True)
        ):
            raise AssertionError(f"{actual_row} != {expected_row}")


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        assert df.columns == list(expected.columns)
        assert_rows_equal(rows(df), expected.fetchall())


@contextmanager
def shuffle_sizes(spark, in_bytes: bool = False) -> Iterator[list[int]]:
    """Yield a list that, on exit, holds the shuffle write records (or bytes) of each stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sizes = []
    sc.setJobGroup(job_group, "measured")
    try:
        yield sizes
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    attempts = [
        status_store.lastStageAttempt(stage)
        for stage in stages
        if tracker.getStageInfo(stage)
    ]
    sizes += [
        attempt.shuffleWriteBytes() if in_bytes else attempt.shuffleWriteRecords()
        for attempt in attempts
    ]


@contextmanager
def input_sizes(spark) -> Iterator[list[int]]:
    """Yield a list that, on exit, holds the input record count of each stage run in the block, from any thread."""
    jvm_sc, sizes = spark.sparkContext._jsc.sc(), []
    first_stage = jvm_sc.dagScheduler().nextStageId()
    yield sizes
    jvm_sc.listenerBus().waitUntilEmpty()
    stages = range(first_stage, jvm_sc.dagScheduler().nextStageId())
    tracker = spark.sparkContext.statusTracker()
    sizes += [
        jvm_sc.statusStore().lastStageAttempt(stage).inputRecords()
        for stage in stages
        if tracker.getStageInfo(stage)
    ]


def run_checks_concurrently(request, check: Callable[..., None]) -> Iterator[dict]:
    """Run ``check`` concurrently for each selected test that uses the calling fixture; yield futures keyed by test.

    Small Spark jobs are dominated by query planning, so running a few at once makes the suite several times faster.
    """
    tests = [test for test in request.session.items if test.module is request.module]
    pool = ThreadPoolExecutor(4)
    yield {
        test: pool.submit(check, **test.callspec.params)
        for test in tests
        if request.fixturename in test.fixturenames
    }
    pool.shutdown(cancel_futures=True)


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance)
    return actual == expected
