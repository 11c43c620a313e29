import random
from itertools import accumulate

import pytest

from shoptally.operators.relational import (
    VALUES_PER_CHUNK,
    lookup,
    repeat_rows,
    with_previous,
    with_running_total,
)
from tests.compare import assert_rows_equal, rows

SERIES = {
    key: sorted(random.Random(size).sample(range(60), size))
    for key, size in (("a", 40), ("b", 1), (None, 9))
}


@pytest.fixture(scope="module")
def values(spark):
    return spark.createDataFrame(
        [(key, value) for key, series in SERIES.items() for value in series],
        "key string, at bigint",
    )


@pytest.mark.parametrize("width", [1, 4, 100])
def test_previous_rows_are_independent_of_chunk_width(values, width):
    expected = [
        (key, value, previous, value == series[-1])
        for key, series in SERIES.items()
        for previous, value in zip([None, *series], series, strict=False)
    ]
    assert_rows_equal(
        rows(with_previous(values, ["key"], "at", f"at DIV {width}", ["at"])), expected
    )


@pytest.mark.parametrize("width", [1, 4, 100])
def test_running_totals_are_independent_of_chunk_width(values, width):
    expected = [
        (key, value, running_total, sum(series))
        for key, series in SERIES.items()
        for value, running_total in zip(series, accumulate(series), strict=True)
    ]
    assert_rows_equal(
        rows(with_running_total(values, ["key"], "at", f"at DIV {width}", "at")),
        expected,
    )


def test_repeated_rows_are_numbered_consecutively_across_chunks(spark):
    count = VALUES_PER_CHUNK + 2
    copies = repeat_rows(spark.range(count, count + 1), "id", number="copy")
    assert rows(copies.selectExpr("count(*)", "sum(copy)")) == [
        (count, count * (count + 1) // 2)
    ]


def test_lookup_uses_skew_join_against_aggregated_side(spark):
    session = spark.newSession()
    for key, value in {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "adaptive.advisoryPartitionSizeInBytes": "10k",
    }.items():
        session.conf.set(f"spark.sql.{key}", value)
    events = session.range(0, 60_000, numPartitions=6).selectExpr(
        "id", "IF(id % 20 > 0, 0, id) AS key"
    )
    joined = lookup(events, events.groupBy("key").count(), ["key"])
    assert len(joined.collect()) == 60_000
    assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
