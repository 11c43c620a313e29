from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from shoptally.events import VIEW
from shoptally.functions.ids import NIL_ID
from shoptally.operators import sketches
from shoptally.operators.journeys import union_facts
from shoptally.plans import behaviour, monitoring, products
from shoptally.sources.tables import read_facts, read_table
from tests.compare import assert_matches_sql, rows


def test_viewer_estimate_is_exact_at_low_cardinality(spark, tables):
    query = f"""
        SELECT product_id, count(*) AS view_count, count(DISTINCT user_id) AS viewers_estimate
        FROM view_events WHERE user_id <> '{NIL_ID}' GROUP BY ALL
    """
    assert_matches_sql(products.approx_product_viewers(spark, tables), tables, query)


def test_high_cardinality_estimate_is_within_tolerance_and_ignores_duplicates_and_order(
    spark,
):
    views = spark.range(0, 150_000, numPartitions=1).selectExpr(
        "'p' AS product_id", "string(id) AS user_id"
    )
    [(_, _, estimate)] = rows(sketches.product_viewers(views))
    assert estimate == pytest.approx(150_000, rel=0.03)
    assert rows(sketches.product_viewers(views.union(views).repartition(7))) == [
        ("p", 300_000, estimate)
    ]


def test_rolling_active_users_counts_distinct_users(spark, tables):
    users_by_hour = defaultdict(list)
    for user, time in rows(
        union_facts(read_facts(spark, tables)), "user_id", "event_time"
    ):
        if user != NIL_ID:
            users_by_hour[time.replace(minute=0, second=0)].append(user)

    def get_trailing_24h_users(hour):
        return {
            user
            for offset in range(24)
            for user in users_by_hour.get(hour - timedelta(hours=offset), [])
        }

    expected = [
        (hour, len(users), len(set(users)), len(get_trailing_24h_users(hour)))
        for hour, users in users_by_hour.items()
    ]
    assert rows(behaviour.approx_rolling_active_users(spark, tables)) == sorted(
        expected
    )


def test_sketches_from_separate_batches_merge_and_have_bounded_size(spark):
    def make_hourly_sketches(start, end):
        views = spark.range(start, end).selectExpr(
            "string(id) AS user_id", "timestamp_seconds(0) AS event_time"
        )
        return sketches.hourly_user_sketches({VIEW: views})

    hourly_sketches = make_hourly_sketches(0, 100_000).union(
        make_hourly_sketches(50_000, 150_000)
    )
    assert all(
        len(sketch) < 2**17 + 100 for (sketch,) in rows(hourly_sketches, "users")
    )
    [(_, event_count, user_estimate, _)] = rows(
        sketches.rolling_active_users(hourly_sketches)
    )
    assert (event_count, user_estimate) == (200_000, pytest.approx(150_000, rel=0.03))


def assert_heavy_hitters(actual, counts: Counter):
    daily_totals = Counter()
    for (day, _), count in counts.items():
        daily_totals[day] += count
    assert {
        key for key, count in counts.items() if count * 100 >= daily_totals[key[0]]
    } <= {row[:2] for row in actual}
    for day, product, day_views, estimate in actual:
        assert day_views == daily_totals[day]
        assert (
            abs(estimate - counts[day, product])
            <= 0.005 * day_views
            <= counts[day, product]
        )


def test_daily_heavy_hitters(spark, tables):
    views = rows(read_table(spark, tables, "view_events"), "event_time", "product_id")
    counts = Counter((int(f"{time:%Y%m%d}"), product) for time, product in views)
    assert_heavy_hitters(rows(products.approx_heavy_products(spark, tables)), counts)


def test_early_heavy_hitters_are_not_evicted_by_long_tail(spark):
    product_expr = "CASE WHEN id < 2000 THEN 'heavy' WHEN id < 2999 THEN 'light' ELSE string(id) END AS product_id"
    views = spark.range(0, 200_000, numPartitions=3).selectExpr(
        product_expr, "timestamp_seconds(0) AS event_time"
    )
    [(_, product_id, _, estimate)] = rows(sketches.heavy_products(views))
    assert (product_id, estimate) == ("heavy", pytest.approx(2000, abs=1000))


def test_latency_quantiles_are_within_rank_error_bound(spark, tables):
    groups = defaultdict(list)
    timed_requests = read_table(spark, tables, "request_log").filter(
        "duration_s IS NOT NULL"
    )
    for job, endpoint, time, duration in rows(
        timed_requests, "job", "endpoint", "finished_at", "duration_s"
    ):
        groups[
            job,
            endpoint,
            time.replace(minute=time.minute // 5 * 5, second=0, microsecond=0),
        ].append(duration)
    actual = rows(monitoring.approx_latency_quantiles(spark, tables))
    assert {row[:3]: row[3] for row in actual} == {
        key: len(durations) for key, durations in groups.items()
    }
    for row in actual:
        durations = sorted(groups[row[:3]])
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[4:], strict=True):
            assert (
                bisect_left(durations, estimate)
                <= (quantile + 0.005) * len(durations) + 1
            )
            assert (
                bisect_right(durations, estimate)
                >= (quantile - 0.005) * len(durations) - 1
            )
