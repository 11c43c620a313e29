import random
from datetime import UTC, datetime, timedelta, timezone

import pytest

from shoptally.operators.ranking_calls import render_response
from shoptally.operators.rankings import parse_period, top_products
from shoptally.operators.rollups import views_per_minute
from shoptally.plans.rankings import answer_ranking_requests
from shoptally.plans.rankings_sql import ANSWER_RANKING_REQUESTS
from tests.compare import assert_matches_sql, rows
from tests.samples import NOW, ago, make_df, uid, write_tables


def make_view_rollup(spark, *views):
    records = [{"product_id": product, "event_time": time} for product, time in views]
    return views_per_minute(make_df(spark, "view_events", records))


@pytest.mark.parametrize(
    ("as_of", "expected"),
    [
        (datetime(2025, 3, 17, 12, 0, 0), "bcd"),
        (datetime(2025, 3, 17, 12, 0, 0, 999999), "bcd"),
        (datetime(2025, 3, 17, 12, 0, 30), "cd"),
        (datetime(2025, 3, 17, 15, 0, 30, tzinfo=timezone(timedelta(hours=3))), "cd"),
    ],
)
def test_cutoff_applies_to_minute_buckets_with_no_upper_bound(spark, as_of, expected):
    view_times = {"a": "10:59:59", "b": "11:00:45", "c": "11:01:00", "d": "15:00:00"}
    rollup = make_view_rollup(
        spark,
        *(
            (product, datetime.fromisoformat(f"2025-03-17 {time}"))
            for product, time in view_times.items()
        ),
    )
    assert (
        "".join(
            product
            for _, product, _ in rows(top_products(rollup, 20, "1h", as_of=as_of))
        )
        == expected
    )


def test_as_of_defaults_to_current_time(spark):
    now = datetime.now(UTC).replace(tzinfo=None)
    rollup = make_view_rollup(
        spark, ("a", now - timedelta(minutes=30)), ("b", now - timedelta(minutes=90))
    )
    assert rows(top_products(rollup, 20, "1h")) == [(1, "a", 1)]


def test_response_lists_products_in_rank_order(spark):
    rollup = make_view_rollup(spark, ("c", NOW), ("c", NOW), ("b", NOW), ("a", NOW))
    response = '[{"product_id":"c","count":2},{"product_id":"a","count":1}]'
    assert rows(render_response(top_products(rollup, 2, "1h", as_of=NOW))) == [
        (response,)
    ]
    assert rows(render_response(top_products(rollup, 2, "1h", as_of=ago(days=-1)))) == [
        ("[]",)
    ]


@pytest.mark.parametrize(
    ("period", "hours"), [("1h", 1), ("24h", 24), ("01h", 1), ("+2h", 2)]
)
def test_valid_periods(period, hours):
    assert parse_period(period) == hours


@pytest.mark.parametrize(
    ("period", "problem"),
    [
        *((period, "out_of_range") for period in ("0h", "25h", "4294967295h")),
        *(
            (period, "invalid_format")
            for period in (
                "h",
                "1",
                "1H",
                "1d",
                "1.5h",
                "-1h",
                "1h\n",
                "4294967296h",
                None,
            )
        ),
    ],
)
def test_invalid_periods(period, problem):
    with pytest.raises(ValueError, match=problem):
        parse_period(period)


@pytest.mark.parametrize(
    ("limit", "metric"),
    [(0, "views"), (101, "views"), (None, "views"), (5, "Views"), (5, "clicks")],
)
def test_invalid_limits_and_metrics(spark, limit, metric):
    with pytest.raises(ValueError, match="is not"):
        top_products(make_view_rollup(spark), limit, "1h", metric)


def test_bulk_rankings_match_sql_when_top_products_change_within_an_hour(
    spark, tmp_path
):
    rng = random.Random(5)
    partials = [
        {
            "minute_start": ago(seconds=30, minutes=minute),
            "product_id": uid(product),
            "view_count": rng.choice([1, 1, 9]),
        }
        for minute in range(200)
        for product in rng.sample(range(4 * minute, 4 * minute + 150), 25)
    ]
    requests = [
        {
            "request_id": request_id,
            "requested_at": ago(seconds=rng.randrange(-9000, 4000)),
            "limit_text": rng.choice(["1", "100"]),
            "period_text": rng.choice(["1h", "2h"]),
            "metric_text": "views",
        }
        for request_id in range(200)
    ]
    data_dir = write_tables(
        tmp_path, {"view_partials": partials, "ranking_requests": requests}
    )
    assert_matches_sql(
        answer_ranking_requests(spark, data_dir), data_dir, ANSWER_RANKING_REQUESTS
    )
