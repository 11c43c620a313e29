"""Report tests on small inputs with hand-computed results, covering ties, nil IDs and range boundaries."""

from datetime import date, datetime

import pytest

from shoptally.events import VIEW
from shoptally.functions.ids import NIL_ID
from shoptally.plans import audits, behaviour, monitoring, rankings
from tests.compare import assert_rows_equal, rows
from tests.samples import EPOCH, NOW, ago, payload, uid, write_tables
from tests.test_requests import VIEW_BODY

A, B, C = uid(1), uid(2), uid(3)
TODAY = 20250317


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, write_tables(tmp_path, tables))


def at(hour: int, minute: int = 0, second: int = 0, day: int = 17) -> datetime:
    return datetime(2025, 3, day, hour, minute, second)


def test_funnel(run):
    def make_events(*session_ages):
        return [
            {"session_id": uid(session), "event_time": ago(seconds=age_s)}
            for session, age_s in session_ages
        ]

    nil_session_events = [{"session_id": NIL_ID}]
    result = run(
        behaviour.product_funnel,
        view_events=make_events((1, 0), (2, 0), (3, 5), (4, 0)) + nil_session_events,
        click_events=make_events((1, 0), (2, 1), (3, 9), (3, 2)) + nil_session_events,
        purchase_events=make_events((1, 0), (2, 0), (3, 3), (4, 0))
        + nil_session_events,
    )
    assert rows(result) == [(A, 4, 2, 1, 0.25)]


def test_last_click_attribution(run):
    clicks = [
        {"user_id": A, "event_time": ago(hours=24), "list_position": 4, "source": "b"},
        {"user_id": A, "event_time": ago(hours=24), "list_position": 5, "source": "a"},
        {"user_id": B, "event_time": ago(hours=24, seconds=1)},
        {"user_id": B, "event_time": ago(seconds=-1)},
        *({"user_id": C, "source": source} for source in ("a", "Z")),
        {"user_id": NIL_ID},
    ]
    purchases = [{"user_id": user} for user in (NIL_ID, A, B, C, C)]
    result = run(
        behaviour.last_click_attribution, click_events=clicks, purchase_events=purchases
    )
    expected = [
        (NIL_ID, None, None),
        (A, ago(hours=24), "b"),
        (B, None, None),
        (C, NOW, "Z"),
        (C, NOW, "Z"),
    ]
    assert rows(result, "user_id", "click_time", "source") == expected


def test_session_summary(run):
    early_view = {"event_time": ago(seconds=9)}
    views = [
        early_view | {"product_id": C},
        early_view | {"product_id": B},
        {"product_id": NIL_ID, "user_id": NIL_ID},
        {},
    ]
    purchases = [{"session_id": B, "quantity": 2}, {"session_id": NIL_ID}]
    result = run(
        behaviour.session_summary,
        view_events=views,
        click_events=[{"user_id": B}],
        purchase_events=purchases,
    )
    assert rows(result) == [
        (A, ago(seconds=9), NOW, 2, 4, 1, 0, 4000, 0, B, NIL_ID),
        (B, NOW, NOW, 1, 0, 0, 1, 0, 1000, None, None),
    ]


def test_click_position_conversion(run):
    clicks = [
        {"list_position": 0},
        {},
        {"event_time": ago(seconds=-1)},
        {"session_id": NIL_ID},
    ]
    purchases = [{}, {}, {"session_id": NIL_ID}]
    result = run(
        behaviour.click_position_conversion,
        click_events=clicks,
        purchase_events=purchases,
    )
    assert_rows_equal(
        rows(result), [("teas", 0, 1, 1, 1.0, 0.25), ("teas", 1, 3, 1, 1 / 3, 1.0)]
    )


def test_orders_and_revenue(run):
    other_line = {
        "product_id": NIL_ID,
        "quantity": 3,
        "event_time": at(23, 59, 59, day=16),
    }
    lines = [
        {},
        {"stored_at": ago(days=-1)},
        other_line,
        {"currency": "usd", "order_id": NIL_ID, "user_id": NIL_ID},
    ]
    orders = run(behaviour.order_totals, purchase_events=lines)
    assert rows(orders) == [(A, "USD", at(23, 59, 59, day=16), 2, 2, 4, 2000, 500)]
    assert rows(
        run(behaviour.revenue_by_currency, purchase_events=lines).filter(
            "payment_method IS NULL"
        )
    ) == [
        ("USD", None, None, 3, 5, 2500, 1, 1),
        ("USD", TODAY - 1, None, 1, 3, 1500, 1, 1),
        ("USD", TODAY, None, 2, 2, 1000, 1, 1),
        ("usd", None, None, 1, 1, 500, 0, 0),
        ("usd", TODAY, None, 1, 1, 500, 0, 0),
    ]


def test_referrer_hosts(run):
    referrers = {
        A: "HTTP://me@A.test:80/x@y",
        B: "x+y://a.test?q",
        NIL_ID: "https://a.test",
        C: " http://a.test",
    }
    views = [
        {"session_id": session, "referrer": referrer}
        for session, referrer in referrers.items()
    ]
    result = run(
        behaviour.referrer_host_traffic,
        view_events=views,
        purchase_events=[{}, {"session_id": NIL_ID}],
    )
    assert rows(result) == [(None, 1, 1000, 1, 0), ("a.test", 3, 3000, 2, 1)]


def test_duration_percentiles(run):
    views = [{"duration_ms": value} for value in range(1, 21)] + [
        {"product_id": NIL_ID, "duration_ms": 0}
    ]
    result = run(behaviour.view_duration_percentiles, view_events=views)
    assert rows(result) == [(NIL_ID, 1, 0, 0, 0, 0, 0.0), (A, 20, 10, 19, 20, 20, 10.5)]


def test_retention(run):
    views = [
        {"user_id": user, "event_time": at(23, 59, 59, day=15)}
        for user in (A, B, NIL_ID)
    ]
    result = run(
        behaviour.retention_cohorts,
        view_events=views,
        click_events=[{"event_time": at(0)}, {}],
    )
    assert rows(result) == [
        (date(2025, 3, 15), 0, 2, 2, 1.0),
        (date(2025, 3, 15), 2, 1, 2, 0.5),
    ]


def test_traffic_anomalies(run):
    baseline_views = [
        {"event_time": at(hour, 59, 59, day)}
        for day in range(10, 17)
        for hour in range(4)
    ] * 6
    today_views = [
        {"event_time": at(hour)}
        for hour, count in enumerate([11, 12, 1, 0])
        for _ in range(count)
    ]
    result = run(
        behaviour.view_traffic_anomalies, view_events=baseline_views + today_views
    )
    actual = [row[1:] for row in rows(result.drop("source")) if at(0) <= row[0] < at(4)]
    assert actual == [
        (11, 6, 0, "normal"),
        (12, 6, 0, "spike"),
        (1, 6, 0, "normal"),
        (0, 6, 0, "drop"),
    ]


def test_log_partition_audit(run):
    records = [
        {"record_offset": 5, "payload": b"abc"},
        {"record_offset": 6},
        {"record_offset": 10, "payload": b"", "record_time": ago(microseconds=1)},
        {"partition_no": 1},
    ]
    result = run(audits.log_partition_audit, topic_records=records)
    assert rows(result.drop("topic")) == [
        (0, 3, 0.75, 5, 10, 1, 3, 1, 3, 1),
        (1, 1, 0.25, 0, 0, 0, 0, 1, 0, 0),
    ]


def test_resent_events(run):
    lines = [{}, {}, {"stored_at": ago(seconds=-90)}, {"currency": "USD "}]
    result = run(
        audits.resent_event_audit,
        purchase_events=lines,
        view_events=[{"user_id": NIL_ID}] * 2,
    )
    assert rows(result) == [
        ("purchase", TODAY, 4, 2, 1, 3, 90, 1000),
        ("view", TODAY, 2, 1, 1, 2, 0, 0),
    ]


def test_fact_quality(run):
    views = [
        {"event_time": ago(seconds=delay)} for delay in (-1, 0, 59, 60, 86_400, 86_401)
    ]
    views += [
        {"event_time": EPOCH, "session_id": NIL_ID, "source": " "},
        {"referrer": ""},
    ]
    assert rows(run(audits.fact_quality_profile, view_events=views)) == [
        ("view", NOW.date(), 8, 1, 1, 3, 2, 1, 1, 1)
    ]


def test_delivery_losses(run):
    result = run(
        audits.delivery_loss_audit,
        ingest_requests=[
            {"request_id": i, "body": body}
            for i, body in enumerate([VIEW_BODY] * 3 + ["{}"])
        ],
        topic_records=[
            {"record_offset": offset, "payload": payload(VIEW)} for offset in (0, 1)
        ],
        view_events=[{}, {"user_id": B}],
    )
    assert rows(result) == [("view", TODAY, 3, 2, 2, 1, 1, 0, 1)]


def test_trending(run):
    buckets = [(A, at(9, 59), 50), (A, at(10), 2), (A, at(11), 5)]
    buckets += [(B, at(11, 59), 3), (B, at(12), 50), (C, at(10, 59), 1)]
    partials = [
        dict(zip(("product_id", "minute_start", "view_count"), bucket, strict=True))
        for bucket in buckets
    ]
    result = run(rankings.trending_products, view_partials=partials)
    assert rows(result) == [(1, A, 5, 2, 3, 1.5), (2, B, 3, 0, 3, None)]


def test_top_products_by_category_and_by_metric(run):
    views = [
        {"product_id": B, "event_time": at(12, 1, day=16)},
        {"event_time": at(12, 0, 59, day=16)},
    ]
    views += [{"event_time": ago(days=-9)}, {"product_id": NIL_ID}]
    clicks = [{"category": category} for category in ("teas", "Teas", "", "")]
    purchases = [{"quantity": 0}, {"product_id": B, "quantity": 2}]
    by_category = run(
        rankings.top_products_per_category, view_events=views, click_events=clicks
    )
    assert rows(by_category) == [
        (None, 1, NIL_ID, 1),
        (None, 2, B, 1),
        ("Teas", 1, A, 1),
    ]
    assert rows(
        run(
            rankings.top_products_by_metric,
            view_events=views[:2],
            purchase_events=purchases,
        )
    ) == [
        ("purchases", 1, A, 1),
        ("purchases", 2, B, 1),
        ("revenue", 1, B, 1000),
        ("views", 1, B, 1),
    ]


def test_hourly_history(run):
    views = [{"product_id": B, "event_time": at(9, 59, 59)}, {"event_time": at(10)}]
    history = rows(run(rankings.top_products_hourly_history, view_events=views))
    assert history[:3] == [
        (at(10), 1, B, 1, None),
        (at(11), 1, A, 1, None),
        (at(11), 2, B, 1, 1),
    ]
    assert (len(history), history[-1]) == (48, (at(10, day=18), 1, A, 1, 1))


def test_request_counters_and_histogram(run):
    requests = [
        {"finished_at": ago(seconds=30), "duration_s": 0.005},
        {"finished_at": ago(seconds=15, microseconds=-1), "duration_s": 10.5},
        {"finished_at": NOW},
        {"finished_at": ago(microseconds=-1), "duration_s": 0.0},
    ]
    counters = run(monitoring.request_counters, request_log=requests)
    assert rows(counters, "tick_time", "request_total") == [
        (ago(seconds=30), 1),
        (ago(seconds=15), 1),
        (NOW, 3),
    ]
    buckets = rows(
        run(monitoring.latency_histogram, request_log=requests),
        "tick_time",
        "le",
        "bucket_total",
    )
    assert len(buckets) == 36 and [bucket for bucket in buckets if bucket[2] != 1] == [
        (NOW, "+Inf", 2)
    ]


def test_downsampling_outages_and_restarts(run):
    values = [
        (at(10), 100),
        (at(10, 4, 59), 130),
        (at(10, 5), None),
        (at(11), 140),
        (at(11, 1), 7),
        (at(11, 1), 7),
    ]
    samples = [{"scraped_at": time, "sample_value": value} for time, value in values]
    scrapes = enumerate([0, None, 0, 1, 0])
    samples += [
        {"metric": "up", "scraped_at": at(hour), "sample_value": up}
        for hour, up in scrapes
    ]
    intervals = run(monitoring.downsample_counters, metric_samples=samples)
    assert [row[-5:] for row in rows(intervals)] == [
        (at(10), 2, 0, 30.0, 130.0),
        (at(11), 2, 1, 17.0, 7.0),
    ]
    servers = run(monitoring.server_outages_and_restarts, metric_samples=samples)
    assert rows(servers.drop("job", "instance")) == [(4, 3, 2, 2, 1)]
