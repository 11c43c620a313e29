"""Evaluate models against simple baselines on held-out data."""

from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pandas as pd
import pytest

from shoptally.events import VIEW
from shoptally.functions.ids import known
from shoptally.functions.times import timestamp_literal
from shoptally.models.embeddings import product_embeddings
from shoptally.models.recommendations import recommend_products
from shoptally.models.segments import ACTIVITY, assign_segments
from shoptally.operators.journeys import union_facts
from shoptally.operators.paths import product_transitions
from shoptally.plans import models, rankings
from shoptally.plans.tables_sql import EVENTS, NIL
from shoptally.sources.store import Store
from shoptally.sources.tables import read_facts, read_table
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    rows,
    shuffle_sizes,
)
from tests.samples import ago, make_edge_case_facts, make_df, uid, write_tables

TRAIN_UNTIL = models.TRAIN_UNTIL.replace(tzinfo=None)


def compute_auc(scores, labels) -> float:
    labels = np.asarray(labels)
    ranks = pd.Series(scores).rank().to_numpy()
    positives = labels.sum()
    return (
        (ranks[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def test_propensity_beats_click_count_and_base_rate_baselines(spark, data_dir):
    sessions_sql = f"""
        SELECT session_id, count(list_position) AS click_count, count(order_id) > 0 AS purchased FROM {EVENTS}
        WHERE session_id <> {NIL} GROUP BY ALL HAVING min(event_time) FILTER (kind = 'view')
    """
    with connect_duckdb(data_dir) as connection:
        base_rate = (
            connection.sql(f"{sessions_sql} < '{TRAIN_UNTIL}'").df().purchased.mean()
        )
    result_df = models.purchase_propensity(spark, data_dir)
    assert_matches_sql(
        result_df.drop("probability"), data_dir, f"{sessions_sql} >= '{TRAIN_UNTIL}'"
    )
    scored_pdf = result_df.toPandas()

    def log_loss(probability):
        return -np.log(
            np.where(scored_pdf.purchased, probability, 1 - probability)
        ).mean()

    baseline_auc = compute_auc(scored_pdf.click_count, scored_pdf.purchased)
    assert compute_auc(scored_pdf.probability, scored_pdf.purchased) > baseline_auc
    assert log_loss(scored_pdf.probability) < log_loss(base_rate)


def test_propensity_has_no_label_leakage_from_scored_sessions(spark, tmp_path):
    views = [
        {"session_id": uid(1), "event_time": ago(days=9)},
        {"session_id": uid(2), "duration_ms": 2**63 - 1},
    ]
    results = []
    for name, purchases in (
        ("without", []),
        ("with", [{"session_id": uid(2), "event_time": ago(days=9)}]),
    ):
        data_dir = write_tables(
            tmp_path / name, {"view_events": views, "purchase_events": purchases}
        )
        results += rows(
            models.purchase_propensity(spark, data_dir), "purchased", "probability"
        )
    assert results == [(False, results[0][1]), (True, pytest.approx(results[0][1]))]
    assert 0 < results[0][1] < 1


def test_recommendations_exclude_seen_products_and_beat_popularity_baseline(
    spark, data_dir
):
    seen_by_user = defaultdict(set)
    held_out_pairs = set()
    events_df = union_facts(read_facts(spark, data_dir)).where(
        known("user_id", "product_id")
    )
    for user, product, event_time in rows(
        events_df, "user_id", "product_id", "event_time"
    ):
        if event_time < TRAIN_UNTIL:
            seen_by_user[user].add(product)
        else:
            held_out_pairs.add((user, product))
    user_counts = Counter(
        product for products in seen_by_user.values() for product in products
    )
    popular = sorted(user_counts, key=lambda product: (-user_counts[product], product))
    baseline = {
        (user, unseen)
        for user, seen in seen_by_user.items()
        for unseen in islice((p for p in popular if p not in seen), 10)
    }
    actual = rows(models.product_recommendations(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (user, rank) for user in sorted(seen_by_user) for rank in range(1, 11)
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert all(
        product in user_counts and product not in seen_by_user[user]
        for user, _, product, _ in actual
    )
    assert len(
        {(user, product) for user, _, product, _ in actual} & held_out_pairs
    ) > 1.3 * len(baseline & held_out_pairs)


def test_recommends_remaining_products_when_few_are_unseen(spark):
    views = [
        {"user_id": uid(user), "product_id": uid(product), "session_id": uid(product)}
        for user, num_products in ((1, 30), (2, 28))
        for product in range(num_products)
    ]
    result_df = recommend_products({VIEW: make_df(spark, "view_events", views)})
    assert rows(result_df, "user_id", "place", "product_id") == [
        (uid(2), 1, uid(28)),
        (uid(2), 2, uid(29)),
    ]


def test_recommendation_shuffle_bytes_per_event_are_bounded(spark):
    views_df = spark.range(20_000).selectExpr(
        "md5(string(id DIV 10)) AS user_id",
        "md5(string(id DIV 5)) AS session_id",
        "md5(string(pmod(hash(id), 2000))) AS product_id",
        "timestamp_seconds(id) AS event_time",
    )
    with shuffle_sizes(spark, in_bytes=True) as shuffle_bytes:
        assert len(rows(recommend_products({VIEW: views_df}))) == 10 * 2000
    assert sum(shuffle_bytes) <= 800 * views_df.count()


def test_segmentation_beats_view_count_quantiles_and_assigns_new_users(
    spark, data_dir, tmp_path
):
    result_df = models.user_segments(spark, data_dir, str(tmp_path))
    activity_sql = f"""
        SELECT user_id, count(duration_ms) AS view_count, count(list_position) AS click_count,
            count(order_id) AS purchase_count, count(DISTINCT event_time::DATE) AS active_days
        FROM {EVENTS} WHERE user_id <> {NIL} GROUP BY ALL
    """
    assert_matches_sql(result_df.drop("segment"), data_dir, activity_sql)
    users_pdf = result_df.toPandas().sort_values(
        ["view_count", "user_id"], ignore_index=True
    )
    features = np.log1p(users_pdf[list(ACTIVITY)])

    def compute_inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    assert set(users_pdf.segment) == set(range(5))
    assert compute_inertia(users_pdf.segment) <= 0.8 * compute_inertia(
        5 * users_pdf.index // len(users_pdf)
    )
    new_users_df = spark.createDataFrame(
        [(0, 0, 0, 1), (900, 300, 80, 14)], list(ACTIVITY)
    )
    assert rows(
        assign_segments(new_users_df, Store(spark, tmp_path)), "view_count", "segment"
    ) == [(0, 0), (900, 4)]


def test_fewer_distinct_users_than_segments(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {"view_events": [{"user_id": uid(user)} for user in range(3)]}
    )
    assert rows(models.user_segments(spark, data_dir), "segment") == [(0,)] * 3


def test_forecast_beats_previous_day_baseline(spark, data_dir):
    hourly_views = Counter(
        (source, event_time.replace(minute=0, second=0))
        for source, event_time in rows(
            read_table(spark, data_dir, "view_events"), "source", "event_time"
        )
    )
    forecasts = rows(models.hourly_view_forecast(spark, data_dir))
    assert len(forecasts) == 24 * len({source for source, _ in hourly_views})
    for source, hour, actual, previous, _ in forecasts:
        assert (actual, previous) == (
            hourly_views[source, hour],
            hourly_views[source, hour - pd.Timedelta(days=1)],
        )
    assert sum(abs(row[4] - row[2]) for row in forecasts) < sum(
        abs(row[3] - row[2]) for row in forecasts
    )


def test_forecast_reproduces_daily_pattern_and_ignores_views_after_cutoff(
    spark, tmp_path
):
    training_views = [{"event_time": ago(days=days)} for days in range(2, 15)] * 3
    held_out_views = [{"event_time": ago(days=1, hours=1)}] * 50 + [
        {"source": "new", "event_time": ago(days=1)}
    ]
    forecast_df = models.hourly_view_forecast(
        spark, write_tables(tmp_path, {"view_events": training_views + held_out_views})
    )
    assert forecast_df.count() == 24
    assert_rows_equal(
        rows(forecast_df.where("forecast_views > 0")),
        [("web", ago(days=1, seconds=30), 0, 3, 3.0)],
    )


def test_embeddings_rank_held_out_transitions_above_random_pairs(spark, data_dir):
    views_df = read_table(spark, data_dir, "view_events")
    train_filter = f"event_time < {timestamp_literal(TRAIN_UNTIL)}"
    vectors = {
        product: np.array(vector)
        for product, vector in rows(product_embeddings(views_df.where(train_filter)))
    }
    transitions = [
        row[:2]
        for row in rows(product_transitions(views_df.where(f"NOT {train_filter}")))
        if vectors.keys() >= set(row[:2])
    ]
    sources, targets = (
        np.array([vectors[edge[i]] for edge in transitions]) for i in (0, 1)
    )
    pos_scores = (sources * targets).sum(axis=1)
    neg_scores = (sources * np.random.default_rng(0).permutation(targets)).sum(axis=1)
    assert (
        compute_auc(
            [*pos_scores, *neg_scores],
            [True] * len(pos_scores) + [False] * len(neg_scores),
        )
        > 0.75
    )


def test_every_viewed_product_gets_a_unit_vector(spark, tmp_path):
    views = [
        *make_edge_case_facts(100, 1),
        {"product_id": uid(999), "session_id": uid(999)},
    ]
    vectors = dict(
        rows(
            models.product_embeddings(
                spark, write_tables(tmp_path, {"view_events": views})
            )
        )
    )
    assert vectors.keys() == {view["product_id"] for view in views} - {NIL.strip("'")}
    assert np.linalg.norm(list(vectors.values()), axis=1) == pytest.approx(1, abs=1e-6)


def test_crawlers_and_view_bots_are_flagged_and_excluded_from_rankings(spark, tmp_path):
    crawler, view_bot, regular_user, single_view_user = map(uid, range(10, 14))
    views = [
        *(
            {
                "user_id": crawler,
                "product_id": uid(i),
                "event_time": ago(seconds=i),
                "duration_ms": 90,
            }
            for i in range(300)
        ),
        *(
            {
                "user_id": view_bot,
                "product_id": uid(7),
                "event_time": ago(seconds=9 * i),
            }
            for i in range(300)
        ),
        *(
            {
                "user_id": regular_user,
                "session_id": uid(i // 6),
                "event_time": ago(minutes=9 * i),
            }
            for i in range(120)
        ),
        {"user_id": single_view_user, "product_id": uid(2), "duration_ms": 0},
    ]
    data_dir = write_tables(
        tmp_path, {"view_events": views, "click_events": [{"user_id": uid(14)}]}
    )
    scores = rows(
        models.automated_visitor_scores(spark, data_dir),
        "user_id",
        "automated",
        "score",
    )
    assert [automated for _, automated, _ in scores] == [
        True,
        True,
        False,
        False,
        False,
    ]
    assert all(0 <= score <= 1 for _, _, score in scores)
    assert rows(rankings.top_products_without_crawlers(spark, data_dir)) == [
        (1, uid(1), 120),
        (2, uid(2), 1),
    ]


def test_only_crawler_is_flagged_in_captured_data(spark, data_dir):
    views = rows(read_table(spark, data_dir, "view_events"), "user_id", "session_id")
    [((crawler, _), _)] = Counter(views).most_common(1)
    assert rows(
        models.automated_visitor_scores(spark, data_dir).where("automated"), "user_id"
    ) == [(crawler,)]


def test_bot_classifier_beats_rule_baseline_on_held_out_labels(spark, data_root):
    scored_df = models.learned_automation_scores(spark, str(data_root / "sf0.1"))
    held_out_pdf = scored_df.where("held_out AND verdict IS NOT NULL").toPandas()
    baseline_auc = compute_auc(held_out_pdf.rule_score, held_out_pdf.verdict)
    assert compute_auc(held_out_pdf.probability, held_out_pdf.verdict) > max(
        baseline_auc, 0.8
    )
