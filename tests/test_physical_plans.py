"""Check the physical plan properties that determine job performance at scale."""

import re

import pytest

from shoptally.events import VIEW
from shoptally.operators.rankings import top_products
from shoptally.plans import (
    audits,
    behaviour,
    intake,
    log,
    monitoring,
    rankings,
    rollups,
)
from shoptally.sources.tables import read_table
from shoptally.sources.warehouse import VIEW_ROLLUP, load_facts
from shoptally.streaming.intake import requests_to_records
from tests.samples import NOW, ago, make_df


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


def test_top_products_prunes_partitions_and_avoids_global_sort(spark, store, plan_of):
    load_facts(
        store, {VIEW: make_df(spark, "view_events", [{}, {"event_time": ago(days=3)}])}
    )
    plan = plan_of(top_products(store.read(VIEW_ROLLUP), 20, "1h", as_of=NOW))
    assert re.search(r"PartitionFilters: .*day_key#\d+ >= 20250317", plan)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(minute_start", plan)
    assert (steps(plan, "TakeOrderedAndProject"), steps(plan, "Exchange")) == (1, 1)


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (rollups.views_per_minute, 1),
        (rollups.conversions_per_minute, 1),
        (monitoring.counter_rate, 1),
        (monitoring.request_rate_panel, 1),
        (monitoring.histogram_quantiles, 1),
        (rankings.validate_ranking_requests, 0),
        (log.flatten_view_records, 0),
        (intake.parse_view_requests, 0),
    ],
)
def test_shuffle_counts(spark, data_root, plan_of, job, shuffles):
    for scale_factor in ("sf0.01", "sf0.1"):
        assert (
            steps(plan_of(job(spark, str(data_root / scale_factor))), "Exchange")
            == shuffles
        )


def test_intake_has_no_shuffles_or_python_udfs(spark, data_dir, plan_of):
    plan = plan_of(requests_to_records(read_table(spark, data_dir, "ingest_requests")))
    assert steps(plan, "Exchange") == 0
    assert "Python" not in plan


def test_filters_do_not_repeat_parsing_or_decoding(spark, data_dir, plan_of):
    plan = plan_of(audits.delivery_loss_audit(spark, data_dir))
    assert steps(plan, "ArrowEvalPython") == 1
    assert plan.count("from_json(") == 2


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (intake.parse_click_requests, "EqualTo(url_path"),
        (log.flatten_click_records, "EqualTo(topic"),
        (monitoring.latency_p95_panel, "GreaterThan(scraped_at"),
        (rankings.top_products_by_metric, "GreaterThanOrEqual(event_time"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, data_dir, plan_of, job, pushed):
    assert re.search(
        f"PushedFilters: .*{re.escape(pushed)}", plan_of(job(spark, data_dir))
    )


@pytest.mark.parametrize(
    "job",
    [behaviour.session_summary, behaviour.retention_cohorts, rollups.views_per_minute],
)
def test_unused_referrer_column_is_pruned(spark, data_dir, plan_of, job):
    assert "referrer" not in plan_of(job(spark, data_dir))


@pytest.mark.parametrize(
    "job", [rankings.top_products_per_category, rankings.top_products_hourly_history]
)
def test_rankings_apply_partial_top_k_before_shuffle(spark, data_dir, plan_of, job):
    assert "row_number(), 20, Partial" in plan_of(job(spark, data_dir))
