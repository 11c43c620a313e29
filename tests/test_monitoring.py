from datetime import timedelta

import pytest

from shoptally.functions.times import TimeGrid
from shoptally.operators.counters import counter_rates
from shoptally.operators.latency import bucket_quantiles
from shoptally.operators.monitoring import QUERY_JOB
from shoptally.plans.monitoring import latency_p95_panel, request_rate_panel
from tests.compare import assert_rows_equal, rows
from tests.samples import EPOCH, ago, make_df


def test_rates_extrapolate_and_handle_counter_resets(spark):
    counters = {
        "steady": [100, 130, 160, 190],
        "restarted": [100, 130, 10, 40],
        "new": [0, 30, 60, 90],
        "vanished": [100, 130, None],
        "stalled": [5, 5, 5, 5],
        "single": [7],
    }
    records = [
        {
            "instance": name,
            "scraped_at": EPOCH + timedelta(seconds=15 * i),
            "sample_value": value,
        }
        for name, values in counters.items()
        for i, value in enumerate(values, 1)
    ]
    rates_df = counter_rates(
        make_df(spark, "metric_samples", records * 2), 60, TimeGrid(60, 1, 1)
    )
    expected = {
        "steady": 2.0,
        "restarted": 14 / 9,
        "new": 1.5,
        "vanished": 1.25,
        "stalled": 0.0,
    }
    assert_rows_equal(rows(rates_df, "instance", "rate"), expected.items())


def test_quantiles_interpolate_within_a_bucket(spark):
    histograms = {
        "inner": ([50, 90, 100, 100], 0.75),
        "first": ([100, 100, 100, 100], 0.095),
        "unbounded": ([10, 20, 30, 100], 1.0),
        "falling": ([90, 50, 100, 99], 0.75),
        "empty": ([0, 0, 0, 0], None),
        "no total": ([1, 2, 3, None], None),
        "no bounds": ([None, None, None, 5], None),
    }
    records = [
        {"instance": name, "le": bound, "sample_value": count}
        for name, (counts, _) in histograms.items()
        for bound, count in zip(("0.1", "0.5", "1", "+Inf"), counts, strict=True)
    ]
    quantiles_df = bucket_quantiles(
        make_df(spark, "metric_samples", records),
        ["instance"],
        "sample_value",
        {"p95": 0.95},
    )
    assert_rows_equal(
        rows(quantiles_df), [(name, p95) for name, (_, p95) in histograms.items()]
    )


def test_trailing_grid_has_sixty_ticks_regardless_of_end_alignment():
    for offset in (0, 1, 14):
        grid = TimeGrid.trailing(EPOCH + timedelta(seconds=900 + offset))
        assert (grid.first, grid.last) == (1, 60)


@pytest.mark.parametrize("panel", [request_rate_panel, latency_p95_panel])
def test_panels_filter_by_job_and_as_of_time(spark, awkward_dir, panel):
    panel_df = panel(spark, awkward_dir, job=QUERY_JOB, as_of=ago(minutes=5))
    assert rows(panel_df.groupBy("job").agg({"tick_time": "max"})) == [
        (QUERY_JOB, ago(minutes=5))
    ]
