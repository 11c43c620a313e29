"""Build cumulative counters from events and compute their rates and increases."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from shoptally.functions.sql import ceil_div, exprs, floor_div, int_range
from shoptally.functions.times import (
    MICROS,
    TimeGrid,
    floor_time,
    timestamp_literal,
    ceil_interval_index,
    interval_start,
)
from shoptally.operators.relational import over

REQUEST_LABELS = ("job", "instance", "endpoint", "http_method", "status")
SERIES_LABELS = ("metric", *REQUEST_LABELS, "le")

# Rates are computed per series in chunks of this many ranges. Adjacent chunks overlap by one range.
RANGES_PER_CHUNK = 12

# Treat a decrease as a counter reset to zero.
_COUNTER_INCREASE = "coalesce(IF(sample_value < previous_value, sample_value, sample_value - previous_value), 0)"


def real_samples(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate samples and drop staleness markers (null values).

    Duplicates are combined before the shuffle, and the output stays partitioned by ``keys`` for downstream
    windows. The keys must bound the group size, e.g. a series and a time interval with one sample per scrape.
    """
    value_columns = ", ".join(
        column for column in samples.columns if column not in keys
    )
    groups = samples.filter("sample_value IS NOT NULL").groupBy(*keys)
    return groups.agg(
        *exprs(f"collect_set(struct({value_columns})) AS samples")
    ).selectExpr(*keys, "inline(samples)")


def sample_counters(
    events: DataFrame,
    labels: Sequence[str],
    time_column: str,
    aggregates: Mapping[str, str],
    ticks: TimeGrid,
) -> DataFrame:
    """Compute cumulative counter values at each ``tick_time``, starting from each series' first event.

    ``aggregates`` maps output columns to additive aggregate expressions. Events are pre-aggregated to one row
    per series and tick before sorting. Events before the first tick are included in that tick.
    """
    series_window = over(labels, "tick")
    return (
        events.filter(f"{time_column} <= {timestamp_literal(ticks.time(ticks.last))}")
        .groupBy(
            *labels,
            *exprs(
                f"greatest({ceil_interval_index(time_column, ticks.step)}, {ticks.first}) AS tick"
            ),
        )
        .agg(
            *exprs(
                *(f"{aggregate} AS {name}" for name, aggregate in aggregates.items())
            )
        )
        .selectExpr(
            *labels,
            f"sequence(tick, lead(tick, 1, {ticks.last + 1}) {series_window} - 1) AS unchanged",
            *(f"sum({name}) {series_window} AS {name}" for name in aggregates),
        )
        .selectExpr("*", "explode(unchanged) AS tick")
        .selectExpr(
            *labels, f"{interval_start('tick', ticks.step)} AS tick_time", *aggregates
        )
    )


def counter_rates(
    samples: DataFrame, range_seconds: int, ticks: TimeGrid | int
) -> DataFrame:
    """Compute each series' per-second ``rate`` over ``(tick_time - range_seconds, tick_time]``.

    Pass a step in seconds as ``ticks`` to cover the full history. A range requires at least two samples.
    The increase is extrapolated to the range boundaries, but only by half a scrape interval if the
    series starts or ends within the range, and never back past the counter's zero point.
    """
    step, tick_filter = ticks, "true"
    if isinstance(ticks, TimeGrid):
        step = ticks.step
        tick_filter = f"tick BETWEEN {ticks.first} AND {ticks.last}"
        start = ticks.time(ticks.first) - timedelta(seconds=range_seconds)
        end = ticks.time(ticks.last)
        samples = samples.filter(
            f"scraped_at > {timestamp_literal(start)} AND scraped_at <= {timestamp_literal(end)}"
        )
    ranges = (
        _window_boundary_samples(samples, range_seconds * MICROS, step * MICROS)
        .filter(tick_filter)
        .groupBy(*SERIES_LABELS, "stretch", "tick")
        .agg(
            *exprs(
                "max(position) - min(position) AS intervals",
                "max(gained) - min(gained) AS increase",
                "max(at) - min(at) AS span",
                "min_by(sample_value, at) AS first_value",
                f"min(at) - (tick * {step} - {range_seconds}) * {MICROS} AS gap_before",
                f"tick * {step * MICROS} - max(at) AS gap_after",
            )
        )
        .filter("intervals > 0")
    )
    start_extension, end_extension = (
        f"IF({gap} * intervals * 10 >= span * 11, span / intervals / 2, {gap})"
        for gap in ("gap_before", "gap_after")
    )
    extrapolated_span = f"span + least({start_extension}, try_divide(span * first_value, increase)) + {end_extension}"
    return ranges.selectExpr(
        *SERIES_LABELS,
        f"{interval_start('tick', step)} AS tick_time",
        f"increase * ({extrapolated_span}) / span / {range_seconds} AS rate",
    )


def downsample_counters(samples: DataFrame, interval_seconds: int) -> DataFrame:
    """Compute the sample count, reset count, increase and closing value per series and interval.

    Each interval is aggregated independently, then the increase across interval boundaries is added
    from those aggregates. This avoids sorting all samples of a series in a single partition.
    """
    interval_window = over([*SERIES_LABELS, "interval_start"], "scraped_at")
    intervals = (
        samples.selectExpr(
            "*", f"{floor_time('scraped_at', interval_seconds)} AS interval_start"
        )
        .transform(real_samples, [*SERIES_LABELS, "interval_start"])
        .selectExpr("*", f"lag(sample_value) {interval_window} AS previous_value")
        .groupBy(*SERIES_LABELS, "interval_start")
        .agg(
            *exprs(
                "count(*) AS sample_count",
                "count_if(sample_value < previous_value) AS inner_resets",
                f"sum({_COUNTER_INCREASE}) AS inner_increase",
                "min_by(sample_value, scraped_at) AS sample_value",
                "max_by(sample_value, scraped_at) AS closing_value",
            )
        )
        .selectExpr(
            "*",
            f"lag(closing_value) {over(SERIES_LABELS, 'interval_start')} AS previous_value",
        )
    )
    return intervals.selectExpr(
        *SERIES_LABELS,
        "interval_start",
        "sample_count",
        "inner_resets + IF(sample_value < previous_value, 1, 0) AS reset_count",
        f"inner_increase + {_COUNTER_INCREASE} AS increase",
        "closing_value",
    )


def _window_boundary_samples(
    samples: DataFrame, range_micros: int, step_micros: int
) -> DataFrame:
    """Return the first and last sample in each ``tick``'s range, with their position and cumulative increase.

    A sample belongs to the ranges of the ticks in ``[enters, leaves)``. Emitting only the boundary
    samples keeps the cost independent of how many ranges contain each sample.
    """
    ticks_per_chunk = max(1, RANGES_PER_CHUNK * range_micros // step_micros)
    chunk_window = over([*SERIES_LABELS, "stretch"], "at")
    start_tick = ceil_div("at", step_micros)
    end_tick = ceil_div(f"at + {range_micros}", step_micros)
    with_ticks = "*", f"{start_tick} AS enters", f"{end_tick} AS leaves"
    chunk_ids = f"sequence({floor_div('enters', ticks_per_chunk)}, {floor_div('leaves - 1', ticks_per_chunk)})"
    indexed_samples = (
        samples.selectExpr(
            *SERIES_LABELS, "sample_value", "unix_micros(scraped_at) AS at"
        )
        .selectExpr(*with_ticks)
        .filter("enters < leaves")
        .selectExpr("* EXCEPT (enters, leaves)", f"explode({chunk_ids}) AS stretch")
        .transform(real_samples, [*SERIES_LABELS, "stretch"])
        .selectExpr(*with_ticks)
        .selectExpr("*", f"lag(sample_value) {chunk_window} AS previous_value")
        .selectExpr(
            "*",
            f"row_number() {chunk_window} AS position",
            f"sum({_COUNTER_INCREASE}) {over([*SERIES_LABELS, 'stretch'], 'at', running=True)} AS gained",
            f"least(lead(enters) {chunk_window}, leaves) AS last_until",
            f"greatest(lag(leaves) {chunk_window}, enters) AS first_from",
        )
    )
    boundary_ticks = f"concat({int_range('enters', 'last_until')}, {int_range('first_from', 'leaves')})"
    return indexed_samples.selectExpr("*", f"explode({boundary_ticks}) AS tick").filter(
        f"{floor_div('tick', ticks_per_chunk)} = stretch"
    )
