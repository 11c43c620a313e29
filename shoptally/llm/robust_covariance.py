"""Minimum covariance determinant (MCD) estimates per group, in pure Spark SQL.

Concentration steps (Rousseeuw and Van Driessen, 1999) refit each group to the fraction of its vectors closest to the
previous fit, which never increases the determinant. Two initial estimates are refined together; the one with the
smaller determinant is selected and reweighted. Every covariance matrix is regularized with a fixed diagonal (Boudt et
al., 2020), so it stays invertible when a statistic is constant in most of a group.

Each step takes one scan. It aggregates moments by group and narrow distance band, so the number of rows shuffled per
task is bounded regardless of group size. The band containing the support cutoff is weighted proportionally.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from shoptally.functions.sql import exprs
from shoptally.llm.runtime import save
from shoptally.operators.relational import lookup, over

# Each fit holds a matrix, so broadcasting this many groups takes tens of megabytes.
BROADCAST_GROUPS = 20_000

_BANDS_PER_LOG_UNIT = 64
_REWEIGHTING_LEVEL = 0.975
_LOG_DETERMINANT_TOLERANCE = 0.01
_MAX_STEPS = 30


def fit_robust_covariance(
    points: DataFrame, min_stds: Sequence[float], support: float, min_rows: int
) -> DataFrame:
    """Estimate the ``centre`` and flattened ``precision`` matrix of each ``cohort`` with at least ``min_rows`` vectors.

    ``points`` has the columns ``cohort`` and ``vector``. ``min_stds`` holds each component's minimum standard
    deviation, and ``support`` is the fraction of a cohort assumed to be inliers. The result has a broadcast hint if it
    is small.
    """
    n_dims = len(min_stds)
    fits = save(_initial_fits(points, min_stds, min_rows), "covariance")
    is_small = fits.count() <= 2 * BROADCAST_GROUPS
    for _ in range(_MAX_STEPS):
        bands = _moments_by_band(points, _broadcast_if_small(fits, is_small), n_dims)
        n_preceding = f"sum(n) {over(['cohort', 'start'], 'band', running=True)} - n"
        weight = f"least(1, greatest(0, (ceil({support} * sum(n) {over(['cohort', 'start'])}) - ({n_preceding})) / n))"
        fits = save(_refit(bands, weight, min_stds, support), "covariance")
        if fits.filter(
            f"gain IS NULL OR gain > {_LOG_DETERMINANT_TOLERANCE}"
        ).isEmpty():
            break
    rank = f"row_number() {over(['cohort'], 'log_determinant, start')} AS place"
    bands = _moments_by_band(
        points,
        _broadcast_if_small(fits.selectExpr("*", rank).filter("place = 1"), is_small),
        n_dims,
    )
    inlier_weight = f"double(band <= {_distance_band(str(chi_square_quantile(_REWEIGHTING_LEVEL, n_dims)))})"
    reweighted_fits = _refit(bands, inlier_weight, min_stds, _REWEIGHTING_LEVEL).select(
        "cohort", "centre", "precision"
    )
    return _broadcast_if_small(save(reweighted_fits, "covariance"), is_small)


def squared_distance(n_dims: int) -> str:
    """Build SQL for the squared Mahalanobis distance of ``vector``, given a fit's ``centre`` and ``precision``."""
    return " + ".join(
        f"{1 if i == j else 2} * precision[{i * n_dims + j}] * (vector[{i}] - centre[{i}]) * (vector[{j}] - centre[{j}])"
        for i, j in combinations_with_replacement(range(n_dims), 2)
    )


def chi_square_quantile(level: float, dof: int) -> float:
    """Return the ``level`` quantile of the chi-square distribution with ``dof`` degrees of freedom."""
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if _chi_square_cdf(middle, dof) < level else (low, middle)
        )
    return high


def _chi_square_cdf(value: float, dof: int) -> float:
    shapes = (dof / 2 + term for term in range(int(value) + 100))
    return sum(
        math.exp(shape * math.log(value / 2) - value / 2 - math.lgamma(shape + 1))
        for shape in shapes
    )


def _broadcast_if_small(fits: DataFrame, is_small: bool) -> DataFrame:
    return fits.hint("broadcast") if is_small else fits


def _distance_band(distance: str) -> str:
    return f"ceil({_BANDS_PER_LOG_UNIT} * ln({distance} + 0.01D))"


def _initial_fits(
    points: DataFrame, min_stds: Sequence[float], min_rows: int
) -> DataFrame:
    """Compute two diagonal fits per cohort: one from medians and interquartile ranges, one from means and variances."""
    dims = range(len(min_stds))
    agg_exprs = [
        f"percentile_approx(vector[{i}], array(0.25, 0.5, 0.75)) AS quartiles_{i}"
        for i in dims
    ]
    agg_exprs += [
        f"{agg_func}(vector[{i}]) AS {agg_func}_{i}"
        for i in dims
        for agg_func in ("avg", "var_pop")
    ]

    def build_fit_expr(start_id: int, centre: str, variance: str) -> str:
        entries = (
            f"1 / ({variance.format(i)} + {min_stds[i] ** 2}D)" if i == j else "0D"
            for i in dims
            for j in dims
        )
        return f"{start_id}, array({', '.join(map(centre.format, dims))}), array({', '.join(entries)})"

    robust_fit = build_fit_expr(
        0, "quartiles_{0}[1]", "pow((quartiles_{0}[2] - quartiles_{0}[0]) / 1.349, 2)"
    )
    stacked_fits = f"stack(2, {robust_fit}, {build_fit_expr(1, 'avg_{0}', 'var_pop_{0}')}) AS (start, centre, precision)"
    cohort_stats = (
        points.groupBy("cohort")
        .agg(*exprs("count(*) AS n", *agg_exprs))
        .filter(f"n >= {min_rows}")
    )
    return cohort_stats.selectExpr(
        "cohort", stacked_fits, "double(NULL) AS log_determinant"
    )


def _moments_by_band(points: DataFrame, fits: DataFrame, n_dims: int) -> DataFrame:
    pairs = combinations_with_replacement(range(n_dims), 2)
    return (
        lookup(points, fits, ["cohort"])
        .groupBy(
            "cohort",
            "start",
            *exprs(f"{_distance_band(squared_distance(n_dims))} AS band"),
        )
        .agg(
            *exprs(
                "count(*) AS n",
                "max(log_determinant) AS last_log_determinant",
                *(f"sum(vector[{i}]) AS sum_{i}" for i in range(n_dims)),
                *(f"sum(vector[{i}] * vector[{j}]) AS sum_{i}_{j}" for i, j in pairs),
            )
        )
    )


def _refit(
    bands: DataFrame, weight: str, min_stds: Sequence[float], fraction: float
) -> DataFrame:
    """Refit to the weighted bands, with a consistency correction for a normal distribution truncated to ``fraction``."""
    n_dims, dims = len(min_stds), range(len(min_stds))
    correction = fraction / _chi_square_cdf(
        chi_square_quantile(fraction, n_dims), n_dims + 2
    )
    suffixes = [
        column.removeprefix("sum_")
        for column in bands.columns
        if column.startswith("sum_")
    ]
    means = [
        f"sum(weight * sum_{suffix}) / sum(weight * n) AS mean_{suffix}"
        for suffix in suffixes
    ]
    entries = (
        f"{correction}D * (mean_{min(i, j)}_{max(i, j)} - mean_{i} * mean_{j}) + {min_stds[i] ** 2 if i == j else 0}D"
        for i in dims
        for j in dims
    )
    return (
        bands.selectExpr("*", f"{weight} AS weight")
        .groupBy("cohort", "start")
        .agg(*exprs("max(last_log_determinant) AS last_log_determinant", *means))
        .selectExpr(
            "*", f"inline(array({_inverse(f'array({", ".join(entries)})', n_dims)}))"
        )
        .selectExpr(
            "cohort",
            "start",
            f"array({', '.join(f'mean_{i}' for i in dims)}) AS centre",
            "cells AS precision",
            "log_determinant",
            "last_log_determinant - log_determinant AS gain",
        )
    )


def _inverse(matrix: str, n_dims: int) -> str:
    """Build SQL that inverts a flattened positive definite matrix by Gauss-Jordan elimination.

    The expression returns a struct of the flattened inverse (``cells``) and the input's ``log_determinant``.
    """
    row = f"int(place DIV {n_dims})"
    column = f"place % {n_dims}"
    pivot = f"state.cells[k * {n_dims + 1}]"
    eliminated = f"""transform(state.cells, (cell, place) -> CASE
        WHEN {row} = k AND {column} = k THEN 1 / cell
        WHEN {row} = k THEN cell / {pivot}
        WHEN {column} = k THEN -cell / {pivot}
        ELSE cell - state.cells[{row} * {n_dims} + k] * state.cells[k * {n_dims} + {column}] / {pivot} END)"""
    return f"""aggregate(
        sequence(0, {n_dims - 1}),
        named_struct('cells', {matrix}, 'log_determinant', 0D),
        (state, k) -> named_struct('cells', {eliminated}, 'log_determinant', state.log_determinant + ln({pivot})))"""
