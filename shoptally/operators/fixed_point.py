"""Solve sparse linear systems over a graph by join-based fixed-point iteration.

Each node's value is a constant plus a weighted sum of other nodes' values. Equations and values stay
distributed; the driver collects only one small matrix per task and iteration to compute the mixing weights.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import count, islice
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoptally.functions.sql import exprs
from shoptally.operators.relational import lookup, union_all
from shoptally.session import checkpoint_iteration, materialize

StepFunction = Callable[[DataFrame], DataFrame]

STEPS_PER_ITERATION = 8

# Iteration limits for the trial before chain contraction and for the run once no chains remain.
TRIAL_ITERATIONS = 6
MAX_ITERATIONS = 400

# Maximum number of recent iterates used for Anderson mixing.
HISTORY_SIZE = 40

# A node is a hub (a skewed join key) if its out-degree exceeds both this and the average terms per task.
HUB_TERM_THRESHOLD = 100_000

# The error bound is first computed when the residual falls to this fraction of the tolerance.
_INITIAL_RESIDUAL_FACTOR = 0.01

# Mixing uses absolute changes, or relative ones for values that exceed the largest change by this factor.
_RELATIVE_SCALING_THRESHOLD = 1e6


def solve(
    nodes: DataFrame,
    key: str,
    terms: DataFrame,
    tolerance: float,
    hub_terms: int = HUB_TERM_THRESHOLD,
) -> DataFrame:
    """Add each node's ``value``, given its ``constant`` and the terms ``target += weight * source``, all non-negative.

    Each value's relative error is guaranteed to be within ``tolerance``; raises ``RuntimeError`` if that cannot be
    verified. Nodes unreachable from any nonzero constant remain exactly 0.

    Each iteration runs a few fixed-point steps, then mixes recent iterates to minimise the residual (Anderson
    acceleration). For linear systems this is GMRES (Walker and Ni, 2011), so it removes many slow modes at once.
    """
    indexed_nodes = materialize(
        nodes.selectExpr("*", "monotonically_increasing_id() AS node")
    )
    for endpoint in ("source", "target"):
        terms = lookup(
            terms, indexed_nodes.selectExpr(f"{key} AS {endpoint}", "node"), [endpoint]
        )
        terms = terms.drop(endpoint).withColumnRenamed("node", endpoint)
    constant_terms = indexed_nodes.selectExpr(
        "node AS source", "node AS target", "double(constant) AS constant"
    )
    equations = union_all([constant_terms, terms.select("source", "target", "weight")])
    values = constant_terms.selectExpr("source", "constant AS value")
    equations = materialize(equations)
    for attempt, max_iter in enumerate(
        [TRIAL_ITERATIONS, MAX_ITERATIONS]
        if _has_chains(equations)
        else [MAX_ITERATIONS]
    ):
        equations = _contract_chains(equations) if attempt else equations
        with _cache_sharded_equations(equations, hub_terms) as (sharded, shards):
            values, converged = _solve_to_tolerance(
                partial(_apply_steps, sharded, shards), values, tolerance, max_iter
            )
        if converged:
            return indexed_nodes.join(
                values.withColumnRenamed("source", "node"), "node"
            ).drop("node")
    raise RuntimeError(
        f"the values are not within {tolerance:.0e} after {MAX_ITERATIONS * STEPS_PER_ITERATION} steps"
    )


def _solve_to_tolerance(
    step_fn: StepFunction, values: DataFrame, tolerance: float, max_iter: int
) -> tuple[DataFrame, bool]:
    """Iterate up to ``max_iter`` times; return the values and whether their error bound is within ``tolerance``."""
    target_residual = tolerance * _INITIAL_RESIDUAL_FACTOR
    error_factor = inf
    for results, residual in islice(
        _iterate_solutions(step_fn, values.selectExpr("*", "double(NULL) AS given")),
        max_iter,
    ):
        values = results.select("source", "value")
        if residual <= target_residual and error_factor == inf:
            if (
                estimate := _error_amplification_bound(step_fn, values, max_iter)
            ) == inf:
                break
            # Once the relative error is at most 1/3, twice the estimate is a valid bound for all later iterates.
            target_residual = 0.1 / estimate
            error_factor = 2 * estimate if 3 * residual * estimate <= 1 else inf
        if residual * error_factor <= tolerance:
            return values, True
    return values, False


def _error_amplification_bound(
    step_fn: StepFunction, values: DataFrame, max_iter: int
) -> float:
    """Return an upper bound on the ratio of any relative error to the maximum relative residual.

    The bound comes from solving the same system with ``values`` as its constants; an approximate solution suffices.
    """
    for results, residual in islice(
        _iterate_solutions(step_fn, values.selectExpr("*", "value AS given")), max_iter
    ):
        if residual <= 0.5:
            return results.selectExpr(
                "coalesce(max(try_divide(value, given)), 1)"
            ).first()[0] / (1 - residual)
    return inf


def _iterate_solutions(
    step_fn: StepFunction, values: DataFrame
) -> Iterator[tuple[DataFrame, float]]:
    """Yield successive approximations, each with its maximum relative residual."""
    history = None
    for iteration in count():
        results = step_fn(values).selectExpr(
            "*", "array(value) AS results", "array(value - start) AS changes"
        )
        if history is not None:
            history_exprs = (
                f"slice({name} || past_{name}, 1, {HISTORY_SIZE}) AS {name}"
                for name in ("results", "changes")
            )
            results = results.join(history.hint("shuffle_hash"), "source")
            results = results.selectExpr(
                "source", "given", "start", "last", "value", *history_exprs
            )
        results = checkpoint_iteration(results, iteration)
        relative_residual = (
            "abs(value - last) / greatest(coalesce(given, last), 1e-300D)"
        )
        max_exprs = (
            f"zeroifnull(max({measure}))"
            for measure in (relative_residual, "abs(value - start)")
        )
        residual, max_change = results.selectExpr(*max_exprs).first()
        yield results, residual
        mixed = "aggregate(zip_with(results, weights, (result, weight) -> result * weight), 0D, (sum, x) -> sum + x)"
        weights = ", ".join(
            f"{weight:.17e}D"
            for weight in (
                _compute_mixing_weights(results, max_change) if iteration else [1]
            )
        )
        values = results.selectExpr("*", f"array({weights}) AS weights").selectExpr(
            "source", "given", f"{mixed} value"
        )
        history = results.selectExpr(
            "source", "results AS past_results", "changes AS past_changes"
        )


def _compute_mixing_weights(results: DataFrame, max_change: float) -> np.ndarray:
    """Compute weights that sum to 1 and minimise the norm of the combined changes, using per-task QR decomposition."""

    def compute_r_factor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = []
        for batch in batches:
            factors = [
                np.linalg.qr(
                    np.vstack(
                        [
                            *factors,
                            np.asarray(batch[0].flatten()).reshape(len(batch), -1),
                        ]
                    ),
                    "r",
                )
            ]
        yield from (pa.record_batch({"row": factor.tolist()}) for factor in factors)

    scale = f"greatest(coalesce(given, greatest(abs(value), {_RELATIVE_SCALING_THRESHOLD * max_change:e}D)), 1e-100D)"
    scaled_changes = results.selectExpr(
        f"transform(changes, change -> change / {scale}) AS changes"
    )
    changes = np.array(
        scaled_changes.mapInArrow(compute_r_factor, "row array<double>")
        .toArrow()["row"]
        .to_pylist()
    )
    latest = changes[:, 0]
    differences = changes[:, :1] - changes[:, 1:]
    norms = np.maximum(np.linalg.norm(differences, axis=0), 1e-300)
    coefficients = np.linalg.lstsq(differences / norms, latest, rcond=1e-12)[0] / norms
    # Skip mixing if it barely reduces the residual, as it would only slow propagation through the graph.
    coefficients *= np.linalg.norm(
        latest - differences @ coefficients
    ) < 0.99 * np.linalg.norm(latest)
    return np.append(1 - coefficients.sum(), coefficients)


@contextmanager
def _cache_sharded_equations(
    equations: DataFrame, hub_terms: int
) -> Iterator[tuple[DataFrame, str | None]]:
    """Cache the equations partitioned by source to avoid a shuffle on each step, salting hubs to reduce skew.

    Yields the cached equations and a SQL expression for each source's shard count, or ``None`` if there
    are no hubs. There are always fewer hubs than partitions.
    """
    num_partitions = int(
        equations.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hub_candidates = equations.groupBy("source").count().filter(f"count > {hub_terms}")
    hub_candidates = (
        hub_candidates.orderBy("count", ascending=False).limit(num_partitions).collect()
    )
    terms_per_partition = equations.count() / num_partitions if hub_candidates else 0
    hubs = [
        str(source)
        for source, term_count in hub_candidates
        if term_count > terms_per_partition
    ]
    shards = f"IF(source IN ({', '.join(hubs)}), {num_partitions}, 1)" if hubs else None
    if shards:
        equations = equations.selectExpr("*", f"pmod(hash(target), {shards}) AS shard")
    sharded = equations.repartition(num_partitions, *_join_keys(shards)).persist()
    try:
        yield sharded, shards
    finally:
        sharded.unpersist()


def _join_keys(shards: str | None) -> list[str]:
    return ["source", "shard"] if shards else ["source"]


def _apply_steps(
    equations: DataFrame, shards: str | None, values: DataFrame
) -> DataFrame:
    """Run one iteration's steps; return each node's initial (``start``), penultimate (``last``) and final ``value``.

    Each node's constant row passes its other columns through. A non-null ``given`` overrides the constant.
    """
    passthrough = {"given": "given", "start": "start", "last": "value"}
    passthrough_exprs = (
        f"max(IF(constant IS NULL, NULL, {column})) AS {name}"
        for name, column in passthrough.items()
    )
    aggregates = exprs(
        *passthrough_exprs,
        "sum(IF(constant IS NULL, weight * value, coalesce(given, constant))) AS value",
    )
    values = values.selectExpr("source", "given", "value AS start", "value")
    for _ in range(STEPS_PER_ITERATION):
        if shards:
            values = values.selectExpr(
                "*", f"explode(sequence(0, {shards} - 1)) AS shard"
            )
        joined = equations.join(values.hint("shuffle_hash"), _join_keys(shards))
        values = (
            joined.groupBy("target")
            .agg(*aggregates)
            .withColumnRenamed("target", "source")
        )
    return values


def _contract_chains(equations: DataFrame) -> DataFrame:
    """Substitute single-dependency nodes until no chains remain, halving chain lengths each step (pointer jumping)."""
    for step in range(equations.count().bit_length()):
        equations = checkpoint_iteration(
            _substitute_links(equations, _find_chain_links(equations)), step
        )
        if not _has_chains(equations):
            break
    return equations


def _has_chains(equations: DataFrame) -> bool:
    links = _find_chain_links(equations).filter("link_source != source")
    return not lookup(
        links.selectExpr("link_source AS source"), links, ["source"], "semi"
    ).isEmpty()


def _find_chain_links(equations: DataFrame) -> DataFrame:
    return (
        equations.groupBy("target")
        .agg(
            *exprs(
                "count(weight) AS link_terms",
                "sum(constant) AS link_constant",
                "sum(weight) AS link_weight",
                "max(IF(weight IS NULL, NULL, source)) AS link_source",
            )
        )
        .filter("link_terms = 1")
        .withColumnRenamed("target", "source")
    )


def _substitute_links(equations: DataFrame, links: DataFrame) -> DataFrame:
    substituted = lookup(
        equations.filter("weight IS NOT NULL"), links, ["source"], "left"
    ).selectExpr(
        "target",
        """stack(
            2,
            coalesce(link_source, source), weight * coalesce(link_weight, 1), NULL,
            target, NULL, weight * link_constant
        ) AS (source, weight, constant)""",
    )
    return (
        union_all([equations.filter("weight IS NULL"), substituted])
        .groupBy(*exprs("source", "target", "weight IS NULL"))
        .agg(*exprs("sum(constant) AS constant", "sum(weight) AS weight"))
        .select(*equations.columns)
    )
