"""Product embeddings learned from view sequences within sessions.

Each product's vector is initialised pseudo-randomly and repeatedly replaced by the weighted mean of
its neighbours in browsing paths (iterated random projection; Chen et al., 2019). Unlike word2vec, this
never holds the full embedding matrix on a single node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoptally.functions.ids import known
from shoptally.functions.sql import exprs
from shoptally.operators.paths import product_neighbours
from shoptally.operators.relational import lookup, union_all
from shoptally.session import materialize

# Weight of a product's own vector in each iteration; its neighbours' weights sum to about 1.
SELF_WEIGHT = 0.5


def product_embeddings(
    views: DataFrame, dimensions: int = 32, steps: int = 4
) -> DataFrame:
    """Return a unit-length ``embedding`` per viewed product; the dot product of two measures their similarity."""
    axis_cols = [f"axis_{i}" for i in range(dimensions)]
    products = views.filter(known("product_id")).select("product_id").distinct()
    self_loops = products.selectExpr(
        "product_id", "product_id AS neighbour_id", f"{SELF_WEIGHT}D AS weight"
    )
    edges = materialize(union_all([self_loops, _link_weights(views)]))
    random_signs = (
        f"getbit(xxhash64(neighbour_id, {i // 64}), {i % 64}) - 0.5D AS {axis}"
        for i, axis in enumerate(axis_cols)
    )
    weighted_sums = exprs(*(f"sum(weight * {axis}) AS {axis}" for axis in axis_cols))
    vectors = (
        edges.selectExpr("*", *random_signs).groupBy("product_id").agg(*weighted_sums)
    )
    for _ in range(steps - 1):
        neighbours = vectors.withColumnRenamed("product_id", "neighbour_id")
        vectors = (
            lookup(edges, neighbours, ["neighbour_id"])
            .groupBy("product_id")
            .agg(*weighted_sums)
        )
    l2_norm = f"sqrt({' + '.join(f'{axis} * {axis}' for axis in axis_cols)})"
    return vectors.selectExpr(
        "*", f"greatest({l2_norm}, 1e-300D) AS length"
    ).selectExpr(
        "product_id",
        f"array({', '.join(f'float({axis} / length)' for axis in axis_cols)}) AS embedding",
    )


def _link_weights(views: DataFrame) -> DataFrame:
    """Normalise transition counts by both products' weighted degrees, so that popular products do not dominate."""
    edges = materialize(product_neighbours(views))
    degrees = edges.groupBy("product_id").agg(*exprs("sum(moves) AS own_moves"))
    neighbour_degrees = degrees.selectExpr(
        "product_id AS neighbour_id", "own_moves AS other_moves"
    )
    return lookup(
        lookup(edges, degrees, ["product_id"]), neighbour_degrees, ["neighbour_id"]
    ).selectExpr(
        "product_id",
        "neighbour_id",
        "moves / sqrt(own_moves) / sqrt(other_moves) AS weight",
    )
