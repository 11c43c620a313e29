"""Frequent itemset mining for products bought in the same order."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame

from shoptally.functions.ids import known
from shoptally.functions.sql import exprs
from shoptally.operators.overlaps import count_overlaps
from shoptally.operators.relational import lookup, split_large_groups, union_all
from shoptally.session import checkpoint_iteration, materialize

SMALL_BASKET_PRODUCTS = 64


def frequent_product_sets(
    purchases: DataFrame,
    one_in: int = 2000,
    small_products: int = SMALL_BASKET_PRODUCTS,
) -> DataFrame:
    """Return all itemsets of two or more products that occur in at least two orders with support >= ``1 / one_in``.

    Itemsets are extended one product at a time, in id order, and infrequent ones are pruned. Small baskets
    generate candidates from an array of their remaining products. Large baskets keep one row per product and
    are only checked against those candidates, unless enough large baskets contain an itemset to make an extension
    frequent on their own; those extensions are counted in tiles. ``small_products`` does not affect the result.
    """
    lines = materialize(
        purchases.filter(known("order_id", "product_id"))
        .select("order_id", "product_id")
        .distinct()
    )
    order_count = lines.select("order_id").distinct().count()
    min_count = max(2, -(-order_count // one_in))
    frequent_products = (
        lines.groupBy("product_id").count().filter(f"count >= {min_count}")
    )
    lines = lookup(lines, frequent_products, ["product_id"], "semi")
    small_lines, large_lines = split_large_groups(lines, "order_id", small_products)
    baskets = small_lines.groupBy("order_id").agg(
        *exprs("sort_array(collect_list(product_id)) AS rest")
    )

    # One row per (basket, itemset), starting with single-product itemsets.
    small_sets = _extend_itemsets(
        baskets.selectExpr("string(NULL) AS product_ids", "rest")
    )
    large_sets = (
        None
        if large_lines is None
        else large_lines.selectExpr("order_id", "product_id AS product_ids")
    )
    results = []
    for iteration, size in enumerate(count(2)):
        occurrences = small_sets = _extend_itemsets(
            checkpoint_iteration(
                small_sets.filter("size(rest) > 0").select("product_ids", "rest"),
                iteration,
            )
        )
        if large_sets is not None:
            large_sets = checkpoint_iteration(
                _extend_large_basket_itemsets(
                    large_sets, large_lines, small_sets, min_count
                ),
                iteration,
            )
            occurrences = union_all([small_sets, large_sets])
        frequent_sets = materialize(
            occurrences.groupBy("product_ids").count().filter(f"count >= {min_count}")
        )
        results.append(
            frequent_sets.selectExpr(
                "product_ids", f"{size} AS set_size", "count AS order_count"
            )
        )
        if frequent_sets.isEmpty():
            return union_all(results).selectExpr(
                "*", f"order_count / {max(order_count, 1)} AS support"
            )
        small_sets = lookup(small_sets, frequent_sets, ["product_ids"], "semi")
        if large_sets is not None:
            large_sets = lookup(large_sets, frequent_sets, ["product_ids"], "semi")


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each basket's itemset by one product, returning one row per product in ``rest``."""
    return itemsets.selectExpr(
        "product_ids AS stem", "rest", "posexplode(rest) AS (position, product_id)"
    ).selectExpr(
        "stem",
        "product_id",
        "concat_ws(',', stem, product_id) AS product_ids",
        "slice(rest, position + 2, size(rest)) AS rest",
    )


def _extend_large_basket_itemsets(
    itemsets: DataFrame, lines: DataFrame, small_sets: DataFrame, min_count: int
) -> DataFrame:
    """Extend large-basket itemsets by one product, keeping only candidates that can reach ``min_count`` orders."""
    prefixes = itemsets.selectExpr("order_id", "product_ids AS stem")
    prefix_counts = materialize(
        prefixes.groupBy("stem").agg(*exprs("count(*) AS large_orders"))
    )
    candidate_counts = small_sets.groupBy("stem", "product_id").agg(
        *exprs("count(*) AS small_orders")
    )
    candidate_counts = lookup(candidate_counts, prefix_counts, ["stem"])
    candidates = candidate_counts.filter(
        f"large_orders < {min_count} AND small_orders + large_orders >= {min_count}"
    )
    frequent_prefixes = prefix_counts.filter(f"large_orders >= {min_count}")
    if not frequent_prefixes.isEmpty():
        candidate_counts = candidate_counts.filter(f"large_orders >= {min_count}")
        overlaps = count_overlaps(
            lookup(prefixes, frequent_prefixes, ["stem"], "semi").selectExpr(
                "stem AS item", "order_id AS group"
            ),
            lines.selectExpr("product_id AS other", "order_id AS group"),
            asked=candidate_counts.selectExpr("stem AS item", "product_id AS other"),
            at_least=min_count,
        ).selectExpr("item AS stem", "other AS product_id", "overlap")
        frequent_extensions = overlaps.join(
            candidate_counts, ["stem", "product_id"], "left"
        ).filter(
            f"product_id > substring_index(stem, ',', -1) AND overlap + zeroifnull(small_orders) >= {min_count}"
        )
        candidates = union_all([candidates, frequent_extensions])
    order_candidates = lookup(
        prefixes, candidates.select("stem", "product_id"), ["stem"]
    )
    matched = order_candidates.join(lines, ["order_id", "product_id"], "semi")
    return matched.selectExpr(
        "order_id", "concat_ws(',', stem, product_id) AS product_ids"
    )
