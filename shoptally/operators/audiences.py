"""Set-similarity join that finds products with similar audiences without comparing all pairs.

Similar audiences must have a minimum overlap, so they still match in the join if each excludes fewer
users than that minimum (prefix filtering; Bayardo, Ma and Srikant, 2007). Each product excludes its most
active viewers from its prefix. The larger the other product, the more it can exclude, so sizes are part of
the join key (Xiao et al., 2008). Crawlers therefore generate a candidate pair only if they alone could make
it similar, and there are no false negatives.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from shoptally.functions.ids import known
from shoptally.functions.sql import ceil_div, exprs
from shoptally.operators.relational import lookup, over
from shoptally.session import materialize

# Users who viewed more products than this are excluded from prefixes wherever that is safe. Each product
# excludes only a few other users, which keeps the upper bound on each pair's overlap tight.
HEAVY_USER_PRODUCTS = 128

_PAIR = ["product_a", "product_b", "size_a", "size_b"]


def similar_products(
    views: DataFrame,
    similarity: float = 0.4,
    min_viewers: int = 5,
    heavy_products: int = HEAVY_USER_PRODUCTS,
) -> DataFrame:
    """Return all product pairs with at least ``min_viewers`` each and a Jaccard index of at least ``similarity``."""
    if not 0 < similarity <= 1:
        raise ValueError("similarity must be above 0 and at most 1")
    ratio = Fraction(str(similarity))

    def meets_threshold(overlap: str) -> str:
        return f"({overlap}) * {ratio.numerator + ratio.denominator} >= (size_a + size_b) * {ratio.numerator}"

    members = (
        views.filter(known("user_id", "product_id"))
        .select("user_id", "product_id")
        .distinct()
    )
    members = materialize(
        lookup(
            members,
            members.groupBy("user_id").agg(*exprs("count(*) AS activity")),
            ["user_id"],
        )
    )
    prefix_viewers = materialize(
        _candidate_viewers(members, ratio, min_viewers, heavy_products)
    )
    side_a, side_b = (
        prefix_viewers.filter(side_filter).selectExpr(
            "user_id",
            "band",
            f"product_id AS product_{side}",
            *(
                f"{column} AS {column}_{side}"
                for column in ("size", "set_aside", "remaining")
            ),
        )
        for side, side_filter in (("a", "is_smaller"), ("b", "NOT is_smaller"))
    )
    candidates = (
        lookup(side_a, side_b, ["user_id", "band"])
        .filter(
            f"(size_a < size_b OR size_a = size_b AND product_a < product_b) AND {meets_threshold('size_a')}"
        )
        .groupBy(*_PAIR)
        .agg(
            *exprs(
                "count(*) + max(greatest(set_aside_a, set_aside_b)) AS with_set_aside",
                "least(max(remaining_a), max(remaining_b)) AS from_first_match",
            )
        )
        .filter(meets_threshold("least(with_set_aside, from_first_match)"))
        .select(*_PAIR)
    )
    viewers = members.select("product_id", "user_id")
    probes = lookup(
        candidates, viewers.withColumnRenamed("product_id", "product_a"), ["product_a"]
    )
    return (
        probes.join(
            viewers.withColumnRenamed("product_id", "product_b"),
            ["product_b", "user_id"],
            "semi",
        )
        .groupBy(*_PAIR)
        .agg(*exprs("count(*) AS shared_viewers"))
        .filter(meets_threshold("shared_viewers"))
        .selectExpr(
            "least(product_a, product_b) AS product_a",
            "greatest(product_a, product_b) AS product_b",
            "shared_viewers",
            "shared_viewers / (size_a + size_b - shared_viewers) AS similarity",
        )
    )


def _candidate_viewers(
    members: DataFrame, ratio: Fraction, min_viewers: int, heavy_products: int
) -> DataFrame:
    """Return the prefix viewers of each product with at least ``min_viewers``, per join side (smaller or larger).

    ``band`` is the floored log2 of the smaller product's size. ``size`` counts the product's viewers,
    ``remaining`` those at least as active as the current viewer, and ``set_aside`` the most active ones,
    excluded from the prefix for that side and band. Users tied on activity are included or excluded together.
    """
    numerator, denominator = ratio.as_integer_ratio()
    min_size = (
        f"greatest({ceil_div(f'size * {numerator}', denominator)}, {min_viewers})"
    )
    min_other_size = f"IF(is_smaller, size, greatest({min_size}, shiftleft(1L, band)))"
    min_overlap = ceil_div(
        f"(size + {min_other_size}) * {numerator}", numerator + denominator
    )
    can_exclude = f"remaining * IF(activity > {heavy_products}, 1, 2) < {min_overlap}"
    bands = f"sequence(length(bin(IF(is_smaller, size, {min_size}))) - 1, length(bin(size)) - 1)"
    prefix_window = over(["product_id", "is_smaller", "band"])
    activity_levels = (
        members.groupBy("product_id", "activity")
        .count()
        .selectExpr(
            "* EXCEPT (count)",
            f"sum(count) {over(['product_id'])} AS size",
            f"sum(count) {over(['product_id'], 'activity DESC')} AS remaining",
        )
        .filter(f"size >= {min_viewers}")
        .selectExpr("*", "explode(array(true, false)) AS is_smaller")
        .selectExpr("*", f"explode({bands}) AS band")
        .selectExpr(
            "*", f"max(IF({can_exclude}, remaining, 0)) {prefix_window} AS set_aside"
        )
        .filter("remaining > set_aside")
    )
    return lookup(members, activity_levels, ["product_id", "activity"])
