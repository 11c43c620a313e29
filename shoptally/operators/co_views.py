"""Top co-viewed products for each product, based on exact session co-occurrence counts.

A pair's count is the sum of its shared short and long sessions. Short sessions produce a bounded
number of pairs per view, so they are counted directly. Long sessions are never exploded into pairs;
three optimizations avoid that:

* Products that appear in exactly the same long sessions form an equivalence class. Overlaps are
  counted between classes, and only the smallest ids in a class can win the tie-break.
* If one of a product's sessions is larger than the rest combined, products sharing only that session have an
  overlap of exactly one. Only its smallest ids can win the tie-break, so that session needs only a lookup.
* The remaining sessions are counted in tiles, pruning classes that cannot reach the top k.

Pairs far outnumber views, so product ids are encoded as order-preserving integers throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoptally.functions.ids import known
from shoptally.functions.sql import exprs
from shoptally.operators.overlaps import count_overlaps
from shoptally.operators.relational import (
    broadcast_if_small,
    lookup,
    build_id_mapping,
    over,
    split_large_groups,
    to_ids,
    encode_ids,
    top_rows,
    union_all,
)
from shoptally.session import materialize

SHORT_SESSION_VIEWS = 256

_PAIR = ["product_id", "other_product_id"]


def co_viewed_products(
    views: DataFrame, limit: int = 10, short_views: int = SHORT_SESSION_VIEWS
) -> DataFrame:
    """Return each product's top ``limit`` co-viewed products and the fraction of its sessions they appear in.

    ``short_views`` only controls how the work is split; it does not affect the result.
    """
    members = views.filter(known("session_id", "product_id")).select(
        "session_id", "product_id"
    )
    short_sessions, long_sessions = split_large_groups(
        members, "session_id", short_views
    )
    id_mapping = build_id_mapping(members, "product_id")
    pair_counts = _short_overlaps(encode_ids(short_sessions, id_mapping, "product_id"))
    if long_sessions is not None:
        # Long sessions only increase counts among their own products. Other pairs must already rank in the top k.
        long_sessions = materialize(
            encode_ids(long_sessions, id_mapping, "product_id").distinct()
        )
        long_mapping = materialize(
            lookup(
                id_mapping,
                long_sessions.selectExpr("product_id AS number"),
                ["number"],
                "semi",
            )
        )
        short_counts = _short_overlaps(
            encode_ids(short_sessions, broadcast_if_small(long_mapping), "product_id")
        )
        candidate_counts = [
            top_rows(
                pair_counts,
                "shared_sessions",
                "other_product_id",
                limit + 1,
                per=["product_id"],
            ),
            _add_long_overlaps(short_counts, long_sessions, limit + 1),
        ]
        pair_counts = (
            union_all(candidate_counts)
            .groupBy(*_PAIR)
            .agg(*exprs("max(shared_sessions) AS shared_sessions"))
        )
    # Self-pairs are included, so each product's highest count is its total number of sessions.
    product_window = over(["product_id"], "place")
    return (
        top_rows(
            pair_counts,
            "shared_sessions",
            "other_product_id",
            limit + 1,
            per=["product_id"],
        )
        .selectExpr(
            "*",
            f"shared_sessions / first(shared_sessions) {product_window} AS confidence",
        )
        .filter("other_product_id != product_id")
        .selectExpr(
            "product_id",
            f"row_number() {product_window} AS place",
            *_PAIR[1:],
            "shared_sessions",
            "confidence",
        )
        .filter(f"place <= {limit}")
        .transform(to_ids, id_mapping, "other_product_id", "product_id")
    )


def _short_overlaps(members: DataFrame) -> DataFrame:
    """Count shared sessions once per unordered product pair, then emit each pair in both directions."""
    reversed_pair = "other_product_id, nullif(product_id, other_product_id)"
    symmetric_pairs = f"stack(2, product_id, other_product_id, {reversed_pair}) AS (product_id, other_product_id)"
    return (
        members.groupBy("session_id")
        .agg(*exprs("collect_set(product_id) AS products"))
        .selectExpr("explode(products) AS product_id", "products")
        .selectExpr("product_id", "explode(products) AS other_product_id")
        .filter("product_id <= other_product_id")
        .groupBy(*_PAIR)
        .agg(*exprs("count(*) AS shared_sessions"))
        .selectExpr(symmetric_pairs, "shared_sessions")
        .filter("other_product_id IS NOT NULL")
    )


def _add_long_overlaps(
    short_counts: DataFrame, members: DataFrame, top_k: int
) -> DataFrame:
    """Return total counts for the pairs in ``short_counts`` and all other pairs that can rank in the ``top_k``."""
    classes = materialize(_equivalence_classes(members))
    other_classes = classes.selectExpr(
        "product_id AS other_product_id", "class AS other_class"
    )
    class_sessions = lookup(members, classes, ["product_id"]).select(
        "class", "longest", "session_id"
    )
    short_counts = materialize(short_counts)
    class_sessions = materialize(class_sessions.distinct())
    other_sessions = class_sessions.selectExpr("class AS other_class", "session_id")

    # Split each class pair's overlap into the first class's longest session and its remaining sessions.
    in_longest = other_sessions.selectExpr(
        "other_class", "session_id AS longest", "1 AS in_longest"
    )
    short_classes = lookup(
        lookup(short_counts, classes, ["product_id"]),
        other_classes,
        ["other_product_id"],
    )
    remaining_sessions = class_sessions.filter("NOT session_id <=> longest")
    overlaps = count_overlaps(
        remaining_sessions.selectExpr(
            "class AS item", "session_id AS group", "int(longest IS NOT NULL) AS slack"
        ),
        class_sessions.selectExpr("class AS other", "session_id AS group"),
        asked=short_classes.selectExpr(
            "class AS item", "other_class AS other"
        ).distinct(),
        near_best=top_k,
    )
    remaining_counts = materialize(
        overlaps.selectExpr(
            "item AS class", "other AS other_class", "overlap AS elsewhere"
        )
    )

    top_overlaps = (
        lookup(
            remaining_counts, classes.select("class", "longest").distinct(), ["class"]
        )
        .transform(lookup, in_longest, ["other_class", "longest"], "left")
        .transform(
            lookup, _smallest_ids(other_classes, "other_class", top_k), ["other_class"]
        )
        .selectExpr(
            "class", "other_product_id", "elsewhere + zeroifnull(in_longest) AS overlap"
        )
        .transform(top_rows, "overlap", "other_product_id", top_k, per=["class"])
    )
    session_products = members.selectExpr(
        "session_id AS longest", "product_id AS other_product_id"
    )
    candidates = [
        short_counts,
        lookup(classes, top_overlaps, ["class"]),
        lookup(classes, _smallest_ids(session_products, "longest", top_k), ["longest"]),
    ]
    return (
        union_all(candidates)
        .groupBy(*_PAIR)
        .agg(*exprs("sum(shared_sessions) AS short"))
        .transform(lookup, classes, ["product_id"], "left")
        .transform(lookup, other_classes, ["other_product_id"], "left")
        .transform(lookup, remaining_counts, ["class", "other_class"], "left")
        .transform(lookup, in_longest, ["other_class", "longest"], "left")
        .selectExpr(
            *_PAIR,
            "zeroifnull(short) + zeroifnull(elsewhere) + zeroifnull(in_longest) AS shared_sessions",
        )
    )


def _equivalence_classes(members: DataFrame) -> DataFrame:
    """Return each product's ``class`` (a 128-bit hash of its long sessions) and ``longest`` session, if dominant."""
    fingerprint = ", ".join(f"bit_xor(xxhash64({seed}, session_id))" for seed in (1, 2))
    longest = "IF(2 * max(size) > sum(size), max_by(session_id, size), NULL) AS longest"
    return members.groupBy("product_id").agg(
        *exprs(f"concat_ws(':', {fingerprint}) AS class", longest)
    )


def _smallest_ids(products: DataFrame, group_column: str, limit: int) -> DataFrame:
    ranked = products.selectExpr(
        "*", f"row_number() {over([group_column], 'other_product_id')} AS position"
    )
    return ranked.filter(f"position <= {limit}").drop("position")
