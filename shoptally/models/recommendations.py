"""Top-k product recommendations per user.

Products are clustered by the transitions between them in browsing paths. A product's score for a user
is its overall popularity plus the user's affinity for its cluster times its popularity in that cluster.
The ranking within a cluster is therefore the same for all users, so the exact top-k is found without
scoring the whole catalogue, in time linear in the number of events. Cluster votes and candidates outnumber
the events, so user and product ids are encoded as order-preserving integers for those steps.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from shoptally.events import VIEW, EventKind
from shoptally.functions.ids import known
from shoptally.functions.sql import map_lookup, exprs
from shoptally.operators.journeys import union_facts
from shoptally.operators.paths import symmetrize_transitions, product_transitions
from shoptally.operators.relational import (
    VALUES_PER_CHUNK,
    lookup,
    build_id_mapping,
    repeat_rows,
    to_ids,
    encode_ids,
    top_rows,
    union_all,
    with_running_total,
)
from shoptally.session import checkpoint_iteration, materialize

INTEREST_BY_KIND = {"view": 1, "click": 2, "purchase": 4}
CLUSTERING_PASSES = 4

# Pseudo-count added to each cluster's user total, so that products in tiny clusters do not get inflated scores.
_SHRINKAGE = 50
# Sentinel cluster id for the catalogue-wide scope.
_CATALOGUE = "-1L"
# Page size for looking up a scope's ranked products.
_PAGE_RANKS = 16
# Every user joins to the catalogue's first pages, so those hot keys are salted this many ways to avoid skew.
_SALTS = 256


def recommend_products(
    facts: Mapping[EventKind, DataFrame], limit: int = 10
) -> DataFrame:
    """Return the top ``limit`` products each user has not interacted with, with rank (``place``) and ``score``."""
    facts = {
        kind: df.filter(known("user_id", "product_id")) for kind, df in facts.items()
    }
    interest = map_lookup(
        "kind", {kind: str(weight) for kind, weight in INTEREST_BY_KIND.items()}
    )
    events = union_facts(facts).selectExpr(
        "user_id", "product_id", f"{interest} AS interest"
    )
    user_mapping = build_id_mapping(events, "user_id")
    product_mapping = build_id_mapping(events, "product_id")
    user_products = encode_ids(events, user_mapping, "user_id").groupBy(
        "user_id", "product_id"
    )
    user_products = user_products.agg(*exprs("sqrt(sum(interest)) AS interest"))
    clusters = encode_ids(product_clusters(facts[VIEW]), product_mapping, "product_id")
    clustered = lookup(
        encode_ids(user_products, product_mapping, "product_id"),
        clusters,
        ["product_id"],
        "left",
    )
    scopes = f"explode(array_compact(array({_CATALOGUE}, cluster))) AS scope"
    interactions = materialize(
        clustered.selectExpr("user_id", "product_id", "interest", scopes)
    )

    # Over-fetch by the number of products the user has seen in the scope, so enough remain after excluding them.
    affinities = interactions.groupBy("user_id", "scope").agg(
        *exprs("sum(interest) AS taste", f"count(*) + {limit} AS depth")
    )
    seen_counts = affinities.filter(f"scope = {_CATALOGUE}").selectExpr(
        "user_id", f"depth - {limit} AS products_met"
    )
    num_salts = (
        f"IF(scope = {_CATALOGUE} AND page <= {_page(str(100 * limit))}, {_SALTS}, 1)"
    )
    page_counts = lookup(affinities, seen_counts, ["user_id"]).selectExpr(
        "*", f"{_page('depth')} AS pages"
    )
    user_pages = repeat_rows(page_counts, "pages", number="page").selectExpr(
        "*", f"pmod(hash(user_id), {num_salts}) AS salt"
    )
    product_pages = (
        _ranked_products(interactions)
        .groupBy(*exprs("scope", f"{_page('rank')} AS page"))
        .agg(
            *exprs(
                "collect_list(struct(rank, product_id, popularity, share)) AS offers"
            )
        )
        .selectExpr("*", f"explode(sequence(0, {num_salts} - 1)) AS salt")
    )
    candidate_pages = lookup(user_pages, product_pages, ["scope", "page", "salt"])
    candidates = candidate_pages.selectExpr("*", "inline(offers)").filter(
        "rank <= depth"
    )
    score = "round(popularity + taste / products_met * share, 12) AS score"
    scored = (
        union_all(
            [
                candidates.selectExpr("user_id", "product_id", score),
                interactions.filter(f"scope = {_CATALOGUE}"),
            ]
        )
        .groupBy("user_id", "product_id")
        .agg(*exprs("max(score) AS score", "count(interest) > 0 AS is_met"))
        .filter("NOT is_met")
    )
    top_k = top_rows(scored, "score", "product_id", limit, ["user_id"]).select(
        "user_id", "place", "product_id", "score"
    )
    return to_ids(to_ids(top_k, product_mapping, "product_id"), user_mapping, "user_id")


def product_clusters(views: DataFrame, passes: int = CLUSTERING_PASSES) -> DataFrame:
    """Assign a ``cluster`` id to every product in the transition graph.

    Uses modularity-based label propagation (Barber and Clark, 2009): a product joins the cluster where its transition
    count most exceeds the count expected by chance, so the most popular product does not absorb all the others.
    A third of the products keep their label in each pass, which prevents labels from oscillating between neighbours.
    """
    product_mapping = build_id_mapping(views, "product_id")
    edges = materialize(
        symmetrize_transitions(
            encode_ids(
                product_transitions(views),
                product_mapping,
                "product_id",
                "next_product_id",
            )
        )
    )
    labels = edges.groupBy("product_id").agg(
        *exprs("sum(moves) AS degree", "product_id AS cluster")
    )
    labels = lookup(
        labels,
        product_mapping.withColumnRenamed("number", "product_id"),
        ["product_id"],
    )
    (total_weight,) = edges.selectExpr("greatest(sum(moves), 1)").first()
    for iteration in range(passes):
        volumes = labels.groupBy("cluster").agg(*exprs("sum(degree) AS volume"))
        labels_with_volume = lookup(labels, volumes, ["cluster"])
        votes = lookup(
            edges,
            labels_with_volume.selectExpr(
                "product_id AS neighbour_id", "cluster", "volume"
            ),
            ["neighbour_id"],
        )
        candidates = union_all([votes, labels_with_volume]).groupBy(
            "product_id", "cluster", "volume"
        )
        candidates = candidates.agg(*exprs("sum(moves) AS moves"))
        modularity_gain = f"zeroifnull(moves) - degree / {total_weight} * (volume - IF(cluster = present, degree, 0))"
        keep_label = f"cluster = present AND pmod(xxhash64(id, {iteration}), 3) = 0"
        labels = checkpoint_iteration(
            lookup(
                candidates,
                labels.withColumnRenamed("cluster", "present"),
                ["product_id"],
            )
            .groupBy("product_id", "id", "degree")
            .agg(
                *exprs(
                    f"max(struct({keep_label}, {modularity_gain}, cluster)).cluster AS cluster"
                )
            ),
            iteration,
        )
    return labels.selectExpr("id AS product_id", "cluster")


def _page(rank: str) -> str:
    return f"({rank} + {_PAGE_RANKS - 1}) DIV {_PAGE_RANKS}"


def _ranked_products(interactions: DataFrame) -> DataFrame:
    """Return each product's ``rank`` by user count, ``popularity`` and cluster ``share`` in each of its scopes."""
    user_counts = interactions.groupBy("scope", "product_id").agg(
        *exprs("count(*) AS users", "1L AS one")
    )
    scope_totals = user_counts.groupBy("scope").agg(*exprs("sum(users) AS scope_users"))
    chunk = f"struct(-users, product_id DIV {VALUES_PER_CHUNK})"
    ranked = with_running_total(user_counts, ["scope"], "product_id", chunk, "one")
    num_interactions = max(interactions.filter(f"scope = {_CATALOGUE}").count(), 1)
    share = (
        f"IF(scope = {_CATALOGUE}, 0, users / (scope_users + {_SHRINKAGE})) AS share"
    )
    return lookup(ranked, scope_totals, ["scope"]).selectExpr(
        "scope",
        "product_id",
        "running_total AS rank",
        f"users / {num_interactions} AS popularity",
        share,
    )
