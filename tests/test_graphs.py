"""Compare graph and co-occurrence jobs with brute-force results on skewed and pathological inputs."""

import random
from collections import Counter, defaultdict
from itertools import combinations, groupby, pairwise

import numpy as np
import pytest

from shoptally.functions.ids import NIL_ID
from shoptally.operators.audiences import similar_products
from shoptally.operators.baskets import frequent_product_sets
from shoptally.operators.co_views import co_viewed_products
from shoptally.operators.fixed_point import solve
from shoptally.operators.identities import connected_components
from shoptally.operators.overlaps import count_overlaps
from shoptally.operators.paths import browsing_steps, purchase_reach
from shoptally.plans import products, products_sql
from shoptally.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_rows_equal, rows, shuffle_sizes
from tests.samples import ago, make_df, uid, write_tables


def collect_session_paths(spark, data_dir) -> dict[str, list[str]]:
    sessions = defaultdict(list)
    views_df = read_table(spark, data_dir, "view_events")
    for session, _, product in rows(views_df, "session_id", "event_time", "product_id"):
        if NIL_ID not in (session, product):
            sessions[session].append(product)
    return {
        session: [product for product, _ in groupby(viewed)]
        for session, viewed in sessions.items()
    }


def build_transition_matrix(sessions) -> tuple[list[str], np.ndarray]:
    product_index = {
        product: i
        for i, product in enumerate(
            sorted({node for path in sessions.values() for node in path})
        )
    }
    transitions = np.zeros((len(product_index), len(product_index)))
    for path in sessions.values():
        for source, target in pairwise(path):
            transitions[product_index[source], product_index[target]] += 1
    return list(product_index), transitions


@pytest.mark.parametrize("sorted_whole", [0, 40])
def test_browsing_steps_match_brute_force_for_large_sessions(
    spark, awkward_dir, sorted_whole
):
    sessions = collect_session_paths(spark, awkward_dir)
    steps_df = browsing_steps(
        read_table(spark, awkward_dir, "view_events"), sorted_whole
    )
    transitions = rows(
        steps_df.filter("previous_product_id != product_id"),
        "session_id",
        "previous_product_id",
        "product_id",
    )
    assert transitions == sorted(
        (session, *edge)
        for session, path in sessions.items()
        for edge in pairwise(path)
    )
    exits = rows(steps_df.filter("is_last"), "session_id", "product_id")
    assert exits == sorted((session, path[-1]) for session, path in sessions.items())


def test_pagerank_converges_to_fixed_point(spark, tables):
    product_ids, transitions = build_transition_matrix(
        collect_session_paths(spark, tables)
    )
    out_weights = transitions.sum(axis=1, keepdims=True)
    num_nodes = len(product_ids)
    transition_probs = np.where(
        out_weights > 0, transitions / np.maximum(out_weights, 1), 1 / num_nodes
    )
    scores = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_probs.T,
        np.full(num_nodes, 0.15 / num_nodes),
    )
    expected = zip(product_ids, map(int, out_weights[:, 0]), scores, strict=True)
    assert_rows_equal(
        rows(products.product_pagerank(spark, tables)), expected, tolerance=2e-4
    )


def test_purchase_reach_matches_fixed_point_with_exact_zeros(spark, tables):
    sessions = collect_session_paths(spark, tables)
    converted_sessions = {
        session
        for (session,) in rows(
            read_table(spark, tables, "purchase_events"), "session_id"
        )
    }
    product_ids, transitions = build_transition_matrix(sessions)
    visits = Counter(product for path in sessions.values() for product in path)
    exits = Counter(
        path[-1] for session, path in sessions.items() if session in converted_sessions
    )
    visit_counts, conversion_counts = (
        np.array([counts[product] for product in product_ids])
        for counts in (visits, exits)
    )
    probabilities = np.zeros(len(product_ids))
    for _ in range(3000):
        probabilities = (conversion_counts + transitions @ probabilities) / visit_counts
    expected = zip(product_ids, map(int, visit_counts), probabilities, strict=True)
    assert_rows_equal(
        rows(products.purchase_reach_probability(spark, tables)),
        expected,
        tolerance=1e-4,
    )


def test_purchase_reach_is_one_for_single_long_converted_session(spark):
    views_df = spark.range(50_000).selectExpr(
        f"'{uid(1)}' AS session_id",
        "string(hash(id) % 40) AS product_id",
        "timestamp_seconds(id) AS event_time",
    )
    actual = rows(
        purchase_reach(views_df, make_df(spark, "purchase_events", [{}])), "probability"
    )
    assert_rows_equal(actual, [(1.0,)] * 79, tolerance=1e-4)


@pytest.mark.parametrize("linked", [False, True])
def test_purchase_reach_handles_multiple_slowly_converging_cycles(
    spark, tmp_path, linked
):
    rng = random.Random(1)
    walks = [rng.choices(range(10 * i, 10 * i + 10), k=500 << i) for i in range(5)]
    walks += (
        [[3, 13, 23], [43, 33, 5], rng.choices(range(18, 24), k=700), [60, 61]]
        if linked
        else []
    )
    views = [
        {
            "session_id": uid(session),
            "product_id": uid(product),
            "event_time": ago(seconds=-second),
        }
        for session, walk in enumerate(walks)
        for second, product in enumerate(walk)
    ]
    purchases = [{"session_id": uid(session)} for session in range(5)]
    data_dir = write_tables(
        tmp_path, {"view_events": views, "purchase_events": purchases}
    )
    sessions = collect_session_paths(spark, data_dir)
    product_ids, transitions = build_transition_matrix(sessions)
    visit_counts = [
        sum(path.count(product) for path in sessions.values())
        for product in product_ids
    ]
    probabilities = np.linalg.solve(
        np.diag(visit_counts) - transitions,
        [sum(uid(w[-1]) == product for w in walks[:5]) for product in product_ids],
    )
    expected = zip(product_ids, visit_counts, probabilities, strict=True)
    assert_rows_equal(
        rows(products.purchase_reach_probability(spark, data_dir)),
        expected,
        tolerance=1e-4,
    )


def test_solver_handles_long_chain_slowly_converging_cycle_and_hub(spark):
    constants = {"chain 0": 1.0, "loop a": 1e-4, "hub": 1.0}
    edges = [(f"chain {i}", f"chain {i + 1}", 0.99) for i in range(400)]
    edges += [
        ("loop a", "loop b", 1.0),
        ("loop b", "loop a", 0.9999),
        ("dry a", "dry b", 0.5),
        ("dry b", "dry a", 1.0),
    ]
    edges += [("hub", f"spoke {i}", 0.5) for i in range(900)]
    expected = {f"chain {i}": 0.99**i for i in range(401)} | {
        f"spoke {i}": 0.5 for i in range(900)
    }
    expected |= {"loop a": 1.0, "loop b": 1.0, "dry a": 0.0, "dry b": 0.0, "hub": 1.0}
    nodes_df = spark.createDataFrame(
        [(name, constants.get(name, 0.0)) for name in expected], ["name", "constant"]
    )
    edges_df = spark.createDataFrame(
        edges, "source string, target string, weight double"
    )
    result_df = solve(nodes_df, "name", edges_df, tolerance=1e-8, hub_terms=10)
    assert_rows_equal(
        rows(result_df, "name", "value"), expected.items(), tolerance=1e-3
    )


def test_connected_components_of_long_chain_and_star(spark):
    expected = [list(range(500)), list(range(1000, 1300)), [2000, 2001]]
    edges = [
        *pairwise(expected[0]),
        *((1299, leaf) for leaf in expected[1]),
        (2000, 2001),
        (2001, 2000),
    ]
    nodes_by_component = defaultdict(list)
    for node, component in rows(
        connected_components(spark.createDataFrame(edges, "node int, neighbour int"))
    ):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == expected


@pytest.mark.parametrize("short_views", [0, 6, 1000])
def test_co_views_are_exact_for_any_session_size_threshold(
    spark, tmp_path, short_views
):
    rng = random.Random(short_views)
    sizes = [150, 150, 90, *rng.choices([1, 2, 3, 5, 8, 20], k=60)]
    views = [
        {"session_id": uid(session), "product_id": uid(product)}
        for session, size in enumerate(sizes)
        for product in rng.sample(range(200) if size > 8 else range(150, 215), size)
    ]
    data_dir = write_tables(tmp_path, {"view_events": views + views[:50]})
    result_df = co_viewed_products(
        read_table(spark, data_dir, "view_events"), short_views=short_views
    )
    assert_matches_sql(result_df, data_dir, products_sql.CO_VIEWED_PRODUCTS)


@pytest.mark.parametrize("heavy_products", [0, 25, 1000])
def test_similar_products_finds_all_pairs_despite_crawlers(
    spark, tmp_path, heavy_products
):
    rng = random.Random(heavy_products)
    views = [
        {"user_id": uid(user), "product_id": uid(product)}
        for product in range(150)
        for user in (
            *rng.sample(range(900, 904), rng.randrange(4)),
            *rng.sample(
                range(product // 10 * 12, product // 10 * 12 + 24),
                rng.choice([2, 3, 5, 8, 13, 20]),
            ),
        )
    ]
    data_dir = write_tables(tmp_path, {"view_events": views + views[:50]})
    result_df = similar_products(
        read_table(spark, data_dir, "view_events"), heavy_products=heavy_products
    )
    assert_matches_sql(result_df, data_dir, products_sql.APPROX_SIMILAR_PRODUCTS)


@pytest.mark.parametrize("small_products", [0, 4, 1000])
def test_frequent_itemsets_are_exact_for_any_basket_size_threshold(
    spark, small_products
):
    rng = random.Random(3)
    sizes = [13, 7, 6, 5, *rng.choices(range(1, 5), k=26)]
    baskets = [sorted(map(uid, rng.sample(range(14), size))) for size in sizes]
    counts = Counter(
        itemset
        for basket in baskets
        for size in range(2, 14)
        for itemset in combinations(basket, size)
    )
    expected = [
        (",".join(itemset), len(itemset), count, count / 30)
        for itemset, count in counts.items()
        if count >= 3
    ]
    order_lines = [
        {"order_id": uid(i), "product_id": product}
        for i, basket in enumerate(baskets)
        for product in basket
    ]
    result_df = frequent_product_sets(
        make_df(spark, "purchase_events", order_lines * 2),
        one_in=10,
        small_products=small_products,
    )
    assert max(size for _, size, _, _ in expected) >= 3
    assert_rows_equal(rows(result_df), expected)


def test_overlaps_are_exact_across_tiles_and_retain_top_k_candidates(spark):
    rng = random.Random(4)
    groups = {
        f"item {i}": set(rng.sample("abcdefghijklmnopqrst", rng.randint(1, 14)))
        for i in range(120)
    }
    member_rows = [(name, name, group, 1) for name in groups for group in groups[name]]
    members_df = spark.createDataFrame(member_rows, ["item", "other", "group", "slack"])
    requested_pairs = [(name, "item 7") for name in groups]
    pairs_df = spark.createDataFrame(requested_pairs, ["item", "other"])
    overlaps_df = count_overlaps(
        members_df, members_df, pairs_df, at_least=2, near_best=3, pairs_per_tile=3000
    )
    actual = {(item, other): overlap for item, other, overlap in rows(overlaps_df)}
    exact = {
        (item, other): len(groups[item] & groups[other])
        for item in groups
        for other in groups
    }
    assert actual.items() <= exact.items() and len(actual) < len(exact) / 2
    for (item, other), overlap in exact.items():
        is_candidate = (
            overlap >= 2
            and sum(exact[item, neighbour] >= overlap + 2 for neighbour in groups) < 3
        )
        assert (item, other) in actual or not (
            is_candidate or overlap and (item, other) in requested_pairs
        )


def test_crawler_only_overlap_generates_no_candidate_pairs(spark):
    user_expr = "string(IF(id % 7 < 3, -(id % 7), id)) AS user_id"
    views_df = spark.range(7 * 2000).selectExpr(
        "string(id DIV 7) AS product_id", user_expr
    )
    with shuffle_sizes(spark) as shuffle_records:
        assert similar_products(views_df).count() == 0
    assert max(shuffle_records) <= 3 * views_df.count()


def make_random_product_groups(
    spark, group_col: str, num_groups: int, num_products: int
):
    """Build a DataFrame that assigns each group a pseudorandom subset of about half the products."""
    pairs_df = spark.range(num_groups * num_products).filter("hash(id) > 0")
    return pairs_df.selectExpr(
        f"string(id % {num_groups}) AS {group_col}",
        f"string(id DIV {num_groups}) AS product_id",
    )


def test_shuffle_records_are_bounded_for_long_overlapping_sessions(spark):
    views_df = make_random_product_groups(spark, "session_id", 20, 2000)
    with shuffle_sizes(spark) as shuffle_records:
        assert co_viewed_products(views_df).count() == 10 * 2000
    assert max(shuffle_records) <= 150 * 2000


@pytest.mark.parametrize("long_views", [0, 300])
def test_shuffle_bytes_are_bounded_for_short_session_pairs(spark, long_views):
    session_expr = "string(least(id DIV 200, 10)) AS session_id"
    views_df = spark.range(2000 + long_views).selectExpr(
        session_expr, "md5(string(id % 2000)) AS product_id"
    )
    with shuffle_sizes(spark, in_bytes=True) as shuffle_bytes:
        assert len(rows(co_viewed_products(views_df))) == 10 * 2000
    assert sum(shuffle_bytes) <= 12 * 2000 * 200


def test_large_baskets_shuffle_only_frequent_itemsets(spark):
    order_lines_df = make_random_product_groups(spark, "order_id", 40, 300)
    with shuffle_sizes(spark) as shuffle_records:
        actual = rows(frequent_product_sets(order_lines_df, one_in=2), "order_count")
    assert actual and max(shuffle_records) <= 3 * order_lines_df.count()
