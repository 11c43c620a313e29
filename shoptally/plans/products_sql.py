"""Brute-force DuckDB reference queries for the product jobs with exact results."""

from shoptally.plans.tables_sql import NIL

CO_VIEWED_PRODUCTS = f"""
WITH members AS (
    SELECT session_id, product_id, count(*) OVER (PARTITION BY product_id) AS sessions FROM view_events
    WHERE session_id <> {NIL} AND product_id <> {NIL} GROUP BY session_id, product_id
)
SELECT a.product_id,
    (row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id))::INTEGER AS place,
    b.product_id AS other_product_id, count(*) AS shared_sessions, count(*) / a.sessions AS confidence
FROM members AS a JOIN members AS b ON a.session_id = b.session_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.sessions QUALIFY place <= 10
"""

APPROX_SIMILAR_PRODUCTS = f"""
WITH members AS (
    SELECT user_id, product_id, count(*) OVER (PARTITION BY product_id) AS viewers FROM view_events
    WHERE user_id <> {NIL} AND product_id <> {NIL} GROUP BY user_id, product_id QUALIFY viewers >= 5
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_viewers,
    count(*) / (a.viewers + b.viewers - count(*)) AS similarity
FROM members AS a JOIN members AS b ON a.user_id = b.user_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.viewers, b.viewers HAVING 5 * count(*) >= 2 * (a.viewers + b.viewers - count(*))
"""

FREQUENT_PRODUCT_SETS = f"""
WITH RECURSIVE lines AS (
    SELECT order_id, product_id, count(DISTINCT order_id) OVER () AS orders FROM purchase_events
    WHERE order_id <> {NIL} AND product_id <> {NIL} GROUP BY order_id, product_id
), held(order_id, products, orders) AS (
    SELECT order_id, [product_id], orders FROM lines
    UNION ALL (
        SELECT order_id, products || [product_id], held.orders FROM held JOIN lines USING (order_id)
        WHERE product_id > products[-1]
        QUALIFY count(*) OVER (PARTITION BY products, product_id) >= greatest(2, ceil(held.orders / 2000))
    )
)
SELECT array_to_string(products, ',') AS product_ids, len(products)::INTEGER AS set_size,
    count(*) AS order_count, count(*) / orders AS support
FROM held WHERE len(products) > 1 GROUP BY products, orders
"""
