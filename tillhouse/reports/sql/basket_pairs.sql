WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders, count(DISTINCT order_id) OVER () AS baskets
    FROM basket_contents
)
SELECT
    a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
    a.orders AS orders_a, b.orders AS orders_b, count(*) / a.baskets AS support,
    count(*) / a.orders AS confidence_a_to_b, count(*) / b.orders AS confidence_b_to_a,
    count(*) * a.baskets / (a.orders * b.orders) AS lift
FROM counted a
JOIN counted b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.orders, b.orders, a.baskets
HAVING count(*) >= 2
