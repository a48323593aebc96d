SELECT *, (row_number() OVER (
    PARTITION BY customer_id ORDER BY round(revenue, 2) DESC NULLS FIRST, category NULLS LAST
))::INTEGER AS category_rank
FROM (
    SELECT
        customer_id, category, sum(quantity)::BIGINT AS units, count(DISTINCT product_id) AS unique_products,
        sum(line_item_revenue) AS revenue
    FROM fct_orders
    JOIN fct_order_items USING (order_id)
    GROUP BY ALL
)
