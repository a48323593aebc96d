SELECT
    order_date, category,
    (row_number() OVER (
        PARTITION BY order_date, category ORDER BY round(sum(line_item_revenue), 2) DESC, product_id
    ))::INTEGER AS product_rank,
    product_id, sum(quantity)::BIGINT AS units, sum(line_item_revenue) AS revenue
FROM analytics_order_items
WHERE product_id IS NOT NULL AND line_item_revenue IS NOT NULL
GROUP BY order_date, category, product_id
QUALIFY product_rank <= 3
