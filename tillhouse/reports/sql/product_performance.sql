SELECT *, rank() OVER (ORDER BY round(revenue, 2) DESC NULLS LAST) AS revenue_rank FROM (
    SELECT
        product_id,
        first(i.product_name ORDER BY ordered_at DESC, i.product_name DESC NULLS LAST) AS product_name,
        first(i.category ORDER BY ordered_at DESC, i.product_name DESC NULLS LAST, i.category DESC NULLS LAST)
            AS category,
        count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
        sum(quantity)::BIGINT AS units, sum(line_item_revenue) AS revenue, avg(unit_price) AS avg_unit_price
    FROM analytics_order_items i
    GROUP BY product_id
)
