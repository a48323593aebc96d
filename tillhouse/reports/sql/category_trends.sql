WITH months AS (
    SELECT
        date_trunc('month', order_date)::DATE AS month_start, category, count(DISTINCT order_id) AS orders,
        sum(quantity)::BIGINT AS units, sum(line_item_revenue) AS revenue
    FROM analytics_order_items
    GROUP BY ALL
)
SELECT
    m.*, m.revenue / nullif(sum(m.revenue) OVER (PARTITION BY m.month_start), 0) AS revenue_share,
    earlier.revenue AS previous_revenue
FROM months m
LEFT JOIN months earlier
    ON earlier.category IS NOT DISTINCT FROM m.category AND earlier.month_start = m.month_start - INTERVAL 1 MONTH
