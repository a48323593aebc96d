SELECT
    customer_segment, count(*) AS orders, count(DISTINCT customer_id) AS customers,
    sum(o.revenue) AS revenue, avg(o.revenue) AS avg_revenue, sum(total_order_value) AS total_order_value,
    sum(o.revenue) / nullif((SELECT sum(revenue) FROM analytics_orders), 0) AS revenue_share
FROM analytics_orders o
GROUP BY customer_segment
