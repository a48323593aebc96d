SELECT *, orders / sum(orders) OVER (PARTITION BY month_start) AS order_share FROM (
    SELECT
        date_trunc('month', order_date)::DATE AS month_start, is_first_order, count(*) AS orders,
        count(DISTINCT customer_id) AS customers, sum(o.revenue) AS revenue, avg(o.revenue) AS avg_revenue
    FROM analytics_orders o
    GROUP BY ALL
)
