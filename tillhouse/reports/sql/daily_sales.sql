WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY order_date, acquisition_channel) AS channel_orders FROM analytics_orders
)
SELECT
    order_date, sum(total_order_value) AS total_revenue, count(*) AS total_orders,
    avg(total_order_value) AS avg_order_value,
    first(acquisition_channel ORDER BY channel_orders DESC, acquisition_channel NULLS LAST) AS top_channel
FROM counted
GROUP BY order_date
