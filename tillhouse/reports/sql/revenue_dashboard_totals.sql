SELECT
    grouping(month_start, customer_country, acquisition_channel, device_type)::INTEGER AS total_level,
    month_start, customer_country, acquisition_channel, device_type,
    count(*) AS orders, count(DISTINCT customer_id) AS customers, sum(revenue) AS revenue
FROM (SELECT *, date_trunc('month', order_date)::DATE AS month_start FROM analytics_orders)
GROUP BY CUBE (month_start, customer_country, acquisition_channel, device_type)
HAVING count(*) > 0
