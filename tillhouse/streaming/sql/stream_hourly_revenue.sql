SELECT
    date_trunc('hour', event_at) AS hour_start, count(*) AS orders, count(DISTINCT customer_id) AS customers,
    sum(total_amount) AS revenue
FROM stg_events
WHERE event_type = 'order_fulfilled'
GROUP BY ALL
