SELECT
    customer_id, customer_email, customer_first_name, customer_last_name, customer_country,
    count(DISTINCT order_id) AS total_orders, sum(total_amount) AS total_spent, max(event_at) AS last_order_date
FROM stg_events
WHERE event_type = 'order_fulfilled'
GROUP BY ALL
