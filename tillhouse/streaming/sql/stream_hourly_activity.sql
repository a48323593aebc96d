WITH timely AS (
    SELECT event_id, event_type, event_at
    FROM valid_deliveries
    WHERE event_at <= loaded_at AND event_at > loaded_at - INTERVAL 72 HOUR
    QUALIFY delivery = min(delivery) OVER (PARTITION BY event_id)
)
SELECT
    date_trunc('hour', event_at) AS hour_start,
    count(*) AS events,
    count(*) FILTER (event_type = 'product_view') AS product_view,
    count(*) FILTER (event_type = 'cart_add') AS cart_add,
    count(*) FILTER (event_type = 'checkout_start') AS checkout_start,
    count(*) FILTER (event_type = 'order_create') AS order_create,
    count(*) FILTER (event_type = 'order_paid') AS order_paid,
    count(*) FILTER (event_type = 'order_fulfilled') AS order_fulfilled
FROM timely
GROUP BY ALL
