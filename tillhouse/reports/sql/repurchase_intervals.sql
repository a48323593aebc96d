SELECT
    *, row_number() OVER in_time AS order_number, lag(ordered_at) OVER in_time AS previous_ordered_at,
    (ordered_at::DATE - lag(ordered_at::DATE) OVER in_time)::INTEGER AS days_between
FROM (
    SELECT customer_id, order_id, min(ordered_at) AS ordered_at FROM fct_orders WHERE order_id IS NOT NULL GROUP BY ALL
)
WINDOW in_time AS (PARTITION BY customer_id ORDER BY ordered_at, order_id)
