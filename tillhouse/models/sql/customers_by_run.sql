-- The customer dimension as a full rebuild would have it at each run.
WITH latest AS (
    SELECT
        run, run_at, customer_id, customer_email, customer_first_name, customer_last_name, customer_country,
        count(DISTINCT order_id) OVER profile AS total_orders,
        sum(total_amount) OVER profile AS total_spent,
        event_at AS last_order_date
    FROM events_by_run
    WHERE event_type = 'order_fulfilled'
    WINDOW profile AS (
        PARTITION BY run, customer_id, customer_email, customer_first_name, customer_last_name, customer_country
    )
    QUALIFY row_number() OVER (PARTITION BY run, customer_id ORDER BY event_at DESC, event_id DESC) = 1
)
SELECT
    *,
    CASE WHEN total_orders > 10 THEN 'VIP' WHEN total_orders >= 5 THEN 'Loyal' ELSE 'New' END AS customer_segment,
    if(last_order_date >= run_at - INTERVAL 30 DAY, 'Active', 'Inactive') AS customer_activity_status
FROM latest
