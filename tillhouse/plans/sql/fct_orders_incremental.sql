WITH touches AS (
    SELECT unnest([now.session_id, earlier.session_id]) AS session_id, now.run_at
    FROM events_by_run now
    LEFT JOIN events_by_run earlier ON earlier.event_id = now.event_id AND earlier.run = now.run - 1
    WHERE now.delivery IS DISTINCT FROM earlier.delivery
), lines AS (
    SELECT order_id, count(*) AS item_rows, sum(line_item_revenue) AS item_revenue FROM analytics_order_items GROUP BY 1
)
SELECT
    order_id, customer_id, ordered_at, revenue, tax_amount, shipping_amount, session_id, acquisition_channel,
    device_type, wide.customer_email, wide.customer_segment, wide.customer_activity_status, customer_lifetime_orders,
    customer_lifetime_value, days_since_previous_order, touched_at, days_since_last_order, favorite_category,
    coalesce(item_rows, 0) AS item_rows, item_revenue
FROM analytics_orders wide
JOIN (SELECT session_id, max(run_at) AS touched_at FROM touches GROUP BY 1) USING (session_id)
JOIN analytics_customer_summary USING (customer_id)
LEFT JOIN lines USING (order_id)
