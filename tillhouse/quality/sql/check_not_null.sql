SELECT 'stg_events' AS model_name, 'event_at' AS column_name, customer_id, event_at AS row_time
FROM stg_events WHERE event_at IS NULL
UNION ALL
SELECT 'int_customer_purchase_history', column_name, customer_id, last_order_date FROM (
    SELECT *, unnest([
        if(customer_id IS NULL, 'customer_id', NULL), if(total_orders IS NULL, 'total_orders', NULL),
        if(total_spent IS NULL, 'total_spent', NULL), if(last_order_date IS NULL, 'last_order_date', NULL)
    ]) AS column_name
    FROM int_customer_purchase_history
) WHERE column_name IS NOT NULL
UNION ALL
SELECT 'analytics_orders', 'order_id', customer_id, ordered_at FROM analytics_orders WHERE order_id IS NULL
UNION ALL
SELECT 'analytics_customer_summary', 'customer_id', customer_id, last_order_date
FROM analytics_customer_summary WHERE customer_id IS NULL
