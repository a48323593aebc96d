SELECT model_name, column_name, key_value, count(*) AS row_count FROM (
    SELECT 'int_customer_purchase_history' AS model_name, 'customer_id' AS column_name, customer_id AS key_value
    FROM int_customer_purchase_history
    UNION ALL SELECT 'analytics_orders', 'order_id', order_id FROM analytics_orders
    UNION ALL SELECT 'analytics_customer_summary', 'customer_id', customer_id FROM analytics_customer_summary
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
