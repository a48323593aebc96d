SELECT 'stg_events' AS table_name, count(*) AS row_count, sum(total_amount) AS amount_sum FROM stg_events
UNION ALL SELECT 'fct_orders', count(*), sum(revenue) FROM fct_orders
UNION ALL SELECT 'fct_order_items', count(*), sum(line_item_revenue) FROM fct_order_items
UNION ALL SELECT 'dim_customers', count(*), sum(total_spent) FROM dim_customers
UNION ALL SELECT 'analytics_orders', count(*), sum(total_order_value) FROM analytics_orders
UNION ALL SELECT 'analytics_order_items', count(*), sum(line_item_revenue) FROM analytics_order_items
UNION ALL SELECT 'analytics_customer_summary', count(*), sum(total_spent) FROM analytics_customer_summary
