SELECT
    *,
    if(starts_with(table_name, 'analytics_'), DATE '2026-03-15', DATE '2026-03-01') AS built_on,
    CASE table_name
        WHEN 'dim_customers' THEN (SELECT count(*) FROM dim_customers WHERE customer_activity_status = 'Active')
        WHEN 'analytics_orders' THEN (SELECT count(*) FROM analytics_orders WHERE customer_activity_status = 'Active')
        WHEN 'analytics_order_items'
            THEN (SELECT count(*) FROM analytics_order_items WHERE customer_activity_status = 'Active')
        WHEN 'analytics_customer_summary'
            THEN (SELECT count(*) FROM analytics_customer_summary WHERE customer_activity_status = 'Active')
    END AS active_rows,
    CASE table_name WHEN 'analytics_customer_summary'
        THEN (SELECT count(*) FROM analytics_customer_summary WHERE DATE '2026-03-15' - last_order_date::DATE <= 30)
    END AS recent_rows
FROM full_rebuild
