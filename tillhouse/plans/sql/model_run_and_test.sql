WITH sizes AS (
    SELECT table_name AS model_name, row_count FROM full_rebuild
    UNION ALL SELECT 'int_session_events', count(*) FROM int_session_events
    UNION ALL SELECT 'int_customer_purchase_history', count(*) FROM int_customer_purchase_history
    UNION ALL SELECT 'int_order_items_flattened', count(*) FROM int_order_items_flattened
)
SELECT
    model_name, row_count,
    count(status)::INTEGER AS tests_run,
    (count(*) FILTER (status = 'warn'))::INTEGER AS tests_warned,
    (count(*) FILTER (status = 'fail'))::INTEGER AS tests_failed
FROM sizes
LEFT JOIN quality_test_report USING (model_name)
GROUP BY ALL
