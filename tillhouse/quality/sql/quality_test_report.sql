WITH tests (model_name, test_name, column_name, severity) AS (VALUES
    ('stg_events', 'not_null', 'event_at', 'error'),
    ('stg_events', 'valid_time', 'event_at', 'warn'),
    ('stg_events', 'not_negative', 'amounts', 'error'),
    ('int_customer_purchase_history', 'not_null', 'customer_id', 'error'),
    ('int_customer_purchase_history', 'not_null', 'total_orders', 'error'),
    ('int_customer_purchase_history', 'not_null', 'total_spent', 'error'),
    ('int_customer_purchase_history', 'not_null', 'last_order_date', 'error'),
    ('int_customer_purchase_history', 'unique', 'customer_id', 'error'),
    ('analytics_orders', 'not_null', 'order_id', 'error'),
    ('analytics_orders', 'unique', 'order_id', 'error'),
    ('analytics_customer_summary', 'not_null', 'customer_id', 'error'),
    ('analytics_customer_summary', 'unique', 'customer_id', 'error')
), failures AS (
    SELECT model_name, 'not_null' AS test_name, column_name FROM check_not_null
    UNION ALL SELECT model_name, 'unique', column_name FROM check_unique
    UNION ALL SELECT 'stg_events', 'valid_time', 'event_at' FROM check_event_time_valid
    UNION ALL SELECT 'stg_events', 'not_negative', 'amounts' FROM check_amounts_not_negative
), counted AS (
    SELECT tests.*, count(failures.test_name) AS failing_rows
    FROM tests
    LEFT JOIN failures USING (model_name, test_name, column_name)
    GROUP BY ALL
)
SELECT *, if(failing_rows = 0, 'pass', if(severity = 'warn', 'warn', 'fail')) AS status FROM counted
