WITH fields AS (
    SELECT
        customer_id, event_id, event_at,
        unnest(['customer_email', 'customer_first_name', 'customer_last_name', 'customer_country']) AS column_name,
        unnest([customer_email, customer_first_name, customer_last_name, customer_country]) AS value
    FROM stg_events
    WHERE event_type = 'order_fulfilled'
)
SELECT
    customer_id, event_id, event_at AS changed_at, column_name, lag(value) OVER in_time AS old_value, value AS new_value
FROM fields
WINDOW in_time AS (PARTITION BY customer_id, column_name ORDER BY event_at, event_id)
QUALIFY row_number() OVER in_time > 1 AND old_value IS DISTINCT FROM new_value
