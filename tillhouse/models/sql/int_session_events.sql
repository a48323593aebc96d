SELECT
    session_id,
    min(event_at) AS session_start,
    max(event_at) AS session_end,
    date_diff('second', date_trunc('second', min(event_at)), date_trunc('second', max(event_at)))
        AS session_duration_seconds,
    count(DISTINCT event_id) AS total_events,
    CAST(bool_or(event_type IS NOT DISTINCT FROM 'order_fulfilled') AS INTEGER) AS _is_order_fulfilled,
    any_value(customer_id ORDER BY event_at, event_id) AS customer_id,
    any_value(customer_country ORDER BY event_at, event_id) AS customer_country,
    any_value(acquisition_channel ORDER BY event_at, event_id) AS acquisition_channel,
    any_value(device_type ORDER BY event_at, event_id) AS device_type,
    any_value(order_id ORDER BY event_at, event_id) AS order_id,
    any_value(total_amount ORDER BY event_at, event_id) AS total_amount
FROM stg_events
GROUP BY session_id
