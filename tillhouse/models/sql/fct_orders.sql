SELECT
    e.order_id, e.customer_id, e.event_at AS ordered_at, e.total_amount AS revenue, e.tax_amount,
    e.shipping_amount, session_id, visit.acquisition_channel, visit.device_type
FROM stg_events e
JOIN int_session_events visit USING (session_id)
WHERE e.event_type = 'order_fulfilled'
