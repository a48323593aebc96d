SELECT event_id, session_id, event_at, event_type, customer_id, order_id, total_amount, tax_amount, shipping_amount
FROM stg_events
