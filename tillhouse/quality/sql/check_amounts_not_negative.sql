SELECT event_id, event_type, order_id, total_amount, tax_amount, shipping_amount
FROM stg_events
WHERE least(total_amount, tax_amount, shipping_amount) < 0
