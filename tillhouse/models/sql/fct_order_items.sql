SELECT * EXCLUDE (event_id, customer_id, event_at, event_type), unit_price * quantity AS line_item_revenue
FROM int_order_items_flattened
WHERE event_type = 'order_fulfilled'
