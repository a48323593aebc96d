SELECT * EXCLUDE (customer_id, customer_country, order_id, total_amount) FROM int_session_events
