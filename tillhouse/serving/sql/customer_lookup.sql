SELECT DISTINCT
    request_id, lookup_key AS customer_id, c.customer_id IS NOT NULL AS found, customer_name, customer_email,
    customer_country, total_orders, total_spent, last_order_date, avg_order_value
FROM lookup_requests
LEFT JOIN analytics_customer_summary c ON c.customer_id = lookup_key
WHERE endpoint = 'customers'
