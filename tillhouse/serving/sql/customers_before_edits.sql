SELECT customer_id, customer_name, customer_email, customer_country, customer_first_name, total_orders, total_spent
FROM analytics_customer_summary
