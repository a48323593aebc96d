SELECT * EXCLUDE (customer_first_name, customer_last_name, customer_country) FROM dim_customers
