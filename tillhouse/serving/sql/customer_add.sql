SELECT * FROM customers_before_edits
UNION ALL BY NAME
SELECT customer_id, customer_name, customer_email, customer_country
FROM customer_requests
WHERE http_method = 'POST' AND customer_id NOT IN (SELECT customer_id FROM customers_before_edits)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY requested_at, request_id) = 1
