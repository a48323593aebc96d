SELECT * FROM customers_before_edits
WHERE customer_id NOT IN (SELECT customer_id FROM customer_requests WHERE http_method = 'DELETE')
