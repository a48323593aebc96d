SELECT c.* REPLACE (
    if(request_id IS NULL, c.customer_name, r.customer_name) AS customer_name,
    if(request_id IS NULL, c.customer_email, r.customer_email) AS customer_email,
    if(request_id IS NULL, c.customer_country, r.customer_country) AS customer_country
)
FROM customers_before_edits c
LEFT JOIN customer_requests r ON r.customer_id = c.customer_id AND http_method = 'PUT'
QUALIFY row_number() OVER (PARTITION BY c.customer_id ORDER BY requested_at DESC, request_id DESC) = 1
