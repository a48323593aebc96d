-- Steps through each customer's requests one at a time.
WITH RECURSIVE steps AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY requested_at, request_id) AS step
    FROM (SELECT DISTINCT * FROM customer_requests)
), states AS (
    SELECT
        customer_id, 0::BIGINT AS step, c.customer_id IS NOT NULL AS present,
        [customer_name, customer_email, customer_country] AS editable, true AS never_deleted
    FROM customers_before_edits c
    FULL JOIN (SELECT DISTINCT customer_id FROM steps) USING (customer_id)
    UNION ALL
    SELECT
        s.customer_id, r.step,
        CASE http_method WHEN 'POST' THEN true WHEN 'DELETE' THEN false ELSE present END,
        CASE WHEN http_method = if(present, 'PUT', 'POST')
             THEN [r.customer_name, r.customer_email, r.customer_country] ELSE editable END,
        never_deleted AND http_method <> 'DELETE'
    FROM states s
    JOIN steps r ON r.customer_id = s.customer_id AND r.step = s.step + 1
)
SELECT
    s.customer_id, editable[1] AS customer_name, editable[2] AS customer_email, editable[3] AS customer_country,
    customer_first_name, total_orders, total_spent
FROM states s
LEFT JOIN customers_before_edits c ON c.customer_id = s.customer_id AND never_deleted
QUALIFY step = max(step) OVER (PARTITION BY s.customer_id) AND present
