SELECT *
FROM (SELECT count(*) AS row_count FROM dim_customers)
LEFT JOIN (SELECT * FROM dim_customers ORDER BY customer_id LIMIT 1) ON true
