SELECT
    event_id,
    count(*) AS deliveries,
    count(DISTINCT source_file) AS files,
    count(DISTINCT (event_at, event_type, order_id, total_amount, tax_amount, shipping_amount)) AS versions,
    min(loaded_at) AS first_loaded_at,
    max(loaded_at) AS last_loaded_at
FROM valid_deliveries
GROUP BY event_id
HAVING count(*) > 1
