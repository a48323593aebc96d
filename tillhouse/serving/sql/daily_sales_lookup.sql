WITH asked AS (
    SELECT DISTINCT request_id, TRY_CAST(regexp_extract(lookup_key, '^\d{4}-\d\d-\d\d$') AS DATE) AS order_date
    FROM lookup_requests
    WHERE endpoint = 'sales'
)
SELECT
    request_id, order_date,
    if(order_date IS NULL, 'bad_date', if(total_orders IS NULL, 'not_found', 'ok')) AS status,
    total_revenue, total_orders, avg_order_value, top_channel
FROM asked
LEFT JOIN daily_sales USING (order_date)
