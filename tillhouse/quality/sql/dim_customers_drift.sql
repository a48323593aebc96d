SELECT * FROM (
    SELECT
        customer_id,
        CASE WHEN k.customer_id IS NULL THEN 'missing'
             WHEN f.customer_id IS NULL THEN 'extra'
             WHEN (f.total_orders, f.last_order_date, round(f.total_spent, 2))
                 IS DISTINCT FROM (k.total_orders, k.last_order_date, round(k.total_spent, 2)) THEN 'totals'
             WHEN f.customer_activity_status <> k.customer_activity_status THEN 'status' END AS drift,
        f.total_orders AS full_orders, k.total_orders AS kept_orders,
        f.total_spent AS full_spent, k.total_spent AS kept_spent,
        f.customer_activity_status AS full_status, k.customer_activity_status AS kept_status
    FROM dim_customers f
    FULL JOIN dim_customers_incremental k USING (customer_id)
)
WHERE drift IS NOT NULL
