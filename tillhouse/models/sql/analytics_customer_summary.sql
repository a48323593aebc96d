WITH totals AS (
    SELECT
        customer_id, customer_email, customer_first_name || ' ' || customer_last_name AS customer_name,
        customer_first_name, customer_last_name, customer_country,
        count(ordered_at) AS total_orders,
        coalesce(sum(revenue), 0) AS total_spent,
        coalesce(avg(revenue), 0) AS avg_order_value,
        min(ordered_at) AS first_order_date,
        max(ordered_at) AS last_order_date,
        (DATE '2026-03-01' - max(ordered_at)::DATE)::INTEGER AS days_since_last_order,
        (max(ordered_at)::DATE - min(ordered_at)::DATE)::INTEGER AS customer_lifetime_days,
        customer_segment, customer_activity_status
    FROM dim_customers
    LEFT JOIN fct_orders USING (customer_id)
    GROUP BY ALL
)
SELECT
    totals.*,
    category AS favorite_category,
    coalesce(units, 0) AS total_products_purchased,
    coalesce(unique_products, 0) AS unique_products_purchased,
    if(days_since_last_order <= 30, 'High', if(days_since_last_order <= 90, 'Medium', 'Low')) AS recency_score,
    if(total_orders >= 10, 'High', if(total_orders >= 5, 'Medium', 'Low')) AS frequency_score,
    if(round(total_spent, 2) >= 1000, 'High', if(round(total_spent, 2) >= 500, 'Medium', 'Low')) AS monetary_score
FROM totals
LEFT JOIN customer_category_affinity liked ON liked.customer_id = totals.customer_id AND category_rank = 1
