SELECT
    order_id, ordered_at, revenue, tax_amount, shipping_amount,
    revenue + tax_amount + shipping_amount AS total_order_value,
    customer_id, customer_email, customer_first_name || ' ' || customer_last_name AS customer_name,
    customer_first_name, customer_last_name, customer_country, customer_segment, customer_activity_status,
    total_orders AS customer_lifetime_orders, total_spent AS customer_lifetime_value,
    session_id, acquisition_channel, device_type,
    total_orders IS NOT DISTINCT FROM 1 AS is_first_order,
    (ordered_at::DATE - last_order_date::DATE)::INTEGER AS days_since_previous_order,
    ordered_at::DATE AS order_date,
    year(ordered_at)::INTEGER AS order_year,
    month(ordered_at)::INTEGER AS order_month,
    quarter(ordered_at)::INTEGER AS order_quarter,
    dayofweek(ordered_at)::INTEGER AS order_day_of_week,
    hour(ordered_at)::INTEGER AS order_hour
FROM fct_orders
LEFT JOIN dim_customers USING (customer_id)
