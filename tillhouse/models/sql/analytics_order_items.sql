-- The share is rounded as it is written in decimal, so that 1.005 gives 1.01.
SELECT
    line.* EXCLUDE (order_id), order_id, ordered_at,
    revenue AS total_order_revenue, tax_amount AS order_tax, shipping_amount AS order_shipping,
    customer_id, customer_email, customer_name, customer_country, customer_segment, customer_activity_status,
    session_id, acquisition_channel, device_type,
    round((line_item_revenue / nullif(revenue, 0) * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS pct_of_order_revenue,
    is_first_order, order_date, order_year, order_month, order_quarter, order_day_of_week
FROM fct_order_items line
JOIN analytics_orders USING (order_id)
