SELECT
    request_id, lookup_key AS order_id, o.order_id IS NOT NULL AS found,
    customer_id, order_date, total_order_value, acquisition_channel
FROM lookup_requests
LEFT JOIN analytics_orders o ON o.order_id = lookup_key
WHERE endpoint = 'orders'
QUALIFY row_number() OVER (
    PARTITION BY request_id
    ORDER BY ordered_at DESC, total_order_value DESC NULLS LAST, customer_id DESC, acquisition_channel DESC NULLS LAST
) = 1
