WITH last_carts AS (
    SELECT event_id, session_id NOT IN (
        SELECT session_id FROM stg_events WHERE event_type IN ('order_create', 'order_paid', 'order_fulfilled')
    ) AS abandoned
    FROM stg_events
    WHERE event_type IN ('cart_add', 'checkout_start', 'cart_abandon')
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY event_at DESC, event_id DESC) = 1
)
SELECT
    product_id, count(DISTINCT event_id) AS carts, count(DISTINCT event_id) FILTER (abandoned) AS abandoned_carts,
    abandoned_carts / carts AS abandonment_rate,
    coalesce(sum(unit_price * quantity) FILTER (abandoned), 0) AS abandoned_value
FROM last_carts
JOIN int_order_items_flattened USING (event_id)
WHERE product_id IS NOT NULL
GROUP BY product_id
