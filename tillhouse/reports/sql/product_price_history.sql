WITH lines AS (
    SELECT *, event_at::DATE AS day
    FROM int_order_items_flattened
    WHERE event_type = 'order_fulfilled' AND product_id IS NOT NULL AND unit_price IS NOT NULL
), days AS (
    SELECT product_id, day, list(DISTINCT unit_price) AS prices FROM lines GROUP BY ALL
), dated AS (
    SELECT *, (
        SELECT max(days.day) FROM days
        WHERE days.product_id = lines.product_id AND days.day < lines.day AND NOT list_contains(prices, unit_price)
    ) AS last_day_without
    FROM lines
)
SELECT
    product_id, unit_price, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS days_with_sales,
    sum(quantity)::BIGINT AS units,
    lag(unit_price) OVER (PARTITION BY product_id ORDER BY min(event_at), unit_price) AS previous_price
FROM dated
GROUP BY product_id, unit_price, last_day_without
