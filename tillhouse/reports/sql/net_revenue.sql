WITH judged AS (
    SELECT event_at, total_amount, CASE
        WHEN order_id IS NULL THEN 'net'
        WHEN row_number() OVER (PARTITION BY order_id ORDER BY event_at, event_id) > 1 THEN 'repeated'
        WHEN max(event_at) OVER (PARTITION BY order_id) <= cancelled_at THEN 'cancelled'
        ELSE 'net'
    END AS kind
    FROM stg_events
    LEFT JOIN (
        SELECT order_id, max(event_at) AS cancelled_at FROM stg_events WHERE event_type = 'order_cancelled' GROUP BY ALL
    ) USING (order_id)
    WHERE event_type = 'order_fulfilled'
)
SELECT
    date_trunc('month', event_at)::DATE AS month_start,
    count(*) AS fulfilments,
    coalesce(sum(total_amount), 0) AS reported_revenue,
    coalesce(sum(total_amount) FILTER (kind = 'repeated'), 0) AS repeated_revenue,
    coalesce(sum(total_amount) FILTER (kind = 'cancelled'), 0) AS cancelled_revenue,
    coalesce(sum(total_amount) FILTER (kind = 'net'), 0) AS net_revenue
FROM judged
GROUP BY ALL
