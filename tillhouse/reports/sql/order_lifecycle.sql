WITH milestones AS (
    SELECT *, list_position(['order_create', 'order_paid', 'order_fulfilled', 'order_cancelled'], event_type) AS place
    FROM stg_events
)
SELECT
    order_id,
    min(event_at) FILTER (place = 1) AS created_at,
    min(event_at) FILTER (place = 2) AS paid_at,
    min(event_at) FILTER (place = 3) AS fulfilled_at,
    min(event_at) FILTER (place = 4) AS cancelled_at,
    first(event_type ORDER BY event_at DESC, place DESC) AS latest_event_type,
    date_diff('second', date_trunc('second', created_at), date_trunc('second', paid_at)) AS seconds_to_pay,
    date_diff('second', date_trunc('second', paid_at), date_trunc('second', fulfilled_at)) AS seconds_to_fulfil
FROM milestones
WHERE order_id IS NOT NULL AND place > 0
GROUP BY order_id
