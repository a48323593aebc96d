-- Each order's latest fulfilment as each run saw it.
WITH with_origin AS (
    SELECT * REPLACE (
        first_value(acquisition_channel IGNORE NULLS) OVER visit AS acquisition_channel,
        first_value(device_type IGNORE NULLS) OVER visit AS device_type
    )
    FROM events_by_run
    WINDOW visit AS (
        PARTITION BY run, session_id ORDER BY event_at, event_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
    )
)
SELECT run, run_at, order_id, struct_pack(
    customer_id, ordered_at := event_at, revenue := total_amount, tax_amount, shipping_amount,
    session_id, acquisition_channel, device_type
) AS fact
FROM with_origin
WHERE event_type = 'order_fulfilled' AND order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run, order_id ORDER BY event_at DESC, event_id DESC) = 1
