WITH RECURSIVE steps (step_number, step_name) AS (VALUES
    (1, 'product_view'), (2, 'cart_add'), (3, 'checkout_start'),
    (4, 'order_create'), (5, 'order_paid'), (6, 'order_fulfilled')
), reached AS (
    SELECT session_id, acquisition_channel, 0 AS step, TIMESTAMP '-infinity' AS reached_at FROM int_session_events
    UNION ALL
    SELECT r.session_id, r.acquisition_channel, step_number, min(event_at)
    FROM reached r
    JOIN steps ON step_number = step + 1
    JOIN stg_events e ON e.session_id = r.session_id AND event_type = step_name AND event_at >= reached_at
    GROUP BY ALL
), counted AS (
    SELECT acquisition_channel, step_number, step_name, count(*) FILTER (step = step_number) AS sessions
    FROM reached
    JOIN steps ON step IN (0, step_number)
    GROUP BY ALL
)
SELECT *, sessions / nullif(lag(sessions) OVER (PARTITION BY acquisition_channel ORDER BY step_number), 0) AS step_rate
FROM counted
