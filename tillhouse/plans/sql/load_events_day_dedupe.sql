SELECT event_id, event_at::DATE AS event_date, event_at, event_type, session_id, customer_id, order_id, total_amount
FROM (
    SELECT 1 AS run, * FROM valid_deliveries WHERE loaded_at < TIMESTAMP '2026-02-01'
    UNION ALL SELECT 2, * FROM valid_deliveries WHERE event_at::DATE = DATE '2026-01-31'
    UNION ALL SELECT 3, * FROM valid_deliveries WHERE event_at::DATE = DATE '2026-02-01'
)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY run DESC, delivery DESC) = 1
