WITH first_run AS (
    SELECT *, TIMESTAMP '2026-01-01' AS updated_at FROM valid_deliveries WHERE loaded_at < TIMESTAMP '2026-01-01'
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY delivery DESC) = 1
), second_run AS (
    SELECT * FROM (
        SELECT * FROM first_run
        UNION ALL
        SELECT *, TIMESTAMP '2026-02-01' FROM valid_deliveries
        WHERE loaded_at < TIMESTAMP '2026-02-01'
          AND event_at > (SELECT coalesce(max(event_at), TIMESTAMP '1970-01-01') FROM first_run) - INTERVAL 72 HOUR
    )
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated_at DESC, delivery DESC) = 1
)
SELECT event_id, session_id, event_at, event_type, customer_id, order_id, total_amount, updated_at FROM (
    SELECT * FROM second_run
    UNION ALL
    SELECT *, TIMESTAMP '2026-03-01' FROM valid_deliveries
    WHERE event_at > (SELECT coalesce(max(event_at), TIMESTAMP '1970-01-01') FROM second_run) - INTERVAL 72 HOUR
)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated_at DESC, delivery DESC) = 1
