SELECT event_id, event_type, event_at, if(event_at > TIMESTAMP '2026-03-01', 'future', 'too_old') AS reason
FROM stg_events
WHERE event_at NOT BETWEEN TIMESTAMP '2025-01-01' AND TIMESTAMP '2026-03-01'
