WITH checks AS (
    SELECT checked_at, (SELECT max(loaded_at) FROM raw_events WHERE loaded_at <= checked_at) AS last_loaded_at
    FROM generate_series(TIMESTAMP '2026-02-01', TIMESTAMP '2026-03-03', INTERVAL 1 HOUR) AS hours (checked_at)
), aged AS (
    SELECT *, (epoch_us(checked_at) - epoch_us(last_loaded_at)) // 1000000 AS age_seconds FROM checks
)
SELECT *, CASE WHEN age_seconds <= 3600 THEN 'pass' WHEN age_seconds <= 86400 THEN 'warn' ELSE 'error' END AS status
FROM aged
