-- The staged events as a full rebuild would have them at each run.
SELECT run, run_at, d.*
FROM valid_deliveries d
JOIN monthly_run_dates ON loaded_at < sees_until
QUALIFY delivery = max(delivery) OVER (PARTITION BY run, event_id)
