SELECT *, CASE WHEN gap_seconds > 86400 THEN 'error' WHEN gap_seconds > 3600 THEN 'warn' ELSE 'pass' END AS status
FROM (
    SELECT
        loaded_at, count(*) AS row_count, count(DISTINCT source_file) AS file_count,
        (epoch_us(loaded_at) - epoch_us(lag(loaded_at) OVER (ORDER BY loaded_at))) // 1000000 AS gap_seconds
    FROM raw_events
    GROUP BY loaded_at
)
