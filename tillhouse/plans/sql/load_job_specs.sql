SELECT
    'customers' AS job_name, 'full_refresh' AS load_mode, 'success' AS status,
    count(*) AS rows_loaded, count(*) AS target_rows
FROM load_customers_full_refresh
UNION ALL
SELECT 'orders', 'incremental', 'success', count(*) FILTER (exported_at >= TIMESTAMP '2026-03-01'), count(*)
FROM load_orders_from_date
UNION ALL
SELECT 'events', 'dedupe', 'success', (
    SELECT count(DISTINCT event_id) FROM valid_deliveries WHERE event_at::DATE = DATE '2026-02-01'
), count(*)
FROM load_events_day_dedupe
