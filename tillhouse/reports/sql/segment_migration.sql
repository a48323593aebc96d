SELECT
    runs.run_at::DATE AS run_date,
    earlier.customer_segment AS segment_before,
    earlier.customer_activity_status AS status_before,
    later.customer_segment AS segment_after,
    later.customer_activity_status AS status_after,
    count(*) AS customers,
    coalesce(sum(later.total_spent), 0) - coalesce(sum(earlier.total_spent), 0) AS change_in_spend
FROM (SELECT * REPLACE (run + 1 AS run) FROM customers_by_run) earlier
FULL JOIN (FROM customers_by_run WHERE run > 1) later USING (run, customer_id)
JOIN monthly_run_dates runs USING (run)
GROUP BY ALL
