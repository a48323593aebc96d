WITH stated AS (
    SELECT
        run, run_at::DATE AS as_of, date_trunc('month', ordered_at)::DATE AS order_month,
        count(*) AS orders, coalesce(sum(revenue), 0) AS revenue
    FROM order_snapshot_any_change
    JOIN monthly_run_dates ON valid_from <= run_at AND (valid_to IS NULL OR valid_to > run_at)
    GROUP BY ALL
)
SELECT s.* EXCLUDE (run), earlier.orders AS previous_orders, earlier.revenue AS previous_revenue
FROM stated s
LEFT JOIN stated earlier ON earlier.run = s.run - 1 AND earlier.order_month = s.order_month
