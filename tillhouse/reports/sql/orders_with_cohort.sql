SELECT
    *,
    date_trunc('month', first_value(ordered_at) OVER in_time)::DATE AS cohort_month,
    first_value(acquisition_channel) OVER in_time AS first_channel,
    date_diff('month', first_value(ordered_at) OVER in_time, ordered_at)::INTEGER AS months_since
FROM fct_orders
WINDOW in_time AS (PARTITION BY customer_id ORDER BY ordered_at, acquisition_channel NULLS LAST)
