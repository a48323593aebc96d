SELECT
    cohort_month, months_since, count(DISTINCT customer_id) AS active_customers, cohort_size,
    count(DISTINCT customer_id) / cohort_size AS retention_rate
FROM (SELECT *, count(DISTINCT customer_id) OVER (PARTITION BY cohort_month) AS cohort_size FROM orders_with_cohort)
GROUP BY cohort_month, months_since, cohort_size
