WITH sized AS (
    SELECT *, count(DISTINCT customer_id) OVER (PARTITION BY cohort_month, first_channel) AS cohort_size
    FROM orders_with_cohort
), months AS (
    SELECT cohort_month, first_channel, months_since, cohort_size, coalesce(sum(revenue), 0) AS revenue
    FROM sized
    GROUP BY ALL
)
SELECT *, sum(revenue) OVER so_far AS cumulative_revenue, sum(revenue) OVER so_far / cohort_size AS value_per_customer
FROM months
WINDOW so_far AS (PARTITION BY cohort_month, first_channel ORDER BY months_since)
