SELECT
    customer_id, total_spent, row_number() OVER ranked AS value_rank,
    (1 + 10 * (row_number() OVER ranked - 1) // count(*) OVER ())::INTEGER AS value_decile,
    sum(total_spent) OVER ranked / nullif(sum(total_spent) OVER (), 0) AS cumulative_share
FROM analytics_customer_summary
WINDOW ranked AS (ORDER BY round(total_spent, 2) DESC, customer_id)
