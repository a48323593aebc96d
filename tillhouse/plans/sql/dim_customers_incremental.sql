-- A customer has a fulfilment after the mark exactly if their last one is after it.
WITH second_run AS (
    SELECT * FROM customers_by_run
    WHERE run = 1 OR run = 2 AND last_order_date > (
        SELECT coalesce(max(last_order_date), TIMESTAMP '1970-01-01') FROM customers_by_run WHERE run = 1
    )
    QUALIFY run = max(run) OVER (PARTITION BY customer_id)
)
SELECT * EXCLUDE (run, run_at), run_at AS updated_at FROM (
    SELECT * FROM second_run
    UNION ALL
    SELECT * FROM customers_by_run
    WHERE run = 3 AND last_order_date > (SELECT coalesce(max(last_order_date), TIMESTAMP '1970-01-01') FROM second_run)
)
QUALIFY run = max(run) OVER (PARTITION BY customer_id)
