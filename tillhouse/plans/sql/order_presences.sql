-- Orders by run, numbered by each unbroken presence in the source, with the run that ends it.
WITH numbered AS (
    SELECT *, run - row_number() OVER (PARTITION BY order_id ORDER BY run) AS presence FROM orders_by_run
), spans AS (
    SELECT *, max(run) OVER (PARTITION BY order_id, presence) AS last_run FROM numbered
)
SELECT spans.*, next_run.run_at AS vanished_at
FROM spans
LEFT JOIN monthly_run_dates next_run ON next_run.run = last_run + 1
