WITH opened AS (
    SELECT * FROM order_presences
    QUALIFY fact IS DISTINCT FROM lag(fact) OVER (PARTITION BY order_id, presence ORDER BY run)
)
SELECT
    order_id, run_at AS valid_from,
    coalesce(lead(run_at) OVER (PARTITION BY order_id, presence ORDER BY run), vanished_at) AS valid_to,
    fact.*
FROM opened
