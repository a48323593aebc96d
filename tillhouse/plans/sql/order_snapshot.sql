WITH opened AS (
    SELECT * FROM order_presences
    QUALIFY (fact.ordered_at > max(fact.ordered_at) OVER (
        PARTITION BY order_id, presence ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) IS NOT FALSE
)
SELECT
    order_id, run_at::DATE AS opened_run, fact.*, fact.ordered_at AS valid_from,
    coalesce(lead(fact.ordered_at) OVER (PARTITION BY order_id, presence ORDER BY run), vanished_at) AS valid_to
FROM opened
