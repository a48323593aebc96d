SELECT * FROM (
    SELECT
        event_id, e.order_id,
        CASE WHEN total_amount IS NULL THEN 'no_total'
             WHEN count(line.event_id) = 0 THEN 'no_lines'
             WHEN bool_or(unit_price IS NULL OR quantity IS NULL) THEN 'incomplete_line'
             WHEN abs(total_amount - sum(unit_price * quantity)) > 0.005 THEN 'mismatch' END AS issue,
        total_amount, sum(unit_price * quantity) AS lines_total, count(line.event_id) AS line_count
    FROM stg_events e
    LEFT JOIN int_order_items_flattened line USING (event_id)
    WHERE e.event_type = 'order_fulfilled'
    GROUP BY event_id, e.order_id, total_amount
)
WHERE issue IS NOT NULL
