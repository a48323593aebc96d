WITH with_campaign AS (
    SELECT event_id, session_id, event_at, event_type, total_amount, event_data ->> '$.session.campaign' AS named
    FROM valid_deliveries
    JOIN raw_events USING (source_file, file_row_number)
    QUALIFY delivery = max(delivery) OVER (PARTITION BY event_id)
), credited AS (
    SELECT *, first_value(named IGNORE NULLS) OVER (
        PARTITION BY session_id ORDER BY event_at, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
    ) AS campaign
    FROM with_campaign
)
SELECT
    campaign,
    count(DISTINCT session_id) AS sessions,
    count(DISTINCT session_id) FILTER (event_type = 'order_fulfilled') AS converted_sessions,
    count(*) FILTER (event_type = 'order_fulfilled') AS orders,
    coalesce(sum(total_amount) FILTER (event_type = 'order_fulfilled'), 0) AS revenue,
    converted_sessions / sessions AS conversion_rate,
    revenue / sessions AS revenue_per_session
FROM credited
WHERE campaign IS NOT NULL
GROUP BY campaign
