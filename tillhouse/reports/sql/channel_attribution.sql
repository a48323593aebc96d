WITH touches AS (
    SELECT e.customer_id, session_id, s.acquisition_channel, min(event_at) AS touched_at
    FROM stg_events e
    JOIN int_session_events s USING (session_id)
    GROUP BY ALL
), credits AS (
    SELECT
        t.acquisition_channel, revenue,
        row_number() OVER (PARTITION BY sale ORDER BY touched_at, t.session_id) AS place,
        count(*) OVER (PARTITION BY sale) AS places
    FROM (SELECT *, row_number() OVER () AS sale FROM fct_orders WHERE revenue IS NOT NULL) o
    LEFT JOIN touches t
        ON t.customer_id = o.customer_id AND touched_at BETWEEN ordered_at - INTERVAL 720 HOUR AND ordered_at
)
SELECT
    acquisition_channel,
    sum(if(place = 1, revenue, 0)) AS first_touch_revenue,
    sum(if(place = places, revenue, 0)) AS last_touch_revenue,
    sum(revenue / places) AS linear_revenue
FROM credits
GROUP BY acquisition_channel
