SELECT
    acquisition_channel, device_type, count(*) AS sessions, sum(_is_order_fulfilled)::BIGINT AS converted_sessions,
    sum(_is_order_fulfilled) / count(*) AS conversion_rate, avg(session_duration_seconds) AS avg_duration_seconds,
    avg(total_events) AS avg_events
FROM int_session_events
GROUP BY ALL
