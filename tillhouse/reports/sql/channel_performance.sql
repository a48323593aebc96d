SELECT
    s.acquisition_channel, sessions, count(o.customer_id) AS orders, count(DISTINCT o.customer_id) AS customers,
    coalesce(sum(o.revenue), 0) AS revenue, avg(o.revenue) AS avg_revenue,
    coalesce(sum(o.revenue), 0) / sessions AS revenue_per_session
FROM (SELECT acquisition_channel, count(*) AS sessions FROM int_session_events GROUP BY ALL) s
LEFT JOIN analytics_orders o ON o.acquisition_channel IS NOT DISTINCT FROM s.acquisition_channel
GROUP BY s.acquisition_channel, sessions
