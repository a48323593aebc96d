SELECT
    d::INTEGER AS order_day_of_week, h::INTEGER AS order_hour, count(ordered_at) AS orders,
    coalesce(sum(o.revenue), 0) AS revenue, avg(o.revenue) AS avg_revenue
FROM (SELECT d, unnest(range(24)) AS h FROM range(7) AS days (d))
LEFT JOIN analytics_orders o ON o.order_day_of_week = d AND o.order_hour = h
GROUP BY d, h
