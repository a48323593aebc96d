WITH periods AS (
    SELECT
        grain, date_trunc(grain, order_date)::DATE AS period_start, count(*) AS orders,
        count(DISTINCT customer_id) AS customers, coalesce(sum(revenue), 0) AS revenue
    FROM (SELECT *, unnest(['day', 'month', 'quarter']) AS grain FROM analytics_orders)
    GROUP BY ALL
)
SELECT
    p.*, earlier.revenue AS previous_revenue,
    sum(p.revenue) OVER (PARTITION BY p.grain, year(p.period_start) ORDER BY p.period_start) AS year_to_date_revenue
FROM periods p
LEFT JOIN periods earlier
    ON earlier.grain = p.grain AND earlier.period_start = p.period_start - ('1 ' || p.grain)::INTERVAL
