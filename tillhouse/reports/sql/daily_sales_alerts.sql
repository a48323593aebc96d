WITH sold AS (
    SELECT order_date, coalesce(round(total_revenue, 2), 0)::DECIMAL(30, 2) AS amount FROM daily_sales
), calendar AS (
    SELECT unnest(range(min(order_date), DATE '2026-03-01', INTERVAL 1 DAY))::DATE AS order_date FROM sold
), compared AS (
    SELECT order_date, coalesce(amount, 0) AS own, sum(amount) OVER weeks AS earlier, count(amount) OVER weeks AS days
    FROM calendar
    LEFT JOIN sold USING (order_date)
    WINDOW weeks AS (ORDER BY order_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT
    order_date, own::DOUBLE AS revenue, earlier::DOUBLE / 28 AS baseline,
    CASE WHEN own * 14 > earlier THEN 'high' WHEN own * 56 < earlier THEN 'low' ELSE 'normal' END AS alert
FROM compared
WHERE days >= 7
