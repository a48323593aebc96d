SELECT
    recency_score, frequency_score, monetary_score, count(*) AS customers,
    sum(c.total_orders)::BIGINT AS total_orders, sum(c.total_spent) AS total_spent, avg(c.total_spent) AS avg_spent,
    count(*) / (SELECT count(*) FROM analytics_customer_summary) AS customer_share
FROM analytics_customer_summary c
GROUP BY recency_score, frequency_score, monetary_score
