WITH banded AS (
    SELECT
        loaded_at::DATE AS load_date,
        CASE WHEN loaded_at < event_at THEN 'early'
             WHEN loaded_at <= event_at + INTERVAL 1 HOUR THEN 'within_1h'
             WHEN loaded_at <= event_at + INTERVAL 24 HOUR THEN 'within_1d'
             WHEN loaded_at <= event_at + INTERVAL 72 HOUR THEN 'within_3d'
             ELSE 'beyond_3d' END AS delay_band,
        delivery = min(delivery) OVER (PARTITION BY event_id) AS is_first
    FROM valid_deliveries
)
SELECT
    load_date, delay_band, count(*) AS deliveries, count(*) FILTER (is_first) AS first_deliveries,
    count(*) / sum(count(*)) OVER (PARTITION BY load_date) AS share
FROM banded
GROUP BY load_date, delay_band
