WITH first_run AS (
    SELECT * FROM events_by_run WHERE run = 1
), second_run AS (
    SELECT 2 AS run, d.*, try(json_extract_string(r.event_data, '$.session.campaign')) AS campaign
    FROM valid_deliveries d
    JOIN raw_events r USING (source_file, file_row_number)
    WHERE event_at > (SELECT coalesce(max(event_at), TIMESTAMP '1970-01-01') FROM first_run) - INTERVAL 72 HOUR
)
SELECT event_id, event_at, event_type, acquisition_channel, campaign
FROM (SELECT * FROM first_run UNION ALL BY NAME SELECT * FROM second_run)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY run DESC, delivery DESC) = 1
