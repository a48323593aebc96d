SELECT event_type, count(*) AS row_count FROM judged_raw_rows GROUP BY event_type
