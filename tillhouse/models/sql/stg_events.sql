SELECT * EXCLUDE (source_file, file_row_number, loaded_at, delivery)
FROM valid_deliveries
QUALIFY delivery = max(delivery) OVER (PARTITION BY event_id)
