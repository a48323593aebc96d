-- The raw rows that staging accepts; a later delivery has a greater delivery number.
SELECT * EXCLUDE (reason, event_data), row_number() OVER (ORDER BY loaded_at, source_file, file_row_number) AS delivery
FROM judged_raw_rows
WHERE reason IS NULL
