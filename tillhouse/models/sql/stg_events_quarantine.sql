SELECT source_file, file_row_number, loaded_at, event_data, reason FROM judged_raw_rows WHERE reason IS NOT NULL
