SELECT source_file, octet_length(gzip_bytes) AS size_bytes, date_trunc('second', modified_at) AS modified_at
FROM landing_files
