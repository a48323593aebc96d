WITH landed AS (
    SELECT
        *,
        try_strptime(regexp_extract(source_file, '^raw-events/(\d{4}/\d\d/\d\d)/', 1), '%Y/%m/%d')::DATE AS folder_date,
        source_file NOT IN (SELECT source_file FROM raw_events) AS is_new
    FROM landing_files
)
SELECT
    folder_date,
    count(*) AS file_count,
    count(*) FILTER (is_new) AS new_file_count,
    coalesce(sum(octet_length(gzip_bytes)) FILTER (is_new), 0)::BIGINT AS new_bytes,
    max(modified_at) AS last_modified_at,
    bool_or(is_new) AS has_new_files
FROM landed
GROUP BY folder_date
