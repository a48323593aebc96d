WITH objects AS (
    SELECT loaded_at, if(reason = 'not_an_object', '{}', event_data)::JSON AS doc FROM judged_raw_rows
), top_level AS (
    SELECT loaded_at, NULL::VARCHAR AS parent_name, unnest(map_entries(doc::MAP(VARCHAR, JSON))) AS field FROM objects
), nested AS (
    SELECT loaded_at, field.key, unnest(map_entries(TRY_CAST(field.value AS MAP(VARCHAR, JSON))))
    FROM top_level
    WHERE json_type(field.value) = 'OBJECT'
)
SELECT
    parent_name,
    field.key AS field_name,
    CASE coalesce(json_type(field.value), 'NULL')
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
        WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number'
    END AS json_type,
    count(*) AS row_count,
    min(loaded_at) AS first_loaded_at,
    max(loaded_at) AS last_loaded_at
FROM (SELECT * FROM top_level UNION ALL SELECT * FROM nested)
GROUP BY ALL
