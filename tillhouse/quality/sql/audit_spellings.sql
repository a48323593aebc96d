WITH labels AS (
    SELECT 'event_type' AS column_name, event_type AS spelling FROM stg_events
    UNION ALL SELECT 'acquisition_channel', acquisition_channel FROM stg_events
    UNION ALL SELECT 'device_type', device_type FROM stg_events
    UNION ALL SELECT 'customer_country', customer_country FROM stg_events
), counts AS (
    SELECT
        column_name, spelling, count(*) AS events,
        translate(trim(spelling, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain
    FROM labels
    GROUP BY ALL
)
SELECT column_name, stray.spelling, stray.events, usual.spelling AS usual_spelling, usual.events AS usual_events
FROM counts stray
JOIN (
    SELECT * FROM counts QUALIFY row_number() OVER (PARTITION BY column_name, plain ORDER BY events DESC, spelling) = 1
) usual USING (column_name, plain)
WHERE stray.spelling != usual.spelling
