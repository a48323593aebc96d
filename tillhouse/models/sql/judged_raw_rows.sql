-- Every raw row with its typed fields and the reason why it is invalid, if any.
-- DuckDB takes NaN, Infinity and trailing commas for JSON, so these are looked for outside the strings.
WITH objects AS (
    SELECT *, CASE
        WHEN NOT json_valid(event_data) THEN NULL
        WHEN regexp_matches(regexp_replace(event_data, '"(\\.|[^"\\])*"', '""', 'g'), '(?i)nan|inf|,\s*[}\]]') THEN NULL
        WHEN json_type(event_data) = 'OBJECT' THEN event_data
    END AS doc
    FROM raw_events
), texts AS (
    SELECT *, json_extract_string(doc, [
        '$.event_id', '$.session_id', '$.event_timestamp', '$.event_type',
        '$.customer.customer_id', '$.customer.email', '$.customer.first_name', '$.customer.last_name',
        '$.customer.country', '$.order.order_id', '$.order.status', '$.order.currency',
        '$.order.total_amount', '$.order.tax', '$.order.shipping', '$.session.channel', '$.session.device'
    ]) AS t,
    json_type(doc, ['$.order.total_amount', '$.order.tax', '$.order.shipping']) AS amount_types
    FROM objects
), numbers AS (
    SELECT *, [
        CASE WHEN amount_types[i] IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                  OR regexp_full_match(t[12 + i], '[+-]?\d+(\.\d+)?')
             THEN TRY_CAST(t[12 + i] AS DOUBLE) END
        FOR i IN [1, 2, 3]
    ] AS amounts
    FROM texts
), typed AS (
    SELECT
        t[1] AS event_id, t[2] AS session_id,
        TRY_CAST(regexp_extract(
            t[3], '^(\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)(Z|[+-]\d\d(:?\d\d)?)?$', 1
        )[:26] AS TIMESTAMP) AS event_at,
        t[4] AS event_type, t[5] AS customer_id, t[6] AS customer_email, t[7] AS customer_first_name,
        t[8] AS customer_last_name, t[9] AS customer_country, t[10] AS order_id, t[11] AS order_status,
        t[12] AS currency, amounts[1] AS total_amount, amounts[2] AS tax_amount, amounts[3] AS shipping_amount,
        t[16] AS acquisition_channel, t[17] AS device_type,
        nullif(CAST(json_extract(doc, '$.order.items') AS VARCHAR), 'null') AS order_items_array,
        source_file, file_row_number, loaded_at, event_data,
        doc IS NULL AS no_object, list_count(amounts) < list_count(t[13:15]) AS unreadable
    FROM numbers
)
SELECT * EXCLUDE (no_object, unreadable), CASE
    WHEN no_object THEN 'not_an_object'
    WHEN event_id IS NULL THEN 'no_event_id'
    WHEN session_id IS NULL THEN 'no_session_id'
    WHEN event_at IS NULL THEN 'no_event_at'
    WHEN customer_id IS NULL THEN 'no_customer_id'
    WHEN unreadable THEN 'bad_amount'
END AS reason
FROM typed
