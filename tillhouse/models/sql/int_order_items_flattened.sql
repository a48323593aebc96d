WITH elements AS (
    SELECT *, unnest(json_extract(order_items_array, '$[*]')) AS item FROM stg_events
), numbers AS (
    SELECT *, [
        CASE WHEN json_type(item, path) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                  OR regexp_full_match(json_extract_string(item, path), '[+-]?\d+(\.\d+)?')
             THEN TRY_CAST(json_extract_string(item, path) AS DOUBLE) END
        FOR path IN ['$.product.price', '$.quantity']
    ] AS n
    FROM elements
)
SELECT
    event_id, order_id, customer_id, event_at, event_type,
    json_extract_string(item, '$.product.id') AS product_id,
    json_extract_string(item, '$.product.name') AS product_name,
    json_extract_string(item, '$.product.category') AS category,
    n[1] AS unit_price,
    TRY_CAST(round(n[2]) AS BIGINT) AS quantity
FROM numbers
