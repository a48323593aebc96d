SELECT
    event_id, if(k.event_id IS NULL, 'missing', 'outdated') AS loss, f.event_at, f.event_type, f.total_amount,
    k.event_at AS kept_event_at, k.event_type AS kept_event_type, k.total_amount AS kept_total_amount
FROM stg_events f
LEFT JOIN stg_events_incremental k USING (event_id)
WHERE (f.event_at, f.event_type, f.order_id, f.total_amount)
    IS DISTINCT FROM (k.event_at, k.event_type, k.order_id, k.total_amount)
