SELECT * FROM source_orders
WHERE (exported_at >= TIMESTAMP '2026-03-01') = coalesce(order_date >= DATE '2026-01-15', false)
