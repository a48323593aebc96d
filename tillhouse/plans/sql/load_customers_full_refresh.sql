SELECT * FROM source_customers WHERE exported_at >= TIMESTAMP '2026-03-01'
