-- The replayed runs, and the load time up to which each sees raw rows.
SELECT * FROM (VALUES
    (1, TIMESTAMP '2026-01-01', TIMESTAMP '2026-01-01'),
    (2, TIMESTAMP '2026-02-01', TIMESTAMP '2026-02-01'),
    (3, TIMESTAMP '2026-03-01', TIMESTAMP 'infinity')
) AS dates (run, run_at, sees_until)
