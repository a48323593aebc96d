SELECT * EXCLUDE (run, run_at) FROM customers_by_run WHERE run = 3
