"""Data tests, freshness checks, raw table audits and cross-table reconciliation."""
