"""Batch jobs for file ingestion, table builds and merges, and run logging."""
