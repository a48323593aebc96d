"""Structured Streaming jobs that update tables in micro-batches, with exactly-once results across restarts."""
