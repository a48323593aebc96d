"""Batch processing of read and write requests from other services."""
