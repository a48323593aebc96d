"""Data sources and sinks: landing files, input tables, warehouse tables and scratch storage."""
