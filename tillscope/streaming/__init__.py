"""Structured Streaming jobs that update tables from a live feed with exactly-once semantics."""
