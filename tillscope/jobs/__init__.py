"""Batch jobs that publish or maintain persisted outputs. Each is safe to rerun after an interruption."""
