"""Readers and writers: invoice exports, Parquet tables, and the published CSV and JSON."""
