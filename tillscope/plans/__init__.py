"""Predefined queries: functions that take (spark, data_dir) and read the shop's Parquet tables.

Queries that write output use a scratch directory and return the written data. Use
`tillscope.jobs` and `tillscope.streaming` to write to your own output directory.

Where a query can be expressed in SQL, the accompanying `<QUERY>_SQL` constant holds a DuckDB
reference implementation, written for clarity rather than scalability. The tests compare the two.
"""
