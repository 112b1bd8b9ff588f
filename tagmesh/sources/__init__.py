"""Readers and writers: Parquet tables, JSON-lines archives, record streams, feeds."""
