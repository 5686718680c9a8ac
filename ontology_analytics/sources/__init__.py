"""Readers: parquet tables, CSV files and query tuples."""
