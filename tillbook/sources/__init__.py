"""Readers and writers for raw exports, typed CSV files and partitioned Parquet tables."""
