"""Readers and writers for external data: CSV files, remote tables and Parquet extracts."""
