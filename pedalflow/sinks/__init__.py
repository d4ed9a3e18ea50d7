"""Sinks: CSV staging files and the stored Parquet tables."""
