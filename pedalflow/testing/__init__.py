"""Helpers for checking query results against DuckDB reference SQL."""
