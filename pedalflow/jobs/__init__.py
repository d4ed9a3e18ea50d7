"""Ready-to-run jobs over a folder of input tables.

Each job takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<name>.parquet`` and returns the result DataFrame without
running it. Many modules also hold the same result written as DuckDB SQL over
views named like the tables (``*_SQL`` constants); the tests run both and
compare them row for row.
"""
