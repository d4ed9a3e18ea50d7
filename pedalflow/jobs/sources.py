"""Jobs that stage files or reach out to feed URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalflow.functions.calendar import period_calendar, period_manifest
from pedalflow.jobs.common import period_requests, ride_store
from pedalflow.schemas import RIDE_COLUMNS, RIDE_TABLE_SCHEMA
from pedalflow.sinks.csv import read_staged_csv, write_period_csv
from pedalflow.sources.feeds import fetch_feeds as _fetch
from pedalflow.tables import scratch_path


def write_rides_csv_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage stored rides as CSV, one folder per yyyyMM start month, and read them back."""
    rides = ride_store(spark, tables_dir).select(*RIDE_COLUMNS, F.date_format("start_date", "yyyyMM").alias("period"))
    path = scratch_path(spark, "rides_csv")
    write_period_csv(rides, path, "period")
    # The folder label is read back as text, not inferred as a number.
    schema = T.StructType([RIDE_TABLE_SCHEMA[c] for c in RIDE_COLUMNS] + [T.StructField("period", T.StringType())])
    return read_staged_csv(spark, path, schema)


def fetch_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check and download every monthly file named by the period requests."""
    manifest = period_manifest(period_calendar(period_requests(spark, tables_dir), keep=("url_template",)))
    return _fetch(manifest, partitions=8).select("url", "ok", "status", "error", "bytes")


WRITE_RIDES_CSV_BY_MONTH_SQL = """
SELECT started_at, start_station_id, ended_at, end_station_id, duration, start_date, start_date_epoch,
       strftime(start_date, '%Y%m') AS period
FROM ride_store
"""
