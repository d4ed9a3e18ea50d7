"""From published files to the stored network report, in one run.

The station document and the monthly trip files from the resume month on are
fetched first, all of them or none: skipping a month would move the load
position past it. Only then are stations loaded, then rides, and last the
report is stored. Whatever fails, the stored report stays as it was.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.functions.calendar import MONTH_PATTERN, period_calendar, period_manifest
from pedalflow.plans.network_report import report_table
from pedalflow.plans.nightly import NightlyRun, nightly_refresh
from pedalflow.plans.ride_load import table_load_position
from pedalflow.sinks.tables import ensure_ride_table
from pedalflow.sinks.versions import current_version, new_version
from pedalflow.sources.feeds import land_feeds, landed_stations, landed_trips


class PublishedRun(NamedTuple):
    run: NightlyRun
    manifest: DataFrame  # url, month, lines of every file that landed
    report: DataFrame  # the stored report


def published_files(spark: SparkSession, trip_template: str, station_url: str, first_month: str, last_month: str | None = None) -> DataFrame:
    """The files to fetch, as ``url, kind, month``: the station document and a trip file for each month.

    Months are written yyyy/MM, and the template has ``%s`` in their place; without ``last_month`` they run up to today.
    """
    request = [(1, first_month, last_month, MONTH_PATTERN, 1, "months", trip_template)]
    kind = "request_id int, range_from string, range_until string, pattern string, step int, unit string, url_template string"
    months = period_manifest(period_calendar(spark.createDataFrame(request, kind), keep=("url_template",)))
    trips = months.select("url", F.lit("trips").alias("kind"), F.date_format("period", MONTH_PATTERN).alias("month"))
    return trips.unionByName(spark.createDataFrame([(station_url, "stations", None)], "url string, kind string, month string"))


def stored_report(spark: SparkSession, root: str) -> DataFrame | None:
    """The report in force, or None before the first run."""
    version = current_version(spark, root, "report")
    return spark.read.parquet(f"{version}/report") if version else None


def refresh_from_published_files(spark: SparkSession, files: DataFrame, station_table: str, ride_table: str, report_root: str, landing: str) -> PublishedRun:
    """Fetch ``files`` (see published_files()), load stations and rides, and store the report.

    ``landing`` is a folder that doesn't exist yet; downloads and the staged
    stations go there. Trip files from before the resume month aren't fetched.
    A second run over the same files adds no row and keeps the stored report.
    """
    ensure_ride_table(spark, ride_table)
    _, resume, _ = table_load_position(spark, ride_table)
    landed = land_feeds(files.where((F.col("kind") == "stations") | (F.col("month") >= resume)), f"{landing}/files")
    run = nightly_refresh(spark, landed_stations(landed), landed_trips(landed), station_table, ride_table, f"{landing}/stations_csv")
    changed = not (run.rides.appended.isEmpty() and run.stations.appended.isEmpty())
    if changed or stored_report(spark, report_root) is None:
        report_table(run.report).coalesce(1).write.parquet(f"{new_version(spark, report_root)}/report")
    return PublishedRun(run, landed.where("line is null").select("url", "month", "lines"), stored_report(spark, report_root))
