"""The nightly run: stations first, then rides, then the network report.

Rides are checked against the station table *after* the station load, so a
station that opened today registers its rides today. If the station load
fails, no rides are loaded: the rides would otherwise be checked against an
incomplete station table.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from pedalflow.plans.network_report import NetworkReport, network_report
from pedalflow.plans.ride_load import RideLoad, load_rides
from pedalflow.plans.station_load import StationLoad, load_stations
from pedalflow.sinks.tables import read_rides, read_stations


class NightlyRun(NamedTuple):
    stations: StationLoad
    rides: RideLoad
    report: NetworkReport


def nightly_refresh(
    spark: SparkSession,
    station_feed: DataFrame,
    trip_feed: DataFrame,
    station_table: str,
    ride_table: str,
    staging: str,
) -> NightlyRun:
    """Load new stations, then new rides against the enlarged station table."""
    stations = load_stations(spark, station_feed, station_table, staging)
    rides = load_rides(spark, trip_feed, read_stations(spark, station_table), ride_table)
    report = network_report(read_stations(spark, station_table), read_rides(spark, ride_table))
    return NightlyRun(stations, rides, report)
