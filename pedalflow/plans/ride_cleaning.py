"""Cleaning the stored ride table of rides that were loaded more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.schemas import RIDE_COLUMNS
from pedalflow.sinks.tables import write_rides_table
from pedalflow.sinks.versions import new_version


def first_of_each(rides: DataFrame) -> DataFrame:
    """Each ride once, under its least ``rides_id``; null equals null."""
    return rides.groupBy(*RIDE_COLUMNS).agg(F.min("rides_id").alias("rides_id")).select("rides_id", *RIDE_COLUMNS)


def remove_repeated_rides(rides: DataFrame, root: str) -> str:
    """Write a new version of the ride table without repeats, and return its folder.

    The version holds ``removed``, the rows set aside, and then ``rides``. It is
    in force once ``rides`` is complete (see ``sinks.versions``), so a run that
    stops halfway changes nothing, and running it again removes nothing more.
    """
    version = new_version(rides.sparkSession, root)
    counts = rides.groupBy(*RIDE_COLUMNS).agg(F.min("rides_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    repeated = counts.select("first", *(F.col(c).alias(f"same_{c}") for c in RIDE_COLUMNS))
    same = [F.col(c).eqNullSafe(F.col(f"same_{c}")) for c in RIDE_COLUMNS]
    removed = rides.join(repeated, same).where(F.col("rides_id") != F.col("first"))
    write_rides_table(removed.select("rides_id", *RIDE_COLUMNS), f"{version}/removed")
    write_rides_table(first_of_each(rides), f"{version}/rides")
    return version
