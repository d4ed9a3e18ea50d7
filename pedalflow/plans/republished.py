"""Bringing the stored ride table in line with trip files that were published again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.timestamps import month_label
from pedalflow.operators.ids import dense_ids
from pedalflow.operators.trips import distinct_rides, usable_rides
from pedalflow.schemas import RIDE_COLUMNS
from pedalflow.sinks.tables import write_rides_table
from pedalflow.sinks.versions import new_version
from pedalflow.tables import reliable_checkpoint


def complete_months(feed: DataFrame) -> DataFrame:
    """``month`` (``yyyy/MM``) of every month whose file and next file are there; late rides come one file later."""
    number = F.substring("feed_month", 1, 4).cast("int") * 12 + F.substring("feed_month", 6, 2).cast("int")
    files = feed.select(F.col("feed_month").alias("month"), number.alias("number")).distinct()
    return files.join(files.select((F.col("number") - 1).alias("number")), "number", "left_semi").select("month")


def replace_republished_months(feed: DataFrame, stations: DataFrame, stored: DataFrame, root: str) -> str:
    """Write a new version of the ride table with whole months taken from ``feed``, and return its folder.

    Months that are not completely published stay as they are, and gain the
    published rides they lack. In the others each published ride is stored once:
    under the least id it had, or a new one. The version holds ``withdrawn``,
    the stored rows that are gone, and then ``rides``; it is in force once
    ``rides`` is complete (see ``sinks.versions``), so a run that stops halfway
    replaces no month. Running it again changes nothing.
    """
    version = new_version(stored.sparkSession, root)
    months = complete_months(feed).withColumn("replaced", F.lit(True))
    marked = stored.join(months, month_label("start_date", "/") == F.col("month"), "left").select("rides_id", *RIDE_COLUMNS, F.col("replaced").isNull().alias("stays"))

    # One grouping compares whole rides, null equal to null.
    published = distinct_rides(usable_rides(feed, stations)).select(F.lit(None).cast("long").alias("rides_id"), *RIDE_COLUMNS, F.lit(False).alias("stays"), F.lit(True).alias("published"))
    rides = marked.withColumn("published", F.lit(False)).unionByName(published).groupBy(*RIDE_COLUMNS)
    merged = rides.agg(F.min("rides_id").alias("rides_id"), F.bool_or("stays").alias("stays"), F.bool_or("published").alias("published"))
    taken = reliable_checkpoint(merged.where("published and not stays").select("rides_id", *RIDE_COLUMNS))

    kept, new = taken.where("rides_id is not null"), reliable_checkpoint(taken.where("rides_id is null").select(*RIDE_COLUMNS))
    last = F.coalesce(stored.agg(F.max("rides_id")).scalar(), F.lit(0))
    withdrawn = marked.where("not stays").join(kept.select("rides_id"), "rides_id", "left_anti")
    write_rides_table(withdrawn, f"{version}/withdrawn")
    columns = ["rides_id", *RIDE_COLUMNS]
    write_rides_table(marked.where("stays").select(*columns).unionByName(kept).unionByName(dense_ids(new, last).select(*columns)), f"{version}/rides")
    return version
