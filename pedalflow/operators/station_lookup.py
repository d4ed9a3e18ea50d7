"""Stations as they were listed at the time of a ride.

Each station has a list of what the documents said about it on each day: the
newest listing from before that day, and those of the day itself. A ride meets
the short list of its station and day, so a busy station's rides are spread
over as many groups as there are days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.functions.timestamps import epoch_micros
from pedalflow.operators.stations import FLAT_COLUMNS, station_elements

_DAY = 86_400


def valid_listings(documents: DataFrame) -> DataFrame:
    """``station_id, listed, name, capacity`` of every station in every document that doesn't contradict itself about it.

    Documents with the same ``last_updated`` are one; those without a whole
    number there, and elements without an id, are left out.
    """
    rows = station_elements(documents, with_document=True).where("document is not null and station_id is not null")
    said = F.struct(*FLAT_COLUMNS)
    one = rows.groupBy("document", "station_id").agg(F.min(said).alias("one"), F.max(said).alias("other")).where(F.col("one").eqNullSafe(F.col("other")))
    return one.select("station_id", F.col("document").alias("listed"), "one.name", "one.capacity")


def listings_by_day(listings: DataFrame, first_day: Column, last_day: Column) -> DataFrame:
    """``station_id, day, listings``: what was known of a station on each day, oldest first; days count from 1970."""
    day = lambda seconds: F.floor(seconds / _DAY)
    following = F.lead("listed").over(Window.partitionBy("station_id").orderBy("listed"))
    spans = listings.select(
        "*", F.greatest(day(F.col("listed")), first_day).alias("from"), F.least(F.coalesce(day(following), last_day), last_day).alias("to")
    ).where(F.col("from") <= F.col("to"))
    days = spans.select("station_id", F.struct("listed", "name", "capacity").alias("listing"), F.explode(F.sequence("from", "to")).alias("day"))
    return days.groupBy("station_id", "day").agg(F.array_sort(F.collect_list("listing")).alias("listings"))


def with_station_details(rides: DataFrame, documents: DataFrame) -> DataFrame:
    """Every ride once, with name, capacity and listing time of both its stations.

    They come from the newest document not later than the ride's start that has
    a valid listing of the station; without one they are null.
    """
    started = F.floor(epoch_micros("started_at") / 1_000_000)
    bounds = rides.agg(F.floor(F.min(started) / _DAY).alias("first"), F.floor(F.max(started) / _DAY).alias("last")).first()
    known = listings_by_day(valid_listings(documents), *(F.lit(d or 0).cast("long") for d in bounds))
    out = rides.select("rides_id", "started_at", "ended_at", "start_station_id", "end_station_id", "duration")
    columns = out.columns
    for side in ("start", "end"):
        told = known.select(F.col("station_id").alias("told_id"), F.col("day").alias("told_day"), "listings")
        same = (F.col(f"{side}_station_id") == F.col("told_id")) & (F.floor(started / _DAY) == F.col("told_day"))
        before = F.filter("listings", lambda x: x["listed"] <= started)
        last = F.get(before, F.size(before) - 1)
        details = [last[field].alias(f"{side}_{field}") for field in ("name", "capacity", "listed")]
        out = out.join(told, same, "left").select(*columns, *details)
        columns = out.columns
    return out
