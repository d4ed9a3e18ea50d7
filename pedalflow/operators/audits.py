"""Audits of the raw trip feed: disagreeing durations, late files, copies, rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.timestamps import epoch_micros, feed_timestamp
from pedalflow.operators.trips import known_flag, usable_rides
from pedalflow.schemas import RIDE_COLUMNS, RIDE_KEY

MICROS = 1_000_000


def elapsed_seconds(start: str = "started_at", end: str = "ended_at") -> F.Column:
    """Seconds from start to end of two wall-clock timestamps (no zone involved)."""
    return (epoch_micros(end) - epoch_micros(start)) / F.lit(float(MICROS))


def duration_mismatches(rides: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Records whose published duration differs from end minus start by more
    than ``tolerance`` seconds. ``rides`` is normalised and keeps ``feed_month``."""
    e = elapsed_seconds()
    return rides.where(
        F.col("started_at").isNotNull()
        & F.col("ended_at").isNotNull()
        & F.col("duration").isNotNull()
        & (F.abs(F.col("duration") - e) > tolerance)
    ).select(*RIDE_KEY, "feed_month", e.alias("elapsed_seconds"))


def late_file_rides(rides: DataFrame) -> DataFrame:
    """Records delivered in a monthly file other than their start month.

    ``months_late`` is file month minus start month (negative when early).
    """
    start_month = F.date_format("start_date", "yyyy/MM")
    file_index = F.substring("feed_month", 1, 4).cast("int") * 12 + F.substring("feed_month", 6, 2).cast("int")
    start_index = F.year("start_date") * 12 + F.month("start_date")
    return rides.where(F.col("started_at").isNotNull() & (F.col("feed_month") != start_month)).select(
        "feed_month",
        "started_at",
        "start_station_id",
        "end_station_id",
        (file_index - start_index).cast("int").alias("months_late"),
    )


def cross_file_duplicates(rides: DataFrame) -> DataFrame:
    """Rides found in two or more monthly files (which a per-file load loads twice)."""
    return (
        rides.where(F.col("started_at").isNotNull())
        .groupBy(*RIDE_COLUMNS)
        .agg(
            F.countDistinct("feed_month").alias("files"),
            F.min("feed_month").alias("first_file"),
            F.max("feed_month").alias("last_file"),
        )
        .where(F.col("files") >= 2)
        .select(*RIDE_KEY, "files", "first_file", "last_file")
    )


def rejected_trips(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Raw records a ride load cannot use, as given, with the first reason.

    ``unparsed_start`` when the start time does not parse, else
    ``unknown_start_station`` when the start id is null or not registered.
    """
    flagged = known_flag(raw, stations, "start_station_id", "_start_known")
    reason = F.when(feed_timestamp("started_at").isNull(), F.lit("unparsed_start")).when(
        ~F.col("_start_known"), F.lit("unknown_start_station")
    )
    return flagged.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        *raw.columns, "reason"
    )


def reconcile_rides_daily(feed: DataFrame, stations: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored rides against the published files, day by day.

    Returns ``start_date, published, stored_rows, matched, missing, unpublished,
    repeated``. Both tables go into one grouping by whole rides, null equal to
    null, so repeats and the order of files make no difference. Published are
    the rides that a load would accept: with a start time and a registered
    start station.
    """
    side = lambda rides, published: rides.select(*RIDE_COLUMNS, F.lit(published).alias("published"), F.lit(1 - published).alias("stored"))
    every = side(usable_rides(feed, stations), 1).unionByName(side(stored, 0))
    rides = every.groupBy(*RIDE_COLUMNS).agg(F.max("published").alias("published"), F.sum("stored").alias("stored"))
    published, held = F.col("published") == 1, F.col("stored") > 0
    return rides.groupBy("start_date").agg(
        F.count_if(published).alias("published"),
        F.sum("stored").alias("stored_rows"),
        F.count_if(published & held).alias("matched"),
        F.count_if(published & ~held).alias("missing"),
        F.count_if(~published).alias("unpublished"),
        F.sum(F.greatest(F.col("stored") - 1, F.lit(0))).alias("repeated"),
    )
