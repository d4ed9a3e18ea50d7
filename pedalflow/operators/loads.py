"""Incremental ride loading: load position, batch, accounting.

A ride load resumes after the latest stored start day (the *cutoff*). The
batch is every usable feed ride after the cutoff, each seven-column ride once,
minus rides already stored. Only stored rows on or after the cutoff can equal
a candidate, so the stored side of the set difference is filtered to that
range, which prunes the stored table's month partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.timestamps import month_label
from pedalflow.operators.trips import after_cutoff, distinct_rides, keep_known_start, known_flag, normalize_trips
from pedalflow.schemas import DEFAULT_CUTOFF, DEFAULT_RESUME_PERIOD, RIDE_COLUMNS, RIDE_PARTITION


def stored_ride_count(stored: DataFrame) -> DataFrame:
    """One row: stored ride count ``n`` and the next load's ``mode``."""
    return stored.agg(F.count(F.lit(1)).alias("n")).select(
        "n", F.when(F.col("n") == 0, F.lit("first")).otherwise(F.lit("incremental")).alias("mode")
    )


def high_water_mark(
    stored: DataFrame, default_cutoff: str = DEFAULT_CUTOFF, default_period: str = DEFAULT_RESUME_PERIOD
) -> DataFrame:
    """One row: ``cutoff_date`` (latest stored start day) and ``resume_period``
    (its ``yyyy/MM``), or the configured defaults for an empty table."""
    latest = stored.agg(F.max("start_date").alias("_d"))
    return latest.select(
        F.coalesce(F.col("_d"), F.lit(default_cutoff).cast("date")).alias("cutoff_date"),
        F.coalesce(month_label(F.col("_d"), "/"), F.lit(default_period)).alias("resume_period"),
    )


def stored_since(stored: DataFrame, cutoff: Column) -> DataFrame:
    """Stored rides starting on or after ``cutoff``; prunes month partitions."""
    if RIDE_PARTITION in stored.columns:
        stored = stored.where(F.col(RIDE_PARTITION) >= month_label(cutoff))
    return stored.where(F.col("start_date") >= cutoff)


def ride_batch(
    feed: DataFrame,
    stations: DataFrame,
    stored: DataFrame,
    cutoff: Column,
    *,
    inclusive: bool = False,
) -> DataFrame:
    """The rides a load appends: usable, after the cutoff, distinct, not stored."""
    rides = keep_known_start(normalize_trips(feed), stations)
    candidates = distinct_rides(after_cutoff(rides, cutoff, inclusive))
    return candidates.subtract(stored_since(stored, cutoff).select(*RIDE_COLUMNS))


LOAD_REASONS = ["unparsed_start", "unknown_start_station", "on_or_before_cutoff", "repeated", "already_stored", "appended"]


def sorted_rides(feed: DataFrame, stations: DataFrame, cutoff: Column, *, inclusive: bool = False) -> DataFrame:
    """Every feed row under the first reason to drop it: ``reason``, the ride columns and ``copies``.

    Rides that a load can use have no reason, and one row each. Rows dropped for
    a reason need no ride columns and collapse to one for each reason.
    """
    rides = known_flag(normalize_trips(feed), stations, "start_station_id", "_start_known")
    kept = F.col("start_date") >= cutoff if inclusive else F.col("start_date") > cutoff
    reason = (
        F.when(F.col("started_at").isNull(), F.lit("unparsed_start"))
        .when(~F.col("_start_known"), F.lit("unknown_start_station"))
        .when(~F.coalesce(kept, F.lit(False)), F.lit("on_or_before_cutoff"))
    )
    rows = rides.select(reason.alias("reason"), *(F.when(reason.isNull(), F.col(c)).alias(c) for c in RIDE_COLUMNS))
    return rows.groupBy("reason", *RIDE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def new_rides(rides: DataFrame, stored: DataFrame, cutoff: Column) -> DataFrame:
    """The usable rides among ``sorted_rides`` that are not stored yet."""
    return rides.where("reason is null").select(*RIDE_COLUMNS).subtract(stored_since(stored, cutoff).select(*RIDE_COLUMNS))


def count_reasons(rides: DataFrame, appended: Column) -> DataFrame:
    """Feed rows by what became of them, from ``sorted_rides`` and the number of new rides; always all six reasons."""
    dropped = rides.where("reason is not null").groupBy("reason").agg(F.sum("copies").alias("n"))
    usable = rides.where("reason is null").agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("repeated"), F.count(F.lit(1)).alias("usable"))
    outcome = lambda name, n: F.struct(F.lit(name).alias("reason"), n.alias("n"))
    loaded = usable.select(
        F.inline(F.array(outcome("repeated", F.col("repeated")), outcome("already_stored", F.col("usable") - appended), outcome("appended", appended)))
    )
    every = rides.sparkSession.createDataFrame([(r, i) for i, r in enumerate(LOAD_REASONS)], "reason string, place int")
    counts = every.join(dropped.unionByName(loaded), "reason", "left")
    return counts.orderBy("place").select("reason", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def ride_load_report(
    feed: DataFrame, stations: DataFrame, stored: DataFrame, cutoff: Column, *, inclusive: bool = False
) -> DataFrame:
    """Every feed row counted once under the first reason that applies."""
    # Spark reuses the grouping's shuffle, so the feed is scanned and parsed once.
    rides = sorted_rides(feed, stations, cutoff, inclusive=inclusive)
    return count_reasons(rides, new_rides(rides, stored, cutoff).agg(F.count(F.lit(1))).scalar())
