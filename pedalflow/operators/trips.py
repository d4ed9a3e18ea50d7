"""Trip records: normalisation, station checks, cutoffs and de-duplication.

A raw trip record has thirteen fields of text and numbers. A stored ride has
seven columns (``RIDE_COLUMNS``). The operators here are narrow projections
and filters, a semi-join against the small station dimension, and set
operations over whole rides. Repeated records are collapsed with ``distinct``,
which Spark aggregates map-side first, so a ride copied many times never
reaches one task as many rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.timestamps import day_epoch, feed_timestamp, start_day
from pedalflow.schemas import RIDE_COLUMNS


def normalize_trips(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw trip records to the seven ride columns (one row per record).

    Station ids and duration pass through untouched; names, descriptions and
    coordinates are dropped. ``keep`` carries extra raw columns (for example
    ``feed_month``) through for audits.
    """
    started = feed_timestamp("started_at")
    day = start_day(started)
    return raw.select(
        started.alias("started_at"),
        F.col("start_station_id"),
        feed_timestamp("ended_at").alias("ended_at"),
        F.col("end_station_id"),
        F.col("duration"),
        day.alias("start_date"),
        day_epoch(day).alias("start_date_epoch"),
        *keep,
    )


def parse_feed_timestamps(raw: DataFrame) -> DataFrame:
    """The raw start and end texts beside their parsed timestamps."""
    return raw.select(
        F.col("started_at").alias("started_at_text"),
        feed_timestamp("started_at").alias("started_at"),
        F.col("ended_at").alias("ended_at_text"),
        feed_timestamp("ended_at").alias("ended_at"),
    )


def day_keys(rides: DataFrame) -> DataFrame:
    """Distinct non-null start days with their UTC epoch keys."""
    return (
        rides.where(F.col("start_date").isNotNull())
        .select("start_date")
        .distinct()
        .select("start_date", day_epoch("start_date").alias("start_date_epoch"))
    )


def station_ids(stations: DataFrame, id_col: str = "station_id") -> DataFrame:
    """The registered station keys, as a one-column frame ``_station``."""
    return stations.select(F.col(id_col).alias("_station")).where(F.col("_station").isNotNull())


def keep_known_start(rides: DataFrame, stations: DataFrame) -> DataFrame:
    """Rides whose start station exactly equals a registered id.

    A left semi-join: each ride appears at most once however the station table
    matches, and a null id never matches. The station side is a small
    dimension, so Spark's size check plans it as a broadcast.
    """
    ids = station_ids(stations)
    return rides.join(ids, rides["start_station_id"] == ids["_station"], "left_semi")


def known_flag(rides: DataFrame, stations: DataFrame, column: str, flag: str) -> DataFrame:
    """Every ride, with ``flag`` true when ``column`` exactly equals a registered id."""
    ids = station_ids(stations).distinct().withColumn("_known", F.lit(True))
    joined = rides.join(ids, rides[column] == ids["_station"], "left")
    return joined.withColumn(flag, F.coalesce(F.col("_known"), F.lit(False))).drop("_station", "_known")


def lookup_end_station(rides: DataFrame, stations: DataFrame) -> DataFrame:
    """Every ride, flagged by whether its end station is registered (none dropped)."""
    return known_flag(rides, stations, "end_station_id", "end_station_known")


def after_cutoff(rides: DataFrame, cutoff: Column | str, inclusive: bool = False) -> DataFrame:
    """Rides whose start day is after the cutoff (or on it, when inclusive).

    Null days drop out. The predicate is a plain comparison, so it reaches the
    Parquet scan and, on a table partitioned by month, prunes partitions.
    """
    c = F.lit(cutoff).cast("date") if isinstance(cutoff, str) else cutoff
    return rides.where(F.col("start_date") >= c if inclusive else F.col("start_date") > c)


def distinct_rides(rides: DataFrame) -> DataFrame:
    """Each combination of the seven ride columns once (null equals null)."""
    return rides.select(*RIDE_COLUMNS).distinct()


def unseen_rides(rides: DataFrame, existing: DataFrame) -> DataFrame:
    """Distinct rides not equal to any stored ride on the seven columns.

    ``subtract`` is EXCEPT DISTINCT, planned as a null-safe anti-join with the
    de-duplication above it; de-duplicating first collapses repeated copies
    map-side, before any of them is shuffled into the join.
    """
    return distinct_rides(rides).subtract(existing.select(*RIDE_COLUMNS))


def usable_rides(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Normalised rides with a parsed start and a registered start station."""
    rides = normalize_trips(raw)
    return keep_known_start(rides.where(F.col("started_at").isNotNull()), stations)
