"""Repairing trip records that a load could not use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.geo import cells_around, great_circle_km, grid_cell
from pedalflow.functions.timestamps import feed_timestamp

#: How far a record's coordinates may lie from the station it is given, in kilometres.
NEAREST_KM = 0.05


def nearest_station(points: DataFrame, stations: DataFrame, km: float = NEAREST_KM) -> DataFrame:
    """``lat, lon, nearest`` for each distinct point with a station up to ``km`` away; ties go to the smaller id.

    Null and impossible coordinates have none.
    """
    real = F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)
    places = stations.select("station_id", "latitude", "longitude", F.explode(cells_around(F.col("latitude"), F.col("longitude"), km)).alias("cell"))
    distance = great_circle_km(F.col("lat"), F.col("lon"), F.col("latitude"), F.col("longitude"))
    near = points.where(real).select("lat", "lon").distinct().withColumn("cell", grid_cell(F.col("lat"), F.col("lon"), km)).join(places, "cell")
    best = F.min(F.struct(distance.alias("km"), "station_id"))
    return near.where(distance <= km).groupBy("lat", "lon").agg(best.alias("best")).select("lat", "lon", F.col("best.station_id").alias("nearest"))


def repair_trips(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Every record with ``repaired_start``, a start time that can be read, and ``repaired_station``, a known id.

    A time without a proper fraction is cut to whole seconds. A station id may
    have spaces around it; a missing one is taken from the start coordinates.
    What can't be repaired is null.
    """
    text = F.col("started_at")
    seconds = F.substring(F.trim(text), 1, 19)
    start = F.when(feed_timestamp(text).isNotNull(), text).when(feed_timestamp(seconds).isNotNull(), seconds)
    ids = stations.select("station_id").distinct()
    exact, trimmed = ids.select(F.col("station_id").alias("as_written")), ids.select(F.col("station_id").alias("trimmed"))
    points = raw.where("start_station_id is null").select(F.col("start_station_latitude").alias("lat"), F.col("start_station_longitude").alias("lon"))
    by_place = (F.col("start_station_latitude") == F.col("lat")) & (F.col("start_station_longitude") == F.col("lon")) & F.col("start_station_id").isNull()
    matched = (
        raw.join(exact, F.col("start_station_id") == F.col("as_written"), "left")
        .join(trimmed, F.trim("start_station_id") == F.col("trimmed"), "left")
        .join(nearest_station(points, stations), by_place, "left")
    )
    return matched.select(*(raw[c] for c in raw.columns), start.alias("repaired_start"), F.coalesce("as_written", "trimmed", "nearest").alias("repaired_station"))
