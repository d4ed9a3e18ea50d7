"""Winning back rides from the records that loads rejected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.operators.audits import rejected_trips
from pedalflow.operators.recovery import repair_trips
from pedalflow.operators.station_history import replay_station_loads
from pedalflow.operators.trips import normalize_trips, unseen_rides, usable_rides
from pedalflow.schemas import RIDE_COLUMNS


def recover_rejected_trips(feed: DataFrame, documents: DataFrame, stations: DataFrame, stored: DataFrame, rejects: str) -> DataFrame:
    """New rides among the rejected records of ``feed``; what stays rejected is written to ``rejects``.

    Stations that only a later document lists count as known. Rides that are
    stored already, or that ``feed`` also has in a usable record, are not new.
    """
    place = ["station_id", "latitude", "longitude"]
    known = stations.select(*place).unionByName(replay_station_loads(documents, stations).select(*place))
    rejected = rejected_trips(feed, stations)
    repaired = repair_trips(rejected, known)
    complete = F.col("repaired_start").isNotNull() & F.col("repaired_station").isNotNull()
    repaired.where(~complete).select(*rejected.columns).write.mode("errorifexists").parquet(rejects)
    rides = normalize_trips(repaired.where(complete).withColumns({"started_at": F.col("repaired_start"), "start_station_id": F.col("repaired_station")}))
    return unseen_rides(rides, stored.select(*RIDE_COLUMNS).unionByName(usable_rides(feed, stations)))
