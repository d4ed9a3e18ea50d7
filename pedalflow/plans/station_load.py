"""Insert-only loading of the station table from station documents.

The newest document is flattened; each listed station whose id is not stored
is a candidate, once per distinct row. Stored stations are never updated. If
a new id is listed with two different rows, or a new row breaks a table rule,
the load stops before anything is written. New stations are staged as one
quoted CSV file and appended from it in one write, so the staged file is
exactly what was loaded.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.operators.constraints import check_constraints, conflicting_keys, station_rules
from pedalflow.operators.stations import FLAT_COLUMNS, newest_document, station_elements, to_stored_types
from pedalflow.plans.ride_load import LoadRejected
from pedalflow.schemas import STATION_COLUMNS, STATION_TABLE_SCHEMA
from pedalflow.sinks.csv import read_staged_csv, write_dimension_csv
from pedalflow.sinks.tables import append_stations, ensure_station_table, read_stations
from pedalflow.tables import reliable_checkpoint


class StationLoad(NamedTuple):
    appended: DataFrame  # the appended stations, in stored types, read from the staged file
    staged_csv: str


def new_station_rows(document: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct listed rows (non-null id) whose id is not stored, in feed types."""
    rows = station_elements(document).where(F.col("station_id").isNotNull()).select(*FLAT_COLUMNS).distinct()
    return rows.join(stored.select("station_id"), "station_id", "left_anti").select(*FLAT_COLUMNS)


def station_problems(new_rows: DataFrame) -> DataFrame:
    """New rows breaking a rule, or sharing their id with a different new row."""
    conflicts = conflicting_keys(new_rows, ["station_id"], [c for c in FLAT_COLUMNS if c != "station_id"])
    flagged = new_rows.join(conflicts.withColumn("_conflict", F.lit(True)), "station_id", "left")
    rules = station_rules() + [("key_conflict", F.col("_conflict").isNotNull())]
    return check_constraints(flagged, rules).drop("_conflict")


def checked_station_rows(document: DataFrame, stored: DataFrame) -> DataFrame:
    """The new rows, materialised; raises LoadRejected if one breaks a rule."""
    candidates = reliable_checkpoint(new_station_rows(document, stored))
    problems = station_problems(candidates)
    if not problems.isEmpty():
        raise LoadRejected("new stations break the station table rules; nothing was written", problems)
    return candidates


def load_stations(
    spark: SparkSession, feed: DataFrame, target: str, staging: str
) -> StationLoad:
    """Append the new stations of the newest document in ``feed`` to ``target``."""
    ensure_station_table(spark, target)
    stored = read_stations(spark, target)
    candidates = checked_station_rows(newest_document(feed), stored)
    write_dimension_csv(to_stored_types(candidates).select(*STATION_COLUMNS), staging)
    staged = read_staged_csv(spark, staging, STATION_TABLE_SCHEMA)
    append_stations(staged, target)
    return StationLoad(read_staged_csv(spark, staging, STATION_TABLE_SCHEMA), staging)
