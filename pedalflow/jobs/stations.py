"""Jobs over the station documents and the stored station table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalflow.jobs.common import ELEMENTS_SQL, station_feed, station_store
from pedalflow.operators import constraints, stations


def flatten_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listed station element."""
    return stations.flatten_stations(station_feed(spark, tables_dir))


FLATTEN_STATIONS_SQL = f"SELECT station_id, capacity, latitude, longitude, name, address FROM ({ELEMENTS_SQL}) e"


def distinct_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct station rows across all documents."""
    return stations.distinct_stations(stations.flatten_stations(station_feed(spark, tables_dir)))


DISTINCT_STATIONS_SQL = f"SELECT DISTINCT * FROM ({FLATTEN_STATIONS_SQL}) f"


def unseen_station_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed station ids not yet stored."""
    flat = stations.flatten_stations(station_feed(spark, tables_dir))
    return stations.unseen_station_ids(flat, station_store(spark, tables_dir))


UNSEEN_STATION_IDS_SQL = f"""
SELECT DISTINCT station_id FROM ({FLATTEN_STATIONS_SQL}) f
WHERE station_id IS NOT NULL AND station_id NOT IN (SELECT station_id FROM station_store)
"""


def new_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct feed rows of the ids not yet stored."""
    flat = stations.flatten_stations(station_feed(spark, tables_dir))
    return stations.new_stations(flat, station_store(spark, tables_dir))


NEW_STATIONS_SQL = f"""
SELECT * FROM ({DISTINCT_STATIONS_SQL}) d WHERE station_id IN ({UNSEEN_STATION_IDS_SQL})
"""


def station_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct version of each station with first and last listing."""
    return stations.station_versions(station_feed(spark, tables_dir))


STATION_VERSIONS_SQL = f"""
SELECT station_id, name, capacity, address, latitude, longitude,
       min(document) AS first_seen, max(document) AS last_seen, count(DISTINCT document) AS documents
FROM ({ELEMENTS_SQL}) e WHERE station_id IS NOT NULL
GROUP BY station_id, name, capacity, address, latitude, longitude
"""


def check_station_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station elements breaking a stored station table rule, with their violations."""
    elements = stations.station_elements(station_feed(spark, tables_dir), with_document=True).drop("document")
    checked = constraints.check_station_elements(elements)
    return checked.select(
        "last_updated",
        "station_id",
        "capacity",
        checked["latitude"].alias("lat"),
        checked["longitude"].alias("lon"),
        "name",
        "address",
        "violations",
    )


CHECK_STATION_CONSTRAINTS_SQL = f"""
WITH e AS ({ELEMENTS_SQL}),
c AS (SELECT last_updated, station_id FROM e WHERE station_id IS NOT NULL GROUP BY ALL
      HAVING count(DISTINCT (capacity, latitude, longitude, name, address)) > 1),
v AS (
  SELECT e.last_updated, e.station_id, capacity, latitude AS lat, longitude AS lon, name, address,
    list_filter([
      CASE WHEN e.station_id IS NULL THEN 'station_id_null' END,
      CASE WHEN length(e.station_id) > 15 THEN 'station_id_too_long' END,
      CASE WHEN name IS NULL THEN 'name_null' END,
      CASE WHEN length(name) > 255 THEN 'name_too_long' END,
      CASE WHEN length(address) > 1023 THEN 'address_too_long' END,
      CASE WHEN capacity < -32768 OR capacity > 32767 THEN 'capacity_out_of_range' END,
      CASE WHEN latitude IS NULL THEN 'latitude_null' END,
      CASE WHEN longitude IS NULL THEN 'longitude_null' END,
      CASE WHEN c.station_id IS NOT NULL THEN 'key_conflict' END], lambda x: x IS NOT NULL) AS violations
  FROM e LEFT JOIN c ON e.last_updated = c.last_updated AND e.station_id = c.station_id)
SELECT * FROM v WHERE len(violations) > 0
"""


def write_new_stations_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the stations a load would append as one quoted CSV file; read it back."""
    from pedalflow.plans.station_load import checked_station_rows
    from pedalflow.operators.stations import newest_document, to_stored_types
    from pedalflow.schemas import STATION_COLUMNS, STATION_TABLE_SCHEMA
    from pedalflow.sinks.csv import read_staged_csv, write_dimension_csv
    from pedalflow.tables import scratch_path

    rows = checked_station_rows(newest_document(station_feed(spark, tables_dir)), station_store(spark, tables_dir))
    path = scratch_path(spark, "new_stations_csv")
    write_dimension_csv(to_stored_types(rows).select(*STATION_COLUMNS), path)
    return read_staged_csv(spark, path, STATION_TABLE_SCHEMA)


# DuckDB: the stations a load of the newest document appends, in stored types.
LOAD_STATIONS_SQL = f"""
WITH e AS ({ELEMENTS_SQL}),
newest AS (SELECT * FROM e WHERE document = (SELECT max(document) FROM e)),
d AS (SELECT DISTINCT station_id, capacity, latitude, longitude, name, address FROM newest
      WHERE station_id IS NOT NULL AND station_id NOT IN (SELECT station_id FROM station_store))
SELECT station_id, CAST(capacity AS SMALLINT) AS capacity,
       CAST(CAST(latitude AS VARCHAR) AS DECIMAL(24,21)) AS latitude,
       CAST(CAST(longitude AS VARCHAR) AS DECIMAL(24,21)) AS longitude, name, address
FROM d
"""

WRITE_NEW_STATIONS_CSV_SQL = LOAD_STATIONS_SQL
