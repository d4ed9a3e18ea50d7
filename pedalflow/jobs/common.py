"""Shared readers and SQL fragments for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalflow.operators.network import graph_edges
from pedalflow.operators.trips import normalize_trips
from pedalflow.tables import read_table


def trip_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trip_feed")


def ride_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ride_store")


def station_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "station_store")


def station_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "station_feed")


def period_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "period_requests")


def normalized_feed(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return normalize_trips(trip_feed(spark, tables_dir), keep=keep)


def stored_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph_edges(ride_store(spark, tables_dir))


# DuckDB: a feed time text cut and parsed like feed_timestamp().
def ts_sql(col: str) -> str:
    cut = f"substr(trim({col}), 1, 23)"
    shape = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,3})?$"
    return f"CASE WHEN regexp_matches({cut}, '{shape}') THEN try_cast({cut} AS TIMESTAMP) END"


# DuckDB: trip_feed normalised to the seven ride columns plus feed_month.
NORMALIZED_SQL = f"""
SELECT started_at, start_station_id, ended_at, end_station_id, duration,
       CAST(started_at AS DATE) AS start_date,
       CAST(date_diff('day', DATE '1970-01-01', CAST(started_at AS DATE)) AS BIGINT) * 86400 AS start_date_epoch,
       feed_month
FROM (SELECT {ts_sql('started_at')} AS started_at, start_station_id,
             {ts_sql('ended_at')} AS ended_at, end_station_id, duration, feed_month
      FROM trip_feed) t
"""

# DuckDB: the stored ride network's edges.
EDGES_SQL = """
SELECT start_station_id AS src, end_station_id AS dst, duration, start_date
FROM ride_store WHERE end_station_id IS NOT NULL
"""

# DuckDB: every station element of every document, with the document's time.
ELEMENTS_SQL = """
SELECT last_updated, CAST(last_updated AS BIGINT) AS document,
       s.station_id AS station_id, s.capacity AS capacity, s.lat AS latitude, s.lon AS longitude,
       s.name AS name, s.address AS address
FROM (SELECT last_updated, unnest(data.stations) AS s FROM station_feed WHERE data IS NOT NULL) e
"""
