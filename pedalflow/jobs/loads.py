"""Load jobs that need no pre-existing writable table.

Loads that append to an existing table take the table's location as an
argument (see ``pedalflow.plans``); the jobs here either only compute what a
load would do, or write to a fresh folder under the session's warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.jobs.common import ELEMENTS_SQL, NORMALIZED_SQL, ride_store, station_feed, station_store, trip_feed
from pedalflow.operators import audits, station_history
from pedalflow.operators.ids import dense_ids
from pedalflow.operators.loads import ride_batch, ride_load_report as _report
from pedalflow.plans.ride_load import first_load, load_position
from pedalflow.schemas import RIDE_COLUMNS
from pedalflow.tables import reliable_checkpoint, scratch_path

_SEVEN = ", ".join(RIDE_COLUMNS)


def _position_and_feed(spark: SparkSession, tables_dir: str):
    stored = ride_store(spark, tables_dir)
    cut, _, max_id = load_position(stored)
    return stored, trip_feed(spark, tables_dir), F.lit(cut).cast("date"), max_id


def ride_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row of an incremental load, counted under the first reason that applies."""
    stored, _, cut, _ = _position_and_feed(spark, tables_dir)
    return _report(trip_feed(spark, tables_dir), station_store(spark, tables_dir), stored, cut)


def assign_ride_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rides an incremental load appends, numbered above the stored ids."""
    stored, feed, cut, max_id = _position_and_feed(spark, tables_dir)
    batch = reliable_checkpoint(ride_batch(feed, station_store(spark, tables_dir), stored, cut))
    return dense_ids(batch, max_id).select("rides_id", *RIDE_COLUMNS)


def load_batch_sql(cutoff_sql: str, inclusive: bool = False) -> str:
    """DuckDB: the seven columns of the rides a load appends after ``cutoff_sql``."""
    op = ">=" if inclusive else ">"
    return f"""
SELECT DISTINCT {_SEVEN} FROM ({NORMALIZED_SQL}) n
WHERE start_station_id IN (SELECT station_id FROM station_store) AND start_date {op} ({cutoff_sql})
EXCEPT
SELECT {_SEVEN} FROM ride_store
"""


STORED_CUTOFF_SQL = "SELECT coalesce(max(start_date), DATE '2018-09-14') FROM ride_store"

# DuckDB: the rides an incremental load appends (without ids).
LOAD_RIDES_SQL = load_batch_sql(STORED_CUTOFF_SQL)
LOAD_RIDES_INCLUSIVE_SQL = load_batch_sql(STORED_CUTOFF_SQL, inclusive=True)
REPAIR_RIDES_FROM_CUTOFF_SQL = load_batch_sql("SELECT DATE '2023-01-10'")
ASSIGN_RIDE_IDS_SQL = LOAD_RIDES_SQL
LOAD_RIDES_FIRST_SQL = f"""
SELECT DISTINCT {_SEVEN} FROM ({NORMALIZED_SQL}) n
WHERE start_station_id IN (SELECT station_id FROM station_store) AND start_date > DATE '2018-09-14'
"""


def load_rides_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First full load of every monthly file into a new, empty ride table."""
    target = scratch_path(spark, "rides_first")
    load = first_load(spark, trip_feed(spark, tables_dir), station_store(spark, tables_dir), target)
    return load.appended


def quarantine_rejected_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the raw records a load rejects to a quarantine table and read it back."""
    rejected = audits.rejected_trips(trip_feed(spark, tables_dir), station_store(spark, tables_dir))
    path = scratch_path(spark, "quarantine")
    rejected.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def merge_stations_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station table upserted with each id's newest valid listing, written as a new table."""
    merged = station_history.merge_stations_latest(station_feed(spark, tables_dir), station_store(spark, tables_dir))
    path = scratch_path(spark, "stations_merged")
    merged.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def replay_station_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document first added each station, replaying loads in time order."""
    return station_history.replay_station_loads(station_feed(spark, tables_dir), station_store(spark, tables_dir))


# DuckDB: each id's newest valid listing when its rows there agree, else the stored row.
MERGE_STATIONS_LATEST_SQL = f"""
WITH e AS ({ELEMENTS_SQL}),
v AS (SELECT * FROM e
      WHERE station_id IS NOT NULL AND length(station_id) <= 15 AND name IS NOT NULL AND length(name) <= 255
        AND (address IS NULL OR length(address) <= 1023) AND (capacity IS NULL OR capacity BETWEEN -32768 AND 32767)
        AND latitude IS NOT NULL AND longitude IS NOT NULL AND document IS NOT NULL),
n AS (SELECT station_id, max(document) AS d FROM v GROUP BY 1),
l AS (SELECT DISTINCT v.station_id, capacity, latitude, longitude, name, address
      FROM v JOIN n ON v.station_id = n.station_id AND v.document = n.d),
u AS (SELECT * FROM l WHERE station_id IN (SELECT station_id FROM l GROUP BY 1 HAVING count(*) = 1))
SELECT * FROM station_store WHERE station_id NOT IN (SELECT station_id FROM u)
UNION ALL
SELECT station_id, CAST(capacity AS SMALLINT), CAST(CAST(latitude AS VARCHAR) AS DECIMAL(24,21)),
       CAST(CAST(longitude AS VARCHAR) AS DECIMAL(24,21)), name, address
FROM u
"""
