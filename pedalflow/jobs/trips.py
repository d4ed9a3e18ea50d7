"""Jobs over the raw trip feed: normalisation, checks, set operations, audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalflow.jobs.common import (
    NORMALIZED_SQL,
    ts_sql,
    normalized_feed,
    ride_store,
    station_store,
    trip_feed,
)
from pedalflow.operators import audits, constraints, trips
from pedalflow.operators.loads import high_water_mark as _high_water_mark
from pedalflow.operators.loads import stored_ride_count as _stored_ride_count
from pedalflow.schemas import RIDE_COLUMNS

RIDES_AFTER_CUTOFF_DATE = "2023-01-17"

_SEVEN = ", ".join(RIDE_COLUMNS)


def normalize_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed record as the seven stored ride columns."""
    return normalized_feed(spark, tables_dir)


NORMALIZE_TRIPS_SQL = f"SELECT {_SEVEN} FROM ({NORMALIZED_SQL}) n"


def parse_feed_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw start and end texts beside their parsed timestamps."""
    return trips.parse_feed_timestamps(trip_feed(spark, tables_dir))


def day_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct start days of the feed with their UTC epoch keys."""
    return trips.day_keys(normalized_feed(spark, tables_dir))


DAY_KEYS_SQL = f"SELECT DISTINCT start_date, start_date_epoch FROM ({NORMALIZED_SQL}) n WHERE start_date IS NOT NULL"


def rides_after_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised records starting strictly after a fixed cutoff day."""
    return trips.after_cutoff(normalized_feed(spark, tables_dir), RIDES_AFTER_CUTOFF_DATE)


RIDES_AFTER_CUTOFF_SQL = f"SELECT {_SEVEN} FROM ({NORMALIZED_SQL}) n WHERE start_date > DATE '{RIDES_AFTER_CUTOFF_DATE}'"


def keep_known_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised records whose start station is registered."""
    return trips.keep_known_start(normalized_feed(spark, tables_dir), station_store(spark, tables_dir))


KEEP_KNOWN_START_SQL = f"""
SELECT {_SEVEN} FROM ({NORMALIZED_SQL}) n
WHERE start_station_id IN (SELECT station_id FROM station_store)
"""


def lookup_end_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every normalised record, flagged by whether its end station is registered."""
    return trips.lookup_end_station(normalized_feed(spark, tables_dir), station_store(spark, tables_dir))


LOOKUP_END_STATION_SQL = f"""
SELECT {_SEVEN}, coalesce(end_station_id IN (SELECT station_id FROM station_store), false) AS end_station_known
FROM ({NORMALIZED_SQL}) n
"""


def distinct_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised rides with exact repeats removed across all files."""
    return trips.distinct_rides(normalized_feed(spark, tables_dir))


DISTINCT_RIDES_SQL = f"SELECT DISTINCT {_SEVEN} FROM ({NORMALIZED_SQL}) n"


def unseen_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct usable feed rides not yet in the stored ride table."""
    usable = trips.usable_rides(trip_feed(spark, tables_dir), station_store(spark, tables_dir))
    return trips.unseen_rides(usable, ride_store(spark, tables_dir))


UNSEEN_RIDES_SQL = f"""
SELECT {_SEVEN} FROM ({NORMALIZED_SQL}) n
WHERE started_at IS NOT NULL AND start_station_id IN (SELECT station_id FROM station_store)
EXCEPT
SELECT {_SEVEN} FROM ride_store
"""


def check_ride_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised records breaking a stored ride table rule, with their violations."""
    rows = normalized_feed(spark, tables_dir, keep=("feed_month",))
    return constraints.check_constraints(rows, constraints.ride_rules())


CHECK_RIDE_CONSTRAINTS_SQL = f"""
SELECT * FROM (
  SELECT {_SEVEN}, feed_month,
    list_filter([
      CASE WHEN started_at IS NULL THEN 'started_at_null' END,
      CASE WHEN start_station_id IS NULL THEN 'start_station_id_null' END,
      CASE WHEN length(start_station_id) > 15 THEN 'start_station_id_too_long' END,
      CASE WHEN length(end_station_id) > 15 THEN 'end_station_id_too_long' END,
      CASE WHEN start_date IS NULL THEN 'start_date_null' END], lambda x: x IS NOT NULL) AS violations
  FROM ({NORMALIZED_SQL}) n) v
WHERE len(violations) > 0
"""


def duration_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose published duration disagrees with their times by over a second."""
    return audits.duration_mismatches(normalized_feed(spark, tables_dir, keep=("feed_month",)))


DURATION_MISMATCHES_SQL = f"""
SELECT started_at, start_station_id, ended_at, end_station_id, duration, feed_month,
       date_diff('microsecond', started_at, ended_at) / 1000000.0 AS elapsed_seconds
FROM ({NORMALIZED_SQL}) n
WHERE started_at IS NOT NULL AND ended_at IS NOT NULL AND duration IS NOT NULL
  AND abs(duration - date_diff('microsecond', started_at, ended_at) / 1000000.0) > 1
"""


def late_file_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records delivered in a monthly file other than their start month."""
    return audits.late_file_rides(normalized_feed(spark, tables_dir, keep=("feed_month",)))


LATE_FILE_RIDES_SQL = f"""
SELECT feed_month, started_at, start_station_id, end_station_id,
  CAST((CAST(substr(feed_month, 1, 4) AS INT) * 12 + CAST(substr(feed_month, 6, 2) AS INT))
       - (year(start_date) * 12 + month(start_date)) AS INT) AS months_late
FROM ({NORMALIZED_SQL}) n
WHERE started_at IS NOT NULL AND feed_month <> strftime(start_date, '%Y/%m')
"""


def cross_file_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides that appear in more than one monthly file."""
    return audits.cross_file_duplicates(normalized_feed(spark, tables_dir, keep=("feed_month",)))


CROSS_FILE_DUPLICATES_SQL = f"""
SELECT started_at, start_station_id, ended_at, end_station_id, duration,
       count(DISTINCT feed_month) AS files, min(feed_month) AS first_file, max(feed_month) AS last_file
FROM ({NORMALIZED_SQL}) n
WHERE started_at IS NOT NULL
GROUP BY {_SEVEN}
HAVING count(DISTINCT feed_month) >= 2
"""


def rejected_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records a ride load rejects as unusable, with the reason."""
    return audits.rejected_trips(trip_feed(spark, tables_dir), station_store(spark, tables_dir))


REJECTED_TRIPS_SQL = f"""
SELECT * EXCLUDE (p), CASE WHEN p IS NULL THEN 'unparsed_start' ELSE 'unknown_start_station' END AS reason
FROM (SELECT *, {ts_sql('started_at')} AS p FROM trip_feed) t
WHERE p IS NULL OR start_station_id IS NULL OR start_station_id NOT IN (SELECT station_id FROM station_store)
"""


def stored_ride_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored ride count and whether the next load is a first or an incremental one."""
    return _stored_ride_count(ride_store(spark, tables_dir))


STORED_RIDE_COUNT_SQL = """
SELECT count(*) AS n, CASE WHEN count(*) = 0 THEN 'first' ELSE 'incremental' END AS mode FROM ride_store
"""


def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load position: latest stored start day and its month."""
    return _high_water_mark(ride_store(spark, tables_dir))


HIGH_WATER_MARK_SQL = """
SELECT coalesce(max(start_date), DATE '2018-09-14') AS cutoff_date,
       coalesce(strftime(max(start_date), '%Y/%m'), '2018/09') AS resume_period
FROM ride_store
"""



PARSE_FEED_TIMESTAMPS_SQL = f"""
SELECT started_at AS started_at_text, {ts_sql('started_at')} AS started_at,
       ended_at AS ended_at_text, {ts_sql('ended_at')} AS ended_at
FROM trip_feed
"""
