"""Jobs over the whole history of stored rides: fleet size, station stock, station details, repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalflow.jobs.common import ELEMENTS_SQL, NORMALIZED_SQL, ride_store, station_feed, station_store, trip_feed
from pedalflow.operators import audits, bike_moves, station_lookup, sweeps, usage_types
from pedalflow.plans import ride_cleaning
from pedalflow.schemas import RIDE_COLUMNS
from pedalflow.sinks.tables import read_rides
from pedalflow.tables import scratch_path

_RIDE = ", ".join(RIDE_COLUMNS)


def peak_bikes_in_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The greatest number of bikes out at the same time on each day, to size the fleet."""
    return sweeps.peak_bikes_in_use(ride_store(spark, tables_dir))


PEAK_BIKES_IN_USE_SQL = f"""
WITH r AS (SELECT DISTINCT {_RIDE} FROM ride_store),
e AS (SELECT started_at AS t, 1 AS n FROM r WHERE ended_at > started_at
      UNION ALL SELECT ended_at, -1 FROM r WHERE ended_at > started_at
      UNION ALL SELECT DISTINCT CAST(start_date AS TIMESTAMP), 0 FROM ride_store),
i AS (SELECT t, sum(n) AS n FROM e GROUP BY t),
s AS (SELECT t, CAST(t AS DATE) AS d, sum(n) OVER (ORDER BY t) AS n FROM i),
b AS (SELECT *, row_number() OVER (PARTITION BY d ORDER BY n DESC, t) AS place FROM s)
SELECT d AS start_date, CAST(n AS BIGINT) AS peak, t AS peak_at
FROM b WHERE place = 1 AND d IN (SELECT start_date FROM ride_store)
"""


def station_stock_swings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each station's stock of bikes swings within a day, to see where bikes must be moved."""
    return sweeps.station_stock_swings(ride_store(spark, tables_dir), station_store(spark, tables_dir))


STATION_STOCK_SWINGS_SQL = f"""
WITH r AS (SELECT DISTINCT {_RIDE} FROM ride_store),
e AS (SELECT start_station_id AS id, started_at AS t, -1 AS n FROM r
      UNION ALL SELECT end_station_id, ended_at, 1 FROM r WHERE end_station_id IS NOT NULL AND ended_at IS NOT NULL),
i AS (SELECT id, t, CAST(t AS DATE) AS date, sum(n) AS n, count(*) FILTER (n < 0) AS outs, count(*) FILTER (n > 0) AS ins
      FROM e GROUP BY id, t),
s AS (SELECT *, sum(n) OVER (PARTITION BY id, date ORDER BY t) AS total FROM i),
d AS (SELECT id, date, CAST(sum(outs) AS BIGINT) AS departures, CAST(sum(ins) AS BIGINT) AS arrivals,
             CAST(least(0, min(total)) AS BIGINT) AS lowest, CAST(greatest(0, max(total)) AS BIGINT) AS highest
      FROM s GROUP BY id, date)
SELECT d.*, capacity, highest - lowest > capacity AS over_capacity FROM d LEFT JOIN station_store ON id = station_id
"""


def overnight_bike_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shortest van moves of each night after which stations have their morning stock again."""
    return bike_moves.overnight_bike_moves(ride_store(spark, tables_dir), station_store(spark, tables_dir))


def rides_with_station_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored ride with its stations' names and capacities as listed at the time."""
    return station_lookup.with_station_details(ride_store(spark, tables_dir), station_feed(spark, tables_dir))


RIDES_WITH_STATION_DETAILS_SQL = f"""
WITH v AS (SELECT document, station_id, any_value(name) AS name, any_value(capacity) AS capacity
           FROM (SELECT DISTINCT document, station_id, capacity, latitude, longitude, name, address FROM ({ELEMENTS_SQL}))
           WHERE station_id IS NOT NULL GROUP BY document, station_id HAVING count(*) = 1)
SELECT rides_id, started_at, ended_at, start_station_id, end_station_id, duration,
       a.name AS start_name, a.capacity AS start_capacity, a.document AS start_listed,
       b.name AS end_name, b.capacity AS end_capacity, b.document AS end_listed
FROM ride_store r
ASOF LEFT JOIN v a ON r.start_station_id = a.station_id AND epoch_us(r.started_at) >= a.document * 1000000
ASOF LEFT JOIN v b ON r.end_station_id = b.station_id AND epoch_us(r.started_at) >= b.document * 1000000
"""


def reconcile_rides_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, half loaded and doubly loaded days of the stored rides."""
    return audits.reconcile_rides_daily(trip_feed(spark, tables_dir), station_store(spark, tables_dir), ride_store(spark, tables_dir))


RECONCILE_RIDES_DAILY_SQL = f"""
WITH p AS (SELECT DISTINCT {_RIDE}, 1 AS p FROM ({NORMALIZED_SQL})
           WHERE started_at IS NOT NULL AND start_station_id IN (SELECT station_id FROM station_store)),
s AS (SELECT {_RIDE}, count(*) AS n FROM ride_store GROUP BY ALL),
b AS (SELECT {_RIDE}, max(p) AS p, max(n) AS n
      FROM (SELECT *, 0 AS n FROM p UNION ALL SELECT {_RIDE}, 0, n FROM s) GROUP BY {_RIDE})
SELECT start_date, CAST(sum(p) AS BIGINT) AS published, CAST(sum(n) AS BIGINT) AS stored_rows,
       count(*) FILTER (p = 1 AND n > 0) AS matched, count(*) FILTER (p = 1 AND n = 0) AS missing,
       count(*) FILTER (p = 0) AS unpublished, CAST(sum(greatest(n - 1, 0)) AS BIGINT) AS repeated
FROM b GROUP BY start_date
"""


def remove_repeated_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ride table anew without rides that were loaded twice, set those aside, and read it back."""
    version = ride_cleaning.remove_repeated_rides(ride_store(spark, tables_dir), scratch_path(spark, "cleaned_rides"))
    return read_rides(spark, f"{version}/rides").select("rides_id", *RIDE_COLUMNS)


REMOVE_REPEATED_RIDES_SQL = f"""
SELECT min(rides_id) AS rides_id, {_RIDE} FROM ride_store GROUP BY {_RIDE}
"""


def station_usage_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations by their weekly rhythm of departures, such as commuter or leisure stations."""
    return usage_types.station_usage_types(ride_store(spark, tables_dir))
