"""Jobs that correct what is stored, or show what is wrong with it: outages, odd rides, rejects, new files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalflow.jobs.common import NORMALIZED_SQL, ride_store, station_feed, station_store, trip_feed
from pedalflow.operators import anomalies, openings
from pedalflow.plans import recovery, republished
from pedalflow.schemas import RIDE_COLUMNS
from pedalflow.sinks.tables import read_rides
from pedalflow.tables import scratch_path

_RIDE = ", ".join(RIDE_COLUMNS)


def route_travel_time_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides far outside their route's usual duration, which hint at a mislabelled station."""
    return anomalies.travel_time_anomalies(ride_store(spark, tables_dir))


ROUTE_TRAVEL_TIME_ANOMALIES_SQL = """
WITH r AS (SELECT rides_id, start_station_id AS src, end_station_id AS dst, duration,
                  row_number() OVER (PARTITION BY start_station_id, end_station_id ORDER BY duration) AS place,
                  count(*) OVER (PARTITION BY start_station_id, end_station_id) AS n
           FROM ride_store WHERE end_station_id IS NOT NULL AND duration > 0),
q AS (SELECT src, dst, min(duration) FILTER (place * 4 >= n) AS p25, min(duration) FILTER (place * 4 >= n * 3) AS p75
      FROM r GROUP BY src, dst)
SELECT rides_id, src, dst, duration, p25, p75, CASE WHEN duration * 3 < p25 THEN 'short' ELSE 'long' END AS kind
FROM r JOIN q USING (src, dst) WHERE duration * 3 < p25 OR duration > p75 * 3
"""


def station_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When stations were out of use, judged by the rides they usually have."""
    return anomalies.station_outages(ride_store(spark, tables_dir))


STATION_OUTAGES_SQL = f"""
WITH r AS (SELECT DISTINCT {_RIDE} FROM ride_store),
s AS (SELECT start_station_id AS id, started_at AS since, count(*) AS k FROM r GROUP BY ALL),
c AS (SELECT *, sum(k) OVER (ORDER BY since) AS through, sum(k) OVER (PARTITION BY since) AS together,
             sum(k) OVER (PARTITION BY id) AS n, sum(k) OVER () AS total FROM s),
o AS (SELECT id, since, lead(since) OVER w AS until, n, total - n AS m,
             coalesce(lead(through - together) OVER w, total) - through AS others
      FROM c WINDOW w AS (PARTITION BY id ORDER BY since))
SELECT id, since, until, CAST(others AS BIGINT) AS others, CAST(others AS DOUBLE) * n / m AS missed
FROM o WHERE m > 0 AND others * n >= 20 * m
"""


def new_station_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether new stations brought rides or drew them from stations nearby."""
    return openings.new_station_effect(ride_store(spark, tables_dir), station_store(spark, tables_dir))


NEW_STATION_EFFECT_SQL = f"""
WITH r AS (SELECT start_station_id AS id, start_date AS date FROM (SELECT DISTINCT {_RIDE} FROM ride_store)),
o AS (SELECT id, min(date) AS opened, radians(any_value(latitude)::DOUBLE) AS lat, radians(any_value(longitude)::DOUBLE) AS lon
      FROM r JOIN station_store ON id = station_id GROUP BY id),
c AS (SELECT * FROM o WHERE opened - 28 >= (SELECT min(date) FROM r) AND opened + 27 <= (SELECT max(date) FROM r)),
p AS (SELECT c.id, o.id AS near FROM c JOIN o ON o.opened <= c.opened - 28
      AND 2 * 6371.0 * asin(sqrt(sin((o.lat - c.lat) / 2) ** 2 + cos(o.lat) * cos(c.lat) * sin((o.lon - c.lon) / 2) ** 2)) <= 0.5),
g AS (SELECT c.id, c.opened, r.date < c.opened AS early, r.id = c.id AS own, p.near IS NOT NULL AS near
      FROM c JOIN r ON r.date BETWEEN c.opened - 28 AND c.opened + 27 LEFT JOIN p ON p.id = c.id AND p.near = r.id)
SELECT id, opened, count(*) FILTER (own) AS rides, (SELECT count(*) FROM p WHERE p.id = g.id) AS neighbours,
       count(*) FILTER (near AND early) AS near_before, count(*) FILTER (near AND NOT early) AS near_after,
       CASE WHEN count(*) FILTER (early AND NOT near AND NOT own) > 0
            THEN count(*) FILTER (near AND early)::DOUBLE * count(*) FILTER (NOT early AND NOT near AND NOT own)
                 / count(*) FILTER (early AND NOT near AND NOT own) END AS expected
FROM g GROUP BY id, opened
"""


def recover_rejected_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides won back from rejected records; the records that stay rejected go to a table of their own."""
    return recovery.recover_rejected_trips(
        trip_feed(spark, tables_dir), station_feed(spark, tables_dir), station_store(spark, tables_dir), ride_store(spark, tables_dir), scratch_path(spark, "still_rejected")
    )


def replace_republished_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ride table after whole months were replaced by what is published now."""
    version = republished.replace_republished_months(trip_feed(spark, tables_dir), station_store(spark, tables_dir), ride_store(spark, tables_dir), scratch_path(spark, "replaced_months"))
    return read_rides(spark, f"{version}/rides").select("rides_id", *RIDE_COLUMNS)


# DuckDB: the new table without ids, as new rides may get any.
REPLACE_REPUBLISHED_MONTHS_SQL = f"""
WITH p AS (SELECT DISTINCT {_RIDE} FROM ({NORMALIZED_SQL})
           WHERE started_at IS NOT NULL AND start_station_id IN (SELECT station_id FROM station_store)),
f AS (SELECT DISTINCT CAST(replace(feed_month, '/', '-') || '-01' AS DATE) AS m FROM trip_feed),
k AS (SELECT {_RIDE} FROM ride_store
      WHERE date_trunc('month', start_date) NOT IN (SELECT m FROM f WHERE m + INTERVAL 1 MONTH IN (SELECT m FROM f)))
SELECT * FROM k UNION ALL (SELECT * FROM p EXCEPT SELECT * FROM k)
"""
