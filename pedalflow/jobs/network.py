"""Jobs over the stored station network: edges, degrees, routes and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalflow.jobs.common import EDGES_SQL, ride_store, station_store, stored_edges
from pedalflow.operators import network, ranking, usage

SNAPSHOT_DATE = "2022-06-15"


def graph_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored station keyed by ``id``."""
    return network.graph_vertices(station_store(spark, tables_dir))


GRAPH_VERTICES_SQL = "SELECT station_id AS id, capacity, latitude, longitude, name, address FROM station_store"


def graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One directed edge per stored ride that ended at a station."""
    return stored_edges(spark, tables_dir)


GRAPH_EDGES_SQL = EDGES_SQL


def graph_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The edges of one day's snapshot graph."""
    _, edges = network.graph_snapshot(
        graph_vertices(spark, tables_dir), stored_edges(spark, tables_dir), SNAPSHOT_DATE
    )
    return edges


GRAPH_SNAPSHOT_SQL = f"SELECT * FROM ({EDGES_SQL}) e WHERE start_date = DATE '{SNAPSHOT_DATE}'"


def service_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days with at least one edge."""
    return network.service_dates(stored_edges(spark, tables_dir))


SERVICE_DATES_SQL = f"SELECT DISTINCT start_date FROM ({EDGES_SQL}) e"


def daily_route_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides per day and directed station pair."""
    return network.daily_route_counts(stored_edges(spark, tables_dir))


DAILY_ROUTE_COUNTS_SQL = f"SELECT start_date, src, dst, count(*) AS count FROM ({EDGES_SQL}) e GROUP BY ALL"


def in_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals per station over the whole history."""
    return network.in_degrees(stored_edges(spark, tables_dir))


IN_DEGREES_SQL = f'SELECT dst AS id, count(*) AS "inDegree" FROM ({EDGES_SQL}) e GROUP BY dst'


def out_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures per station over the whole history."""
    return network.out_degrees(stored_edges(spark, tables_dir))


OUT_DEGREES_SQL = f'SELECT src AS id, count(*) AS "outDegree" FROM ({EDGES_SQL}) e GROUP BY src'


def station_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-, out- and total degree per station."""
    return network.station_degrees(stored_edges(spark, tables_dir))


STATION_DEGREES_SQL = f"""
WITH e AS ({EDGES_SQL}),
ids AS (SELECT src AS id FROM e UNION SELECT dst FROM e)
SELECT id, (SELECT count(*) FROM e WHERE dst = id) AS "inDegree", (SELECT count(*) FROM e WHERE src = id) AS "outDegree",
       (SELECT count(*) FROM e WHERE dst = id) + (SELECT count(*) FROM e WHERE src = id) AS degree
FROM ids
"""


def daily_in_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals per station per start day."""
    return network.daily_in_degrees(stored_edges(spark, tables_dir))


DAILY_IN_DEGREES_SQL = f'SELECT dst AS id, count(*) AS "inDegree", start_date FROM ({EDGES_SQL}) e GROUP BY dst, start_date'


def daily_out_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures per station per start day."""
    return network.daily_out_degrees(stored_edges(spark, tables_dir))


DAILY_OUT_DEGREES_SQL = f'SELECT src AS id, count(*) AS "outDegree", start_date FROM ({EDGES_SQL}) e GROUP BY src, start_date'


def stack_daily_in_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-degrees of every day's snapshot, tagged with the day and stacked."""
    vertices = graph_vertices(spark, tables_dir)
    _, edges = network.graph_snapshot(vertices, stored_edges(spark, tables_dir))
    return network.per_snapshot(edges, network.in_degrees).select("id", "inDegree", "start_date")


STACK_DAILY_IN_DEGREES_SQL = DAILY_IN_DEGREES_SQL


def daily_net_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals minus departures per station and day."""
    return network.daily_net_flow(stored_edges(spark, tables_dir))


DAILY_NET_FLOW_SQL = f"""
WITH e AS ({EDGES_SQL}),
a AS (SELECT start_date, dst AS id, count(*) AS n FROM e GROUP BY ALL),
d AS (SELECT start_date, src AS id, count(*) AS n FROM e GROUP BY ALL)
SELECT coalesce(a.start_date, d.start_date) AS start_date, coalesce(a.id, d.id) AS id,
       coalesce(a.n, 0) AS arrivals, coalesce(d.n, 0) AS departures, coalesce(a.n, 0) - coalesce(d.n, 0) AS net
FROM a FULL OUTER JOIN d ON a.start_date = d.start_date AND a.id = d.id
"""


def top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 33 busiest day-routes."""
    return ranking.top_routes(stored_edges(spark, tables_dir), k=33)


TOP_ROUTES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, start_date, src, dst) AS INT) AS rank, start_date, src, dst, count
FROM (SELECT start_date, src, dst, count(*) AS count FROM ({EDGES_SQL}) e GROUP BY ALL) r
ORDER BY count DESC, start_date, src, dst LIMIT 33
"""


def top_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 33 stations with the most arrivals."""
    return ranking.top_destinations(stored_edges(spark, tables_dir), k=33)


TOP_DESTINATIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY "inDegree" DESC, id) AS INT) AS rank, id, "inDegree"
FROM ({IN_DEGREES_SQL}) d ORDER BY "inDegree" DESC, id LIMIT 33
"""


def daily_in_degrees_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily arrivals on the 16 earliest service days, first 33 rows."""
    return ranking.daily_in_degrees_head(stored_edges(spark, tables_dir), days=16, k=33)


DAILY_IN_DEGREES_HEAD_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY start_date, id) AS INT) AS rank, id, "inDegree", start_date
FROM ({DAILY_IN_DEGREES_SQL}) d
WHERE start_date IN (SELECT DISTINCT start_date FROM ({EDGES_SQL}) e ORDER BY start_date LIMIT 16)
ORDER BY start_date, id LIMIT 33
"""


def top_routes_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three busiest routes of every service day."""
    return ranking.top_routes_per_day(stored_edges(spark, tables_dir), k=3)


TOP_ROUTES_PER_DAY_SQL = f"""
SELECT start_date, rank, src, dst, count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY start_date ORDER BY count DESC, src, dst) AS INT) AS rank
  FROM ({DAILY_ROUTE_COUNTS_SQL}) r) x WHERE rank <= 3
"""


def busiest_stations_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five busiest start stations of each month."""
    return ranking.busiest_stations_by_month(ride_store(spark, tables_dir), k=5)


BUSIEST_STATIONS_BY_MONTH_SQL = """
SELECT month, rank, id, rides FROM (
  SELECT month, id, rides, CAST(row_number() OVER (PARTITION BY month ORDER BY rides DESC, id) AS INT) AS rank
  FROM (SELECT strftime(start_date, '%Y-%m') AS month, start_station_id AS id, count(*) AS rides
        FROM ride_store GROUP BY ALL) c) x
WHERE rank <= 5
"""


def network_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busiest day-routes, busiest destinations and early daily arrivals, in one table."""
    from pedalflow.plans.network_report import network_report as report, report_table

    return report_table(report(station_store(spark, tables_dir), ride_store(spark, tables_dir)))


NETWORK_REPORT_SQL = f"""
SELECT 'top_routes' AS section, rank, start_date, src, dst, count AS n FROM ({TOP_ROUTES_SQL}) a
UNION ALL
SELECT 'top_destinations', rank, NULL, NULL, id, "inDegree" FROM ({TOP_DESTINATIONS_SQL}) b
UNION ALL
SELECT 'daily_in_degrees', rank, start_date, NULL, id, "inDegree" FROM ({DAILY_IN_DEGREES_HEAD_SQL}) c
"""


def round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, rides returning to their start and their share."""
    return usage.round_trips(stored_edges(spark, tables_dir))


ROUND_TRIPS_SQL = f"""
SELECT src AS id, count(*) AS edges, count(*) FILTER (WHERE src = dst) AS round_trips,
       count(*) FILTER (WHERE src = dst) / count(*) AS share
FROM ({EDGES_SQL}) e GROUP BY src
"""


def reciprocal_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station pairs ridden both ways with the count each way."""
    return usage.reciprocal_routes(stored_edges(spark, tables_dir))


RECIPROCAL_ROUTES_SQL = f"""
WITH r AS (SELECT src, dst, count(*) AS n FROM ({EDGES_SQL}) e WHERE src <> dst GROUP BY ALL)
SELECT x.src AS a, x.dst AS b, x.n AS ab, y.n AS ba FROM r x JOIN r y ON x.src = y.dst AND x.dst = y.src
WHERE x.src < x.dst
"""


def open_rides_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreturned bikes per start day and station."""
    return usage.open_rides_daily(ride_store(spark, tables_dir))


OPEN_RIDES_DAILY_SQL = """
SELECT start_date, start_station_id, count(*) AS n FROM ride_store WHERE ended_at IS NULL GROUP BY ALL
"""


def unregistered_end_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End ids that are not registered stations, with counts and day range."""
    return usage.unregistered_end_stations(ride_store(spark, tables_dir), station_store(spark, tables_dir))


UNREGISTERED_END_STATIONS_SQL = """
SELECT end_station_id, count(*) AS rides, min(start_date) AS first_date, max(start_date) AS last_date
FROM ride_store
WHERE end_station_id IS NOT NULL AND end_station_id NOT IN (SELECT station_id FROM station_store)
GROUP BY end_station_id
"""


def route_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance and mean speed of routes between registered stations."""
    return usage.route_distances(stored_edges(spark, tables_dir), station_store(spark, tables_dir))


ROUTE_DISTANCES_SQL = f"""
WITH r AS (SELECT src, dst, count(*) AS rides, avg(duration) FILTER (WHERE duration > 0) AS mean_s
           FROM ({EDGES_SQL}) e WHERE src <> dst GROUP BY ALL),
g AS (SELECT r.*, radians(CAST(s.latitude AS DOUBLE)) AS p1, radians(CAST(d.latitude AS DOUBLE)) AS p2,
             radians(CAST(d.longitude AS DOUBLE)) - radians(CAST(s.longitude AS DOUBLE)) AS dl
      FROM r JOIN station_store s ON r.src = s.station_id JOIN station_store d ON r.dst = d.station_id),
k AS (SELECT *, 2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((p2 - p1) / 2), 2) + cos(p1) * cos(p2) * pow(sin(dl / 2), 2)))) AS distance_km FROM g)
SELECT src, dst, distance_km, rides, distance_km / (mean_s / 3600.0) AS mean_speed_kmh FROM k
"""


def duration_percentiles_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact nearest-rank median and 90th percentile duration per route."""
    return usage.duration_percentiles_by_route(stored_edges(spark, tables_dir))


DURATION_PERCENTILES_BY_ROUTE_SQL = f"""
WITH v AS (SELECT src, dst, duration, row_number() OVER (PARTITION BY src, dst ORDER BY duration) AS rn,
                  count(*) OVER (PARTITION BY src, dst) AS n
           FROM ({EDGES_SQL}) e WHERE duration IS NOT NULL)
SELECT src, dst, any_value(n) AS n,
       min(duration) FILTER (WHERE rn >= (n + 1) // 2) AS p50,
       min(duration) FILTER (WHERE rn >= (9 * n + 9) // 10) AS p90
FROM v GROUP BY src, dst
"""


def hourly_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rides per start station and hour of day."""
    return usage.hourly_departures(ride_store(spark, tables_dir))


HOURLY_DEPARTURES_SQL = """
SELECT start_station_id, CAST(hour(started_at) AS INT) AS hour, count(*) AS rides FROM ride_store GROUP BY ALL
"""


def weekday_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average rides per weekday and hour."""
    return usage.weekday_hour_profile(ride_store(spark, tables_dir))


WEEKDAY_HOUR_PROFILE_SQL = """
WITH s AS (SELECT CAST(isodow(start_date) AS INT) AS weekday, CAST(hour(started_at) AS INT) AS hour, count(*) AS rides
           FROM ride_store GROUP BY ALL),
d AS (SELECT CAST(isodow(start_date) AS INT) AS weekday, count(DISTINCT start_date) AS days FROM ride_store GROUP BY ALL)
SELECT weekday, hour, rides, days, rides / days AS mean_rides FROM s JOIN d USING (weekday)
"""


def monthly_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly volume, unreturned bikes, routes, ride time and active stations."""
    return usage.monthly_usage(ride_store(spark, tables_dir))


MONTHLY_USAGE_SQL = """
SELECT strftime(start_date, '%Y-%m') AS month, count(*) AS rides, count(end_station_id) AS edges,
       count(*) FILTER (WHERE ended_at IS NULL) AS unreturned,
       count(DISTINCT (start_station_id, end_station_id)) FILTER (WHERE end_station_id IS NOT NULL) AS distinct_routes,
       coalesce(sum(duration), 0) AS total_duration, count(DISTINCT start_station_id) AS active_stations
FROM ride_store GROUP BY 1
"""


def daily_network_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily edges, distinct routes, self-loops and active stations."""
    return usage.daily_network_metrics(stored_edges(spark, tables_dir))


DAILY_NETWORK_METRICS_SQL = f"""
WITH e AS ({EDGES_SQL}),
a AS (SELECT start_date, count(*) AS edges, count(DISTINCT (src, dst)) AS distinct_routes,
             count(*) FILTER (WHERE src = dst) AS self_loops FROM e GROUP BY 1),
s AS (SELECT start_date, count(DISTINCT id) AS active_stations
      FROM (SELECT start_date, src AS id FROM e UNION ALL SELECT start_date, dst FROM e) u GROUP BY 1)
SELECT start_date, edges, distinct_routes, self_loops, active_stations FROM a JOIN s USING (start_date)
"""


def route_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides, ride time and day range per route."""
    return usage.route_totals(stored_edges(spark, tables_dir))


ROUTE_TOTALS_SQL = f"""
SELECT src, dst, count(*) AS rides, sum(duration) AS total_duration, min(start_date) AS first_date,
       max(start_date) AS last_date
FROM ({EDGES_SQL}) e GROUP BY src, dst
"""



def rebalancing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average departures, arrivals and net flow per station, weekday and hour."""
    return usage.rebalancing_profile(ride_store(spark, tables_dir))


REBALANCING_PROFILE_SQL = """
WITH f AS (
  SELECT start_station_id AS id, CAST(isodow(start_date) AS INT) AS weekday, CAST(hour(started_at) AS INT) AS hour,
         1 AS dep, 0 AS arr FROM ride_store
  UNION ALL
  SELECT end_station_id, CAST(isodow(CAST(ended_at AS DATE)) AS INT), CAST(hour(ended_at) AS INT), 0, 1
  FROM ride_store WHERE end_station_id IS NOT NULL AND ended_at IS NOT NULL),
c AS (SELECT id, weekday, hour, sum(dep) AS d, sum(arr) AS a FROM f GROUP BY ALL),
n AS (SELECT CAST(isodow(start_date) AS INT) AS weekday, count(DISTINCT start_date) AS days FROM ride_store GROUP BY ALL)
SELECT id, weekday, hour, d / days AS mean_departures, a / days AS mean_arrivals, (a - d) / days AS mean_net
FROM c JOIN n USING (weekday)
"""
