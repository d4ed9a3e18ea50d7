"""Outages, recovered records and replaced months. All rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from pedalflow.functions.geo import cells_around, great_circle_km, grid_cell
from pedalflow.operators.anomalies import station_outages
from pedalflow.operators.recovery import repair_trips
from pedalflow.operators.trips import normalize_trips
from pedalflow.plans.recovery import recover_rejected_trips
from pedalflow.plans.republished import replace_republished_months
from pedalflow.schemas import RIDE_COLUMNS, STATION_FEED_SCHEMA, TRIP_FEED_SCHEMA
from pedalflow.sinks.tables import read_rides
from pedalflow.sinks.versions import current_version


def _trips(spark, rows, month="2024/03"):
    """``rows``: start text, station and, if it matters, latitude and longitude."""
    full = [(at, None, None, station, "n", "x", *(place or (0.0, 0.0)), None, None, None, None, None) for at, station, *place in rows]
    return spark.createDataFrame(full, TRIP_FEED_SCHEMA).withColumn("feed_month", F.lit(month))


def _stored(spark, rows, first=10):
    rides = normalize_trips(_trips(spark, rows)).coalesce(1)
    return rides.select((F.monotonically_increasing_id() + first).alias("rides_id"), *RIDE_COLUMNS)


def _stations(spark, *rows):
    return spark.createDataFrame(rows, "station_id string, capacity short, latitude double, longitude double, name string, address string")


def test_outages(spark):
    start = dt.datetime(2024, 3, 30, 22)
    at = lambda minutes: str(start + dt.timedelta(minutes=minutes))
    # Station b has every second ride, but none from minute 100 to 160 and none after minute 300.
    rows = [(at(m), "a") for m in range(400)] + [(at(m), "b") for m in range(301) if not 100 < m < 160]
    rides = _stored(spark, rows)
    found = {(r.id, str(r.since), r.until and str(r.until), r.others): r.missed for r in station_outages(rides.unionByName(rides)).collect()}
    here = sum(1 for _, s in rows if s == "b")
    assert found == {("b", at(100), at(160), 59): 59 * here / 400, ("b", at(300), None, 99): 99 * here / 400}
    assert station_outages(rides.where("start_station_id = 'a'")).count() == 0 and station_outages(rides.limit(0)).count() == 0


def test_cells_hold_every_near_point(spark):
    points = [(la + i * 0.003, lo + j * 0.003) for la, lo in ((55.9, -3.2), (0.0, 179.997), (0.0, -179.997), (89.99, 20.0), (89.99, -160.0)) for i in range(3) for j in range(3)]
    a = spark.createDataFrame(points, "lat double, lon double").withColumn("cell", grid_cell(F.col("lat"), F.col("lon"), 0.5))
    b = spark.createDataFrame(points, "lat2 double, lon2 double")
    near = great_circle_km(F.col("lat"), F.col("lon"), F.col("lat2"), F.col("lon2")) <= 0.5
    every = a.join(b, near)
    assert every.count() > len(points)
    assert every.where(~F.array_contains(cells_around(F.col("lat2"), F.col("lon2"), 0.5), F.col("cell"))).count() == 0


def test_records_are_repaired(spark):
    stations = _stations(spark, ("1", 9, 55.95, -3.2, "n", None), ("2", 9, 55.95, -3.2, "n", None), (" 3", 9, 55.96, -3.2, "n", None), ("3", 9, 10.0, 10.0, "n", None))
    when = "2024-03-01 08:00:00"
    rows = [
        (f" {when}+00:00", "1"), (when, " 1 "), (when, " 3"), (when, "9001"), ("n/a", "1"), (None, None),
        (when, None, 55.9502, -3.2), (when, None, 55.951, -3.2), (when, None, None, None), (when, None, 555.0, float("nan")), (when, None, 0.0, 0.0), (when, "8", 55.95, -3.2),
    ]
    found = {(r.started_at, r.start_station_id, str(r.start_station_latitude)): (r.repaired_start, r.repaired_station) for r in repair_trips(_trips(spark, rows), stations).collect()}
    assert len(found) == len(rows)
    assert [found[at, station, str(place[0] if place else 0.0)] for at, station, *place in rows] == [
        (when, "1"), (when, "1"), (when, " 3"), (when, None), (None, "1"), (None, None),
        (when, "1"), (when, None), (when, None), (when, None), (when, None), (when, None),
    ]


def test_recovered_rides_are_new(spark, scratch):
    late = [(60, "1710000000", ([(None, 5, -3.0, 56.0, "late", "7")],))]
    stations = _stations(spark, ("1", 9, 55.95, -3.2, "n", None))
    day = "2024-03-0%d 08:00:00"
    feed = _trips(spark, [(day % 1, "1"), (day % 1, " 1"), (day % 2, "1 "), (day % 3, "1 "), (day % 3, " 1"), (day % 4, "7"), (day % 5, "8")])
    found = recover_rejected_trips(feed, spark.createDataFrame(late, STATION_FEED_SCHEMA), stations, _stored(spark, [(day % 2, "1")]), f"{scratch}/rejects")
    assert sorted((str(r.started_at), r.start_station_id) for r in found.collect()) == [(day % 3, "1"), (day % 4, "7")]
    assert [(r.start_station_id, r.reason) for r in spark.read.parquet(f"{scratch}/rejects").collect()] == [("8", "unknown_start_station")]


def test_whole_months_are_replaced(spark, scratch):
    stations = _stations(spark, ("1", 9, 55.95, -3.2, "n", None))
    feb, mar, apr = "2024-02-10 08:00:00", "2024-03-%02d 08:00:00", "2024-04-10 08:00:00"
    stored = _stored(spark, [(feb, "1"), (feb, "1"), (mar % 1, "1"), (mar % 1, "1"), (mar % 2, "1"), (apr, "1")])
    feed = _trips(spark, [(mar % 1, "1"), (mar % 3, "1"), (mar % 3, "1")]).unionByName(_trips(spark, [(mar % 4, "1"), (apr, "1"), (apr, "x")], "2024/04"))
    root = f"{scratch}/rides"
    version = replace_republished_months(feed, stations, stored, root)
    assert current_version(spark, root, "rides") == version
    rows = {r.rides_id: str(r.started_at) for r in read_rides(spark, f"{version}/rides").collect()}
    # February and April have no complete files, so they stay; March loses one repeat and the ride of the second.
    assert {k: v for k, v in rows.items() if k <= 15} == {10: feb, 11: feb, 12: mar % 1, 15: apr}
    assert sorted(v for k, v in rows.items() if k > 15) == [mar % 3, mar % 4]
    assert {r.rides_id for r in read_rides(spark, f"{version}/withdrawn").collect()} == {13, 14}
    again = replace_republished_months(feed, stations, read_rides(spark, f"{version}/rides"), root)
    assert {r.rides_id: str(r.started_at) for r in read_rides(spark, f"{again}/rides").collect()} == rows
    assert read_rides(spark, f"{again}/withdrawn").count() == 0
