"""Hand-written trips: registered stations 1-4, strict cutoff 2024-02-29."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pedalflow.operators import network, trips
from pedalflow.operators.loads import ride_batch
from pedalflow.schemas import RIDE_COLUMNS, TRIP_FEED_SCHEMA

# Made up for the test, including deliberately malformed times ("n/a", a cut offset).
RAW = [
    # (name, started_at, start, ended_at, end, duration)
    ("t1", "2024-03-01 08:00:00.123456+00:00", "1", "2024-03-01 08:10:00.000000+00:00", "2", 600),
    ("t2", "2024-03-01 08:00:00.123456+00:00", "1", "2024-03-01 08:10:00.000000+00:00", "2", 600),
    ("t3", "2024-03-01 08:00:00.123999+00:00", "1", "2024-03-01 08:10:00.000000+00:00", "2", 600),
    ("t4", "2024-03-01 09:00:00.000000+00:00", "1", "2024-03-01 09:05:00.000000+00:00", "2", 300),
    ("t5", "2024-03-01 10:00:00.000000+00:00", "9", "2024-03-01 10:05:00.000000+00:00", "1", 300),
    ("t6", "2024-03-01 11:00:00.000000+00:00", "2", "2024-03-01 11:05:00.000000+00:00", "9", 300),
    ("t7", "2024-03-01 12:00:00.000000+00:00", "2", None, None, None),
    ("t8", "2024-03-01 23:55:00.000000+00:00", "3", "2024-03-02 00:05:00.000000+00:00", "3", 600),
    ("t9", "2024-03-02 07:00:00.000000+00:00", "2", "2024-03-02 07:05:00.000000+00:00", "1", 300),
    ("t10", "2024-03-02 00:30:00.000000+01:00", "1", "2024-03-02 00:35:00.000000+01:00", "2", 300),
    ("t11", "2024-03-02 08:00:00+00:00", "1", "2024-03-02 08:05:00.000000+00:00", "2", 300),
    ("t12", "n/a", "1", None, None, None),
    ("t13", "2024-02-29 12:00:00.000000+00:00", "1", "2024-02-29 12:05:00.000000+00:00", "2", 300),
]


@pytest.fixture
def raw(spark):
    rows = []
    for _, s, a, e, b, d in RAW:
        rows.append((s, e, d, a, "n", "x", 0.0, 0.0, b, "n", "x", 0.0, 0.0))
    return spark.createDataFrame(rows, TRIP_FEED_SCHEMA).withColumn("feed_month", F.lit("2024/03"))


@pytest.fixture
def stations(spark):
    return spark.createDataFrame([(s,) for s in "1234"], "station_id string")


def test_batch_and_network(spark, raw, stations):
    empty = spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in [
        ("started_at", "timestamp_ntz"), ("start_station_id", "string"), ("ended_at", "timestamp_ntz"),
        ("end_station_id", "string"), ("duration", "bigint"), ("start_date", "date"), ("start_date_epoch", "bigint")]))
    batch = ride_batch(raw, stations, empty, F.lit("2024-02-29").cast("date"))
    assert batch.count() == 7
    march_first = batch.where(F.col("start_date") == dt.date(2024, 3, 1)).select("start_date_epoch").distinct().collect()
    assert [r[0] for r in march_first] == [1709251200]
    edges = network.graph_edges(batch)
    assert edges.count() == 6
    routes = {(str(r.start_date), r.src, r.dst): r["count"] for r in network.daily_route_counts(edges).collect()}
    assert routes == {
        ("2024-03-01", "1", "2"): 2,
        ("2024-03-01", "2", "9"): 1,
        ("2024-03-01", "3", "3"): 1,
        ("2024-03-02", "1", "2"): 1,
        ("2024-03-02", "2", "1"): 1,
    }
    indeg = {r.id: r.inDegree for r in network.in_degrees(edges).collect()}
    assert indeg == {"2": 3, "1": 1, "3": 1, "9": 1}
    # Subtracting the rides from themselves leaves nothing, unreturned ride included.
    assert trips.unseen_rides(batch, batch).count() == 0


def test_inclusive_cutoff_rereads_the_day(spark, raw, stations):
    empty = trips.normalize_trips(raw).limit(0).select(*RIDE_COLUMNS)
    strict = ride_batch(raw, stations, empty, F.lit("2024-02-29").cast("date"))
    inclusive = ride_batch(raw, stations, empty, F.lit("2024-02-29").cast("date"), inclusive=True)
    assert inclusive.count() == strict.count() + 1


def test_known_start_is_exact(spark, stations):
    rides = spark.createDataFrame([(" 1",), ("1",), (None,), ("01",)], "start_station_id string")
    assert [r[0] for r in trips.keep_known_start(rides, stations).collect()] == ["1"]
