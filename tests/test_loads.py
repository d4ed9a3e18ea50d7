"""Load plans: idempotence, all-or-nothing writes and staged CSV round trips."""

import pytest
from pyspark.sql import functions as F

from pedalflow.operators.station_history import merge_stations_latest, replay_station_loads
from pedalflow.plans.ride_load import LoadRejected, load_rides
from pedalflow.plans.station_load import load_stations
from pedalflow.schemas import STATION_FEED_SCHEMA, TRIP_FEED_SCHEMA
from pedalflow.sinks.tables import read_rides, read_stations


def _doc(spark, updated, elements):
    """A made-up station document; elements are (station_id, capacity, lat, lon, name, address)."""
    stations = [
        {"address": a, "capacity": c, "lon": lon, "lat": lat, "name": n, "station_id": s}
        for s, c, lat, lon, n, a in elements
    ]
    return spark.createDataFrame([(10, str(updated), {"stations": stations})], STATION_FEED_SCHEMA)


def _trips(spark, rows):
    full = [(s, e, d, a, "n", "x", 0.0, 0.0, b, "n", "x", 0.0, 0.0) for s, a, e, b, d in rows]
    return spark.createDataFrame(full, TRIP_FEED_SCHEMA).withColumn("feed_month", F.lit("2024/03"))


def test_station_load_is_insert_only_and_round_trips(spark, scratch):
    target = f"{scratch}/stations"
    first = _doc(spark, 100, [("1", 10, 55.1, -3.2, "One", None)])
    load_stations(spark, first, target, f"{scratch}/csv1")
    feed = first.unionByName(_doc(spark, 200, [
        ("1", 12, 55.1, -3.2, "Renamed", None),
        ("2", 5, 55.2, -3.1, "Two", "Dock 2"),
        ("2", 5, 55.2, -3.1, "Two", "Dock 2"),
        ("3", None, 55.3, -3.0, 'The "Hub", East', None),
        ("4", 7, 55.4, -3.0, "  spaced\ttab  ", ""),
        (None, 1, 55.0, -3.0, "no id", None),
    ]))
    appended = load_stations(spark, feed, target, f"{scratch}/csv2").appended
    rows = {r.station_id: r for r in appended.collect()}
    assert set(rows) == {"2", "3", "4"}
    assert rows["3"].name == 'The "Hub", East' and rows["3"].capacity is None and rows["3"].address is None
    assert rows["4"].name == "  spaced\ttab  " and rows["4"].address == ""
    stored = {r.station_id: r.name for r in read_stations(spark, target).collect()}
    assert stored["1"] == "One"
    again = load_stations(spark, feed, target, f"{scratch}/csv3").appended
    assert again.count() == 0 and len(again.columns) == 6


@pytest.mark.parametrize(
    "bad",
    [
        [("4", 10, 55.0, -3.0, "A", None), ("4", 11, 55.0, -3.0, "A", None)],
        [("5", 40000, 55.0, -3.0, "A", None)],
        [("X" * 16, 1, 55.0, -3.0, "A", None)],
        [("6", 1, 55.0, -3.0, None, None)],
    ],
    ids=["key_conflict", "capacity", "long_id", "null_name"],
)
def test_station_load_rejects_and_writes_nothing(spark, scratch, bad):
    target = f"{scratch}/stations"
    load_stations(spark, _doc(spark, 1, [("1", 1, 55.0, -3.0, "One", None)]), target, f"{scratch}/c1")
    with pytest.raises(LoadRejected):
        load_stations(spark, _doc(spark, 2, [("2", 1, 55.0, -3.0, "Two", None)] + bad), target, f"{scratch}/c2")
    assert read_stations(spark, target).count() == 1


def test_ride_load_twice_appends_nothing(spark, scratch):
    stations = spark.createDataFrame([("1",), ("2",)], "station_id string")
    feed = _trips(spark, [
        ("2024-03-01 08:00:00.000000+00:00", "1", "2024-03-01 08:10:00.000000+00:00", "2", 600),
        ("2024-03-01 08:00:00.000900+00:00", "1", "2024-03-01 08:10:00.000000+00:00", "2", 600),
        ("2024-03-02 09:00:00.000000+00:00", "2", None, None, None),
        ("2024-03-02 09:00:00.000000+00:00", "3", None, None, None),
    ])
    target = f"{scratch}/rides"
    first = load_rides(spark, feed, stations, target)
    assert first.appended.count() == 2
    report = {r.reason: r.n for r in first.report.collect()}
    assert report == {"unparsed_start": 0, "unknown_start_station": 1, "on_or_before_cutoff": 0,
                      "repeated": 1, "already_stored": 0, "appended": 2}
    # The second run resumes after 2024-03-02, and re-reading that day adds nothing either.
    assert load_rides(spark, feed, stations, target).appended.count() == 0
    assert load_rides(spark, feed, stations, target, inclusive=True).appended.count() == 0
    stored = read_rides(spark, target)
    assert stored.count() == 2
    assert sorted(r.rides_id for r in stored.collect()) == [1, 2]


def test_ride_load_rejects_whole_batch(spark, scratch):
    stations = spark.createDataFrame([("1",)], "station_id string")
    feed = _trips(spark, [
        ("2024-03-01 08:00:00.000000+00:00", "1", None, None, None),
        ("2024-03-01 09:00:00.000000+00:00", "1", None, "E" * 16, None),
    ])
    target = f"{scratch}/rides"
    with pytest.raises(LoadRejected):
        load_rides(spark, feed, stations, target)
    assert read_rides(spark, target).count() == 0


def _replay_by_hand(docs, stored_ids):
    """One insert-only load per document, in time order."""
    table, added = set(stored_ids), {}
    for updated, elements in sorted(docs):
        rows = {e for e in elements if e[0] is not None}
        new = {e for e in rows if e[0] not in table}
        ids = [e[0] for e in new]
        bad = len(ids) != len(set(ids)) or any(
            len(e[0]) > 15 or e[4] is None or (e[1] is not None and not -32768 <= e[1] <= 32767) for e in new
        )
        if bad:
            continue
        for e in new:
            table.add(e[0])
            added[e[0]] = (updated, e)
    return added


def test_replay_matches_one_by_one(spark):
    docs = [
        (1, [("1", 1, 55.0, -3.0, "A", None), ("2", 2, 55.0, -3.0, "B", None)]),
        (2, [("3", 1, 55.0, -3.0, "C", None), ("3", 2, 55.0, -3.0, "C", None), ("4", 1, 55.0, -3.0, "D", None)]),
        (3, [("3", 1, 55.0, -3.0, "C", None), ("4", 9, 55.0, -3.0, "D2", None)]),
        (4, [("5", 1, 55.0, -3.0, None, None), ("4", 1, 55.0, -3.0, "D3", None)]),
        (5, [("5", 1, 55.0, -3.0, "E", None), ("2", 7, 55.0, -3.0, "B2", None)]),
    ]
    feed = None
    for updated, elements in docs:
        d = _doc(spark, updated, elements)
        feed = d if feed is None else feed.unionByName(d)
    stored = spark.createDataFrame([("1", 1, 55.0, -3.0, "A", None)], STATION_COLUMNS_DDL)
    got = {r.station_id: (r.added_by, r.name) for r in replay_station_loads(feed, stored).collect()}
    want = {k: (u, e[4]) for k, (u, e) in _replay_by_hand(docs, {"1"}).items()}
    assert got == want


STATION_COLUMNS_DDL = "station_id string, capacity int, latitude double, longitude double, name string, address string"


def test_merge_takes_newest_valid_listing(spark):
    feed = _doc(spark, 1, [("1", 1, 55.0, -3.0, "A", None), ("2", 2, 55.0, -3.0, "B", None)]).unionByName(
        _doc(spark, 2, [("1", 3, 55.0, -3.0, "A2", None), ("2", 2, 55.0, -3.0, None, None),
                        ("3", 1, 55.0, -3.0, "C", None), ("3", 2, 55.0, -3.0, "C", None)]))
    stored = spark.createDataFrame([("1", 1, 55.0, -3.0, "A", None), ("9", 1, 55.0, -3.0, "Z", None)], STATION_COLUMNS_DDL)
    got = {r.station_id: (r.capacity, r.name) for r in merge_stations_latest(feed, stored).collect()}
    assert got == {"1": (3, "A2"), "2": (2, "B"), "9": (1, "Z")}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_replay_matches_one_by_one_on_documents(spark, data_root, scale):
    from pedalflow.jobs.common import station_feed, station_store

    feed = station_feed(spark, f"{data_root}/{scale}")
    stored = station_store(spark, f"{data_root}/{scale}")
    docs = {}
    for row in feed.collect():
        if row.data is None or row.data.stations is None:
            continue
        elements = [(s.station_id, s.capacity, s.lat, s.lon, s.name, s.address) for s in row.data.stations]
        docs[int(row.last_updated)] = elements
    want = _replay_with_lengths(sorted(docs.items()), {r.station_id for r in stored.collect()})
    got = {r.station_id: (r.added_by, r.name) for r in replay_station_loads(feed, stored).collect()}
    assert got == {k: (u, e[4]) for k, (u, e) in want.items()}


def _replay_with_lengths(docs, stored_ids):
    """One insert-only load per document, with every station table rule."""
    table, added = set(stored_ids), {}
    for updated, elements in docs:
        new = {e for e in elements if e[0] is not None and e[0] not in table}
        ids = [e[0] for e in new]
        bad = len(ids) != len(set(ids)) or any(
            len(e[0]) > 15
            or e[4] is None
            or len(e[4]) > 255
            or (e[5] is not None and len(e[5]) > 1023)
            or (e[1] is not None and not -32768 <= e[1] <= 32767)
            or e[2] is None
            or e[3] is None
            for e in new
        )
        if bad:
            continue
        for e in new:
            table.add(e[0])
            added[e[0]] = (updated, e)
    return added


def test_load_report_laws(spark, data_root):
    from pedalflow.jobs import loads
    from pedalflow.jobs.common import trip_feed

    tables = f"{data_root}/sf0.01"
    report = {r.reason: r.n for r in loads.ride_load_report(spark, tables).collect()}
    assert list(report) == ["unparsed_start", "unknown_start_station", "on_or_before_cutoff", "repeated",
                            "already_stored", "appended"]
    assert sum(report.values()) == trip_feed(spark, tables).count()
    assert report["appended"] == loads.assign_ride_ids(spark, tables).count()


def test_empty_and_missing_station_lists_give_no_rows(spark):
    from pedalflow.operators.stations import flatten_stations, new_stations

    feed = spark.createDataFrame([(10, "1", {"stations": []}), (10, "2", None)], STATION_FEED_SCHEMA)
    stored = spark.createDataFrame([("1", 1, 55.0, -3.0, "A", None)], STATION_COLUMNS_DDL)
    flat = flatten_stations(feed)
    assert flat.count() == 0
    out = new_stations(flat, stored)
    assert out.count() == 0
    assert out.columns == ["station_id", "capacity", "latitude", "longitude", "name", "address"]
