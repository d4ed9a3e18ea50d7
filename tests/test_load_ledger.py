"""The noted load position of a ride table, and what happens when it is lost or out of date."""

import datetime as dt

from pedalflow.plans.ride_load import load_rides
from pedalflow.schemas import RIDE_COLUMNS, TRIP_FEED_SCHEMA
from pedalflow.sinks import ledger
from pedalflow.sinks.tables import append_rides, read_rides


def _feed(spark, *days):
    rows = [(f"{d} 08:00:00", f"{d} 08:10:00", 600, "1", "n", "x", 0.0, 0.0, "1", "n", "x", 0.0, 0.0) for d in days]
    return spark.createDataFrame(rows, TRIP_FEED_SCHEMA)


def test_position_is_noted_and_found_again(spark, scratch, monkeypatch):
    target, stations = f"{scratch}/rides", spark.createDataFrame([("1",)], "station_id string")
    load_rides(spark, _feed(spark, "2024-03-01", "2024-03-02"), stations, target)
    load_rides(spark, _feed(spark, "2024-03-02", "2024-04-03"), stations, target)
    expected = ledger.Position(3, dt.date(2024, 4, 3))
    with monkeypatch.context() as only_notes:
        only_notes.setattr(ledger, "read_rides", None)  # a scan of the rides would fail
        assert ledger.table_position(spark, target) == expected
    # An append without a note, as after a stop between the two.
    late = read_rides(spark, target).where("rides_id = 3").selectExpr("rides_id + 4 AS rides_id", *RIDE_COLUMNS)
    append_rides(late, target)
    assert ledger.table_position(spark, target) == ledger.Position(7, dt.date(2024, 4, 3))
    # An earlier cutoff doesn't move the position back.
    load_rides(spark, _feed(spark, "2024-02-01"), stations, target, cutoff="2024-01-31")
    assert ledger.table_position(spark, target) == ledger.Position(8, dt.date(2024, 4, 3))
    assert read_rides(spark, target).count() == 5
