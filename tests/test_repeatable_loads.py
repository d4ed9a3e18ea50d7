"""Loads that start empty, are repeated, or are stopped and go on. All rows are made up for the tests."""

from pyspark.sql import functions as F

from pedalflow.functions.timestamps import feed_timestamp
from pedalflow.operators.graph import component_labels
from pedalflow.operators.trips import normalize_trips
from pedalflow.plans.ride_load import load_rides
from pedalflow.schemas import TRIP_FEED_SCHEMA
from pedalflow.sinks.tables import ensure_ride_table, read_rides
from pedalflow.streaming.rides import on_same_days, ride_load_stream, trip_stream


def _feed(spark, *days, month="2024/03"):
    rows = [(f"{d} 08:00:00", f"{d} 08:10:00", 600, "1", "n", "x", 0.0, 0.0, "1", "n", "x", 0.0, 0.0) for d in days]
    return spark.createDataFrame(rows, TRIP_FEED_SCHEMA).withColumn("feed_month", F.lit(month))


def _stations(spark):
    return spark.createDataFrame([("1",)], "station_id string")


def test_load_after_an_empty_first_load(spark, scratch):
    target = f"{scratch}/rides"
    assert load_rides(spark, _feed(spark), _stations(spark), target).appended.count() == 0
    assert not ensure_ride_table(spark, target)
    load_rides(spark, _feed(spark, "2024-03-01"), _stations(spark), target)
    assert read_rides(spark, target).count() == 1


def test_ride_in_an_earlier_file_is_loaded_and_every_row_is_counted(spark, scratch):
    target = f"{scratch}/rides"
    load_rides(spark, _feed(spark, "2024-03-01"), _stations(spark), target)
    later = _feed(spark, "2024-03-05", month="2024/02").unionByName(_feed(spark, "2024-03-01"))
    load = load_rides(spark, later, _stations(spark), target)
    assert sum(r.n for r in load.report.collect()) == 2
    assert read_rides(spark, target).count() == 2


def test_stream_restarted_before_a_file_with_earlier_days(spark, scratch):
    source, target, state = (f"{scratch}/{x}" for x in ("in", "rides", "state"))
    for day in ("2024-03-20", "2024-03-10"):
        _feed(spark, day).write.mode("append").parquet(source)
        ride_load_stream(trip_stream(spark, source, _feed(spark).schema), _stations(spark), target, state)
    assert {str(r.start_date) for r in read_rides(spark, target).collect()} == {"2024-03-20", "2024-03-10"}


def test_stored_rides_on_the_days_of_a_batch_are_found_in_place(spark, scratch, capsys):
    target = f"{scratch}/rides"
    load_rides(spark, _feed(spark, "2024-03-01", "2024-03-02", "2024-04-02"), _stations(spark), target)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables of any size
    try:
        found = on_same_days(read_rides(spark, target), normalize_trips(_feed(spark, "2024-03-02", "2024-03-03")))
        found.explain()
        assert [str(r.start_date) for r in found.collect()] == ["2024-03-02"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" not in capsys.readouterr().out


def test_time_with_a_line_break_is_no_time(spark):
    times = spark.createDataFrame([("2023-03-02 08:00:00\n",), ("2023-03-02 08:00:00",)], "t string")
    assert [r[0] is None for r in times.select(feed_timestamp("t")).collect()] == [True, False]


def test_long_chain_is_one_component(spark):
    chain = spark.range(1000).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    labels = component_labels(chain.where("src != 500"))
    assert {(r[0], r[1]) for r in labels.groupBy("component").count().collect()} == {(0, 501), (501, 500)}
