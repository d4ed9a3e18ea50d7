import datetime as dt

from pyspark.sql import functions as F

from pedalflow.functions.timestamps import day_epoch, epoch_micros, feed_timestamp


def test_feed_timestamp_rules(spark):
    # Made up for the test: valid, padded, offset, cut, impossible and junk texts.
    texts = [
        ("2024-03-01 08:00:00.123456+00:00", dt.datetime(2024, 3, 1, 8, 0, 0, 123000)),
        ("2024-03-01 08:00:00.123999+00:00", dt.datetime(2024, 3, 1, 8, 0, 0, 123000)),
        ("  2024-03-02 00:30:00.000000+01:00 ", dt.datetime(2024, 3, 2, 0, 30)),
        ("2024-03-02 08:00:00+00:00", None),
        ("2024-03-02 08:00:00.5", dt.datetime(2024, 3, 2, 8, 0, 0, 500000)),
        ("2023-13-01 00:00:00.000", None),
        ("2023-02-29 00:00:00.000", None),
        ("2024-03-31 01:30:00.000000+00:00", dt.datetime(2024, 3, 31, 1, 30)),
        ("n/a", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "s string")
    got = [r[0] for r in df.select(feed_timestamp("s")).collect()]
    assert got == [want for _, want in texts]


def test_day_epoch_is_utc_and_64_bit(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 1),), (dt.date(2040, 7, 1),), (dt.date(1970, 1, 1),)], "d date")
    got = [r[0] for r in df.select(day_epoch("d")).collect()]
    assert got == [1709251200, 2224713600, 0]


def test_epoch_micros_ignores_session_zone(spark):
    # 01:00 to 03:00 on the morning clocks change in London is two wall-clock hours.
    df = spark.createDataFrame([(dt.datetime(2024, 3, 31, 1, 0), dt.datetime(2024, 3, 31, 3, 0, 0, 250000))], "a timestamp_ntz, b timestamp_ntz")
    (diff,) = df.select(((epoch_micros("b") - epoch_micros("a")) / 1e6)).first()
    assert diff == 7200.25
    assert df.select(F.lit(1)).count() == 1
