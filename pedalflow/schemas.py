"""Schemas, column lists and defaults shared by the whole library."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven data columns of a stored ride, in table order.
RIDE_COLUMNS = [
    "started_at",
    "start_station_id",
    "ended_at",
    "end_station_id",
    "duration",
    "start_date",
    "start_date_epoch",
]

# The five columns that identify a ride; start_date and its epoch follow from started_at.
RIDE_KEY = ["started_at", "start_station_id", "ended_at", "end_station_id", "duration"]

# Stored station columns, in table order.
STATION_COLUMNS = ["station_id", "capacity", "latitude", "longitude", "name", "address"]

# Fields of one monthly trip-file record, in the file's field order.
TRIP_FEED_SCHEMA = T.StructType(
    [
        T.StructField("started_at", T.StringType()),
        T.StructField("ended_at", T.StringType()),
        T.StructField("duration", T.LongType()),
        T.StructField("start_station_id", T.StringType()),
        T.StructField("start_station_name", T.StringType()),
        T.StructField("start_station_description", T.StringType()),
        T.StructField("start_station_latitude", T.DoubleType()),
        T.StructField("start_station_longitude", T.DoubleType()),
        T.StructField("end_station_id", T.StringType()),
        T.StructField("end_station_name", T.StringType()),
        T.StructField("end_station_description", T.StringType()),
        T.StructField("end_station_latitude", T.DoubleType()),
        T.StructField("end_station_longitude", T.DoubleType()),
    ]
)

STATION_ELEMENT_SCHEMA = T.StructType(
    [
        T.StructField("address", T.StringType()),
        T.StructField("capacity", T.LongType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("name", T.StringType()),
        T.StructField("station_id", T.StringType()),
    ]
)

# One nested station document as published by the feed.
STATION_FEED_SCHEMA = T.StructType(
    [
        T.StructField("ttl", T.LongType()),
        T.StructField("last_updated", T.StringType()),
        T.StructField(
            "data",
            T.StructType([T.StructField("stations", T.ArrayType(STATION_ELEMENT_SCHEMA))]),
        ),
    ]
)

def _described(name: str, kind: T.DataType, nullable: bool, comment: str) -> T.StructField:
    return T.StructField(name, kind, nullable, {"comment": comment})


# The comments are stored with the table and shown by DESCRIBE.
RIDE_TABLE_SCHEMA = T.StructType(
    [
        _described("rides_id", T.LongType(), False, "Number of the stored ride; carries no meaning"),
        _described("started_at", T.TimestampNTZType(), False, "When the bike was taken, to the millisecond"),
        _described("start_station_id", T.StringType(), False, "Registered station that the bike was taken from"),
        _described("ended_at", T.TimestampNTZType(), True, "When the bike was returned; null if it was not"),
        _described("end_station_id", T.StringType(), True, "Station that the bike was returned to, registered or not"),
        _described("duration", T.LongType(), True, "Length of the ride in seconds, as published"),
        _described("start_date", T.DateType(), False, "Date on which the ride started"),
        _described("start_date_epoch", T.LongType(), False, "Midnight of that date, in seconds since 1970, UTC"),
    ]
)

COORDINATE_TYPE = T.DecimalType(24, 21)

STATION_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.StringType(), False),
        T.StructField("capacity", T.ShortType()),
        T.StructField("latitude", COORDINATE_TYPE, False),
        T.StructField("longitude", COORDINATE_TYPE, False),
        T.StructField("name", T.StringType(), False),
        T.StructField("address", T.StringType()),
    ]
)

# Load position used when the ride table is empty: the first month of the
# published trip files and the day before the first ride to load.
DEFAULT_RESUME_PERIOD = "2018/09"
DEFAULT_CUTOFF = "2018-09-14"

# Column length limits of the stored tables (characters).
STATION_ID_MAX = 15
STATION_NAME_MAX = 255
STATION_ADDRESS_MAX = 1023
SMALLINT_MIN, SMALLINT_MAX = -32768, 32767

# Partition column of the stored ride table: the 'yyyy-MM' month of start_date.
RIDE_PARTITION = "start_month"
