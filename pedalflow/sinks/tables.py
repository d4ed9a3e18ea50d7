"""The stored ride and station tables as Parquet folders.

The ride table is partitioned by ``start_month`` (``yyyy-MM`` of
``start_date``), so loads and reports that filter on dates read only the
months they need. The station table is a small unpartitioned dimension.
Parquet enforces neither keys nor NOT NULL; ``pedalflow.operators.constraints``
checks those rules before every append.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalflow.functions.timestamps import month_label
from pedalflow.schemas import RIDE_PARTITION, RIDE_TABLE_SCHEMA, STATION_TABLE_SCHEMA


def _exists(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """Whether there is a table at ``path``; an empty one has no file to read a schema from."""
    try:
        return bool(spark.read.schema(schema).parquet(path).columns)
    except AnalysisException:
        return False


def ensure_table(spark: SparkSession, path: str, schema: T.StructType, partition: str | None = None) -> bool:
    """Create an empty table at ``path`` unless one exists; existing rows are left alone.

    Returns True when the table was created.
    """
    if _exists(spark, path, schema):
        return False
    empty = spark.createDataFrame([], schema)
    if partition is not None:
        empty = empty.withColumn(partition, F.lit(None).cast("string"))
        empty.write.mode("errorifexists").partitionBy(partition).parquet(path)
    else:
        empty.write.mode("errorifexists").parquet(path)
    return True


def ensure_ride_table(spark: SparkSession, path: str) -> bool:
    return ensure_table(spark, path, RIDE_TABLE_SCHEMA, RIDE_PARTITION)


def ensure_station_table(spark: SparkSession, path: str) -> bool:
    return ensure_table(spark, path, STATION_TABLE_SCHEMA)


def read_rides(spark: SparkSession, path: str) -> DataFrame:
    """The stored ride table with its partition column (read as text)."""
    schema = T.StructType(RIDE_TABLE_SCHEMA.fields + [T.StructField(RIDE_PARTITION, T.StringType())])
    return spark.read.schema(schema).parquet(path)


def read_stations(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STATION_TABLE_SCHEMA).parquet(path)


def append_rides(rides: DataFrame, path: str) -> None:
    """Append rides (``rides_id`` plus the seven columns) in one write, by column name, with few files for each month."""
    cols = [f.name for f in RIDE_TABLE_SCHEMA.fields]
    out = rides.select(*[F.col(c).cast(RIDE_TABLE_SCHEMA[c].dataType) for c in cols]).withColumn(
        RIDE_PARTITION, month_label("start_date")
    )
    out.hint("rebalance", RIDE_PARTITION).write.mode("append").partitionBy(RIDE_PARTITION).parquet(path)


def append_stations(stations: DataFrame, path: str) -> None:
    """Append stations in one write, by column name, in the stored types."""
    cols = [f.name for f in STATION_TABLE_SCHEMA.fields]
    stations.select(*[F.col(c).cast(STATION_TABLE_SCHEMA[c].dataType) for c in cols]).write.mode("append").parquet(path)


def write_rides_table(rides: DataFrame, path: str) -> None:
    """Write a new ride table (fails if ``path`` exists)."""
    cols = [f.name for f in RIDE_TABLE_SCHEMA.fields]
    rides.select(*cols).withColumn(RIDE_PARTITION, month_label("start_date")).write.mode(
        "errorifexists"
    ).partitionBy(RIDE_PARTITION).parquet(path)
