"""Reading the published JSON files.

Trip files are JSON Lines, one file per month at ``.../yyyy/MM.json``, or for
large months any number of files in ``.../year=yyyy/month=MM/``. They are read in one scan over all months with a declared schema (never
inferred), in permissive mode: a malformed line becomes one row of nulls
instead of failing the job. The month comes from each row's file path via the
``_metadata`` column. Station documents are indented JSON, one document per
file, read whole with ``multiLine``.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalflow.schemas import STATION_FEED_SCHEMA, TRIP_FEED_SCHEMA

# File paths of monthly trip files end in yyyy/MM.json, yyyy/MM.json.gz or year=yyyy/month=MM/<any name>.
MONTH_FILE_PATTERN = r"(\d{4})/(?:month=)?(\d{2})(?:\.json(?:\.gz)?|(?<=/month=\d\d)/[^/]+)$"


def schema_from_json_file(spark: SparkSession, path: str) -> T.StructType:
    """Load a Spark schema written as JSON (``StructType.json()``) from any filesystem."""
    text = spark.read.text(path, wholetext=True).first()[0]
    return T.StructType.fromJson(json.loads(text))


def read_trips(
    spark: SparkSession,
    paths: str | list[str],
    schema: T.StructType = TRIP_FEED_SCHEMA,
    *,
    multiline: bool = False,
    with_month: bool = True,
) -> DataFrame:
    """Read trip files with a declared schema; adds ``feed_month`` (``yyyy/MM``) from the path."""
    df = (
        spark.read.schema(schema)
        .option("mode", "PERMISSIVE")
        .option("multiLine", multiline)
        .json(paths)
    )
    if not with_month:
        return df
    path = F.col("_metadata.file_path")
    month = F.concat(
        F.regexp_extract(path, MONTH_FILE_PATTERN, 1), F.lit("/"), F.regexp_extract(path, MONTH_FILE_PATTERN, 2)
    )
    return df.select(*schema.fieldNames(), month.alias("feed_month"))


def read_station_documents(
    spark: SparkSession, paths: str | list[str], schema: T.StructType = STATION_FEED_SCHEMA
) -> DataFrame:
    """Read station documents, one whole multi-line document per file.

    With the declared schema a numeric ``last_updated`` arrives as the text of
    the number; element order inside ``data.stations`` is kept.
    """
    return spark.read.schema(schema).option("multiLine", True).option("mode", "PERMISSIVE").json(paths)
