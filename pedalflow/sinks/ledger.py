"""The load position of a ride table: its greatest id and latest day, without reading the rides.

Every append leaves a note in the table's ``_ledger`` folder, which Spark skips
when it reads the table. A note names the number and size of the table's files
at that time. If they differ now, because a write stopped before its note or
someone else wrote, the position is found from the rides and noted anew.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from pedalflow.sinks.tables import read_rides

_NOTE = "files long, bytes long, top_id long, last_date date"


class Position(NamedTuple):
    top_id: int
    last_date: dt.date | None


def _extent(spark: SparkSession, path: str) -> tuple[int, int]:
    """Number and size of the files below a folder, from the file system's listing."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return 0, 0
    summary = files.getContentSummary(folder)
    return summary.getFileCount(), summary.getLength()


def _table_extent(spark: SparkSession, table: str) -> tuple[int, int]:
    (files, size), (own_files, own_size) = _extent(spark, table), _extent(spark, f"{table}/_ledger")
    return files - own_files, size - own_size


def note_position(spark: SparkSession, table: str, position: Position) -> None:
    """Note where the table stands after an append."""
    row = (*_table_extent(spark, table), *position)
    spark.createDataFrame([row], _NOTE).coalesce(1).write.mode("append").parquet(f"{table}/_ledger")


def table_position(spark: SparkSession, table: str) -> Position:
    """The greatest ``rides_id`` of a stored ride table, 0 if it is empty, and its latest start date."""
    files, size = _table_extent(spark, table)
    try:
        notes = spark.read.schema(_NOTE).parquet(f"{table}/_ledger")
        found = notes.where((F.col("files") == files) & (F.col("bytes") == size)).orderBy(F.desc("top_id")).first()
    except AnalysisException:  # no note yet
        found = None
    if found is not None:
        return Position(found.top_id, found.last_date)
    row = read_rides(spark, table).agg(F.coalesce(F.max("rides_id"), F.lit(0)), F.max("start_date")).first()
    position = Position(*row)
    note_position(spark, table, position)
    return position
