"""Reading a relational database through a query, in parallel partitions.

Spark's JDBC source cannot combine a ``query`` with partitioning, so the query
is wrapped as a ``dbtable`` subquery and split into ranges of a numeric
column. Spark turns the bounds into ``WHERE`` ranges whose first and last are
open-ended, so no row is lost at a partition edge or read twice, whatever the
bounds. The database must be reachable from every executor.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class Partitioning(NamedTuple):
    column: str
    lower: int
    upper: int
    partitions: int


def read_query(
    spark: SparkSession,
    url: str,
    sql: str,
    partitioning: Partitioning | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Run ``sql`` in the database at ``url`` and return the rows as a DataFrame."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"({sql}) q")
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partitioning is not None:
        reader = (
            reader.option("partitionColumn", partitioning.column)
            .option("lowerBound", partitioning.lower)
            .option("upperBound", partitioning.upper)
            .option("numPartitions", partitioning.partitions)
        )
    return reader.load()


# The query selecting the network's edges from the stored ride table.
EDGES_QUERY = (
    "SELECT rides_id, start_station_id AS src, end_station_id AS dst, duration, start_date "
    "FROM rides WHERE end_station_id IS NOT NULL"
)
