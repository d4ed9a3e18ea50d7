"""The station network: vertices, edges and their degree aggregates.

The network is a directed multigraph with a vertex per station and an edge per
stored ride that ended at a station. Parallel edges and self-loops are kept
and unregistered end stations appear as edge endpoints. Every metric here is a
``groupBy`` over the edges: Spark aggregates partially before the shuffle, so
a hub station holding a large share of all rides costs one pre-aggregated row
per task, not a hot partition. Per-day variants add ``start_date`` to the
grouping key instead of looping over days.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def graph_vertices(stations: DataFrame) -> DataFrame:
    """Every stored station with ``station_id`` renamed ``id``."""
    return stations.withColumnRenamed("station_id", "id")


def graph_edges(rides: DataFrame) -> DataFrame:
    """One edge per ride with an end station: ``src, dst, duration, start_date``."""
    return rides.where(F.col("end_station_id").isNotNull()).select(
        F.col("start_station_id").alias("src"),
        F.col("end_station_id").alias("dst"),
        "duration",
        "start_date",
    )


def graph_snapshot(vertices: DataFrame, edges: DataFrame, date=None) -> tuple[DataFrame, DataFrame]:
    """The graph of one day: all vertices and the edges starting that day."""
    if date is None:
        return vertices, edges
    day = F.lit(date).cast("date") if isinstance(date, str) else F.lit(date)
    return vertices, edges.where(F.col("start_date") == day)


def service_dates(edges: DataFrame) -> DataFrame:
    """Days with at least one edge."""
    return edges.select("start_date").distinct()


def daily_route_counts(edges: DataFrame) -> DataFrame:
    """Edges per ``(start_date, src, dst)``; a ride counts on its start day."""
    return edges.groupBy("start_date", "src", "dst").agg(F.count(F.lit(1)).alias("count"))


def in_degrees(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Edges into each ``dst`` as ``id, inDegree`` (rides, not distinct origins)."""
    return edges.groupBy(F.col("dst").alias("id"), *by).agg(F.count(F.lit(1)).alias("inDegree"))


def out_degrees(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Edges out of each ``src`` as ``id, outDegree``."""
    return edges.groupBy(F.col("src").alias("id"), *by).agg(F.count(F.lit(1)).alias("outDegree"))


def daily_in_degrees(edges: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """In-degree per station and start day, ``id, inDegree, start_date``.

    ``dates`` restricts the days (a semi-join on a small date list).
    """
    if dates is not None:
        edges = edges.join(dates.select("start_date"), "start_date", "left_semi")
    return in_degrees(edges, by=["start_date"]).select("id", "inDegree", "start_date")


def daily_out_degrees(edges: DataFrame) -> DataFrame:
    """Out-degree per station and start day, ``id, outDegree, start_date``."""
    return out_degrees(edges, by=["start_date"]).select("id", "outDegree", "start_date")


def _in_out(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Arrivals and departures per id (and ``by``), each side pre-aggregated."""
    arrivals = in_degrees(edges, by).select("id", *by, F.col("inDegree"), F.lit(0).cast("long").alias("outDegree"))
    departures = out_degrees(edges, by).select("id", *by, F.lit(0).cast("long").alias("inDegree"), "outDegree")
    return (
        arrivals.unionByName(departures)
        .groupBy("id", *by)
        .agg(F.sum("inDegree").alias("inDegree"), F.sum("outDegree").alias("outDegree"))
    )


def station_degrees(edges: DataFrame) -> DataFrame:
    """In-, out- and total degree for every id touching an edge."""
    d = _in_out(edges, [])
    return d.select("id", "inDegree", "outDegree", (F.col("inDegree") + F.col("outDegree")).alias("degree"))


def daily_net_flow(edges: DataFrame) -> DataFrame:
    """Arrivals minus departures per station and day (the rebalancing need)."""
    d = _in_out(edges, ["start_date"])
    return d.select(
        "start_date",
        "id",
        F.col("inDegree").alias("arrivals"),
        F.col("outDegree").alias("departures"),
        (F.col("inDegree") - F.col("outDegree")).alias("net"),
    )


def per_snapshot(edges: DataFrame, metric, key: str = "start_date") -> DataFrame:
    """Apply a per-graph metric to every day's snapshot at once.

    ``metric(edges, by)`` must group by ``by`` in addition to its own keys, so
    computing it per snapshot and stacking the results is one aggregation
    keyed by the snapshot day rather than one job per day.
    """
    return metric(edges, by=[key])


def union_snapshots(frames_by_date: Mapping[object, DataFrame], key: str = "start_date") -> DataFrame:
    """Tag results computed apart with their day and stack them, duplicates kept."""
    tagged = [df.withColumn(key, F.lit(d).cast("date")) for d, df in frames_by_date.items()]
    if not tagged:
        raise ValueError("no snapshots to stack")
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out
