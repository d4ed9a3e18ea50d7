"""The station network report: three results over the stored tables.

Busiest day-routes, busiest destinations, and daily arrivals on the earliest
service days. The rides are read once, into counts per day and route; each
result is a small top-k over those counts.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.operators.network import daily_route_counts, graph_edges, graph_snapshot, graph_vertices
from pedalflow.operators.ranking import earliest_dates, rank_days, rank_destinations, rank_routes
from pedalflow.tables import reliable_checkpoint


class NetworkReport(NamedTuple):
    top_routes: DataFrame
    top_destinations: DataFrame
    daily_in_degrees: DataFrame


def network_report(
    stations: DataFrame, rides: DataFrame, *, k: int = 33, days: int = 16
) -> NetworkReport:
    """Compute the three report tables from stored stations and rides."""
    # The report ranks edges only; the vertices define the graph's id space.
    _, edges = graph_snapshot(graph_vertices(stations), graph_edges(rides))
    routes = reliable_checkpoint(daily_route_counts(edges))
    arrivals = F.sum("count").alias("inDegree")
    first_days = routes.join(F.broadcast(earliest_dates(routes, days)), "start_date", "left_semi")
    return NetworkReport(
        rank_routes(routes, k),
        rank_destinations(routes.groupBy(F.col("dst").alias("id")).agg(arrivals), k),
        rank_days(first_days.groupBy(F.col("dst").alias("id"), "start_date").agg(arrivals), k),
    )


def report_table(report: NetworkReport) -> DataFrame:
    """The three results stacked as ``section, rank, start_date, src, dst, n``."""
    routes = report.top_routes.select(
        F.lit("top_routes").alias("section"), "rank", "start_date", "src", "dst", F.col("count").alias("n")
    )
    dests = report.top_destinations.select(
        F.lit("top_destinations").alias("section"),
        "rank",
        F.lit(None).cast("date").alias("start_date"),
        F.lit(None).cast("string").alias("src"),
        F.col("id").alias("dst"),
        F.col("inDegree").alias("n"),
    )
    daily = report.daily_in_degrees.select(
        F.lit("daily_in_degrees").alias("section"),
        "rank",
        "start_date",
        F.lit(None).cast("string").alias("src"),
        F.col("id").alias("dst"),
        F.col("inDegree").alias("n"),
    )
    return routes.unionByName(dests).unionByName(daily)
