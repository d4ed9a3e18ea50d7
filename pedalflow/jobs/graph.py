"""Graph algorithm jobs over the stored station network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.jobs.common import station_store, stored_edges
from pedalflow.operators import approx, graph
from pedalflow.tables import reliable_checkpoint


def _graph(spark: SparkSession, tables_dir: str):
    edges = stored_edges(spark, tables_dir)
    # The rides are read once; every round works on the stored route graph.
    routes = reliable_checkpoint(graph.route_graph(edges))
    return reliable_checkpoint(graph.all_vertices(station_store(spark, tables_dir), routes)), routes


def station_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted PageRank of every station."""
    return graph.pagerank(*_graph(spark, tables_dir))


def connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weakly connected components labelled by their smallest id."""
    return graph.connected_components(*_graph(spark, tables_dir))


def strongly_connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strongly connected components labelled by their smallest id."""
    return graph.strongly_connected_components(*_graph(spark, tables_dir))


def hops_from_hub(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fewest rides from the busiest departure station to every reachable station."""
    routes = reliable_checkpoint(graph.route_graph(stored_edges(spark, tables_dir)))
    hub = routes.groupBy("src").agg(F.sum("w").alias("rides")).orderBy(F.desc("rides"), F.asc("src")).first()
    if hub is None:
        return spark.createDataFrame([], "id string, hops int")
    return graph.bfs_hops(routes, hub["src"])


def triangle_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triangles through each station of the undirected network."""
    return graph.triangle_counts(*_graph(spark, tables_dir))


def station_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Communities of riding by weighted label propagation."""
    return graph.label_propagation(*_graph(spark, tables_dir))


def approx_distinct_routes_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct routes per day."""
    return approx.approx_distinct_routes_daily(stored_edges(spark, tables_dir))


def approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile duration per start station."""
    return approx.approx_duration_quantiles(stored_edges(spark, tables_dir))


def approx_top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy-hitter routes with estimated ride counts, in bounded memory."""
    return approx.heavy_hitter_routes(stored_edges(spark, tables_dir))
