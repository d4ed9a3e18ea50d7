"""Approximate aggregates with bounded memory per task.

* Distinct routes per day: Apache DataSketches HLL (``hll_sketch_agg``).
  Small sets are kept as exact coupon lists, so days with few routes are
  counted without the register collisions of a dense sketch; the sketches
  merge (``hll_union_agg``) to roll days up to weeks or months.
* Duration quantiles per station: Greenwald-Khanna style summaries
  (``percentile_approx``), merged across tasks by Spark.
* Heavy-hitter routes: Spark's mergeable frequent-items sketch
  (``approx_top_k``), one pass and a fixed number of tracked routes.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def route_key(src: str = "src", dst: str = "dst") -> F.Column:
    """One text key per directed route (ids never contain the NUL separator)."""
    return F.concat_ws("\u0000", F.col(src), F.col(dst))


def daily_route_sketches(edges: DataFrame, lg_k: int = 14) -> DataFrame:
    """One mergeable HLL sketch of the routes of each service day."""
    return edges.groupBy("start_date").agg(F.hll_sketch_agg(route_key(), lg_k).alias("sketch"))


def approx_distinct_routes_daily(edges: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct ``(src, dst)`` pairs per service day (about 0.8% error at lg_k 14)."""
    return daily_route_sketches(edges, lg_k).select(
        "start_date", F.hll_sketch_estimate("sketch").cast("long").alias("routes_estimate")
    )


def approx_duration_quantiles(edges: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile duration per start station.

    ``percentile_approx`` returns a value whose rank is within n/accuracy of
    the exact rank; the default keeps it within 0.01% of n.
    """
    q = F.percentile_approx("duration", [0.5, 0.9], accuracy)
    return (
        edges.where(F.col("duration").isNotNull())
        .groupBy(F.col("src").alias("id"))
        .agg(q.alias("_q"))
        .select("id", F.col("_q")[0].cast("long").alias("p50"), F.col("_q")[1].cast("long").alias("p90"))
    )


def heavy_hitter_routes(edges: DataFrame, *, tracked: int = 20_000, share: float = 0.0075) -> DataFrame:
    """Routes whose estimated edge count is at least ``share`` of all edges.

    A sketch of ``tracked`` routes is kept for each task and merged; a count is
    off by at most about the edge count over ``tracked``, so every route that
    holds 1% or more of the edges is returned and no route under 0.5% is.
    """
    most = math.ceil(1 / share)
    found = edges.agg(F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k(concat_ws('\\u0000', src, dst), {most}, {tracked})").alias("top"))
    rows = found.select("total", F.explode("top").alias("t")).where(F.col("t.count") >= F.col("total") * F.lit(share))
    ends = F.split(F.col("t.item"), "\u0000")
    return rows.select(ends[0].alias("src"), ends[1].alias("dst"), F.col("t.count").alias("count_estimate"))
