"""Approximate aggregates stay within their error bounds on the stored rides."""

import math

from pyspark.sql import functions as F

from pedalflow.jobs.common import stored_edges
from pedalflow.operators import approx, network


def test_distinct_routes_within_five_percent(spark, data_root):
    edges = stored_edges(spark, f"{data_root}/sf0.01")
    est = approx.approx_distinct_routes_daily(edges)
    exact = edges.groupBy("start_date").agg(F.countDistinct("src", "dst").alias("n"))
    rows = est.join(exact, "start_date", "full_outer").collect()
    assert all(abs(r.routes_estimate - r.n) <= 0.05 * r.n for r in rows)


def test_quantile_ranks_within_one_percent(spark, data_root):
    edges = stored_edges(spark, f"{data_root}/sf0.01").where(F.col("duration").isNotNull())
    est = {r.id: (r.p50, r.p90) for r in approx.approx_duration_quantiles(edges).collect()}
    values = {}
    for r in edges.select("src", "duration").collect():
        values.setdefault(r.src, []).append(r.duration)
    for sid, vs in values.items():
        vs.sort()
        n = len(vs)
        for p, got in zip((0.5, 0.9), est[sid]):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert any(abs(rk - target) <= max(0.01 * n, 0) or (rk >= target and vs[target - 1] == got) for rk in ranks)


def test_heavy_hitters_bounds(spark, data_root):
    edges = stored_edges(spark, f"{data_root}/sf0.01")
    total = edges.count()
    exact = {(r.src, r.dst): r["count"] for r in network.daily_route_counts(edges).groupBy("src", "dst").agg(F.sum("count").alias("count")).collect()}
    got = {(r.src, r.dst): r.count_estimate for r in approx.heavy_hitter_routes(edges).collect()}
    for route, n in exact.items():
        if n >= 0.01 * total:
            assert route in got
        if n < 0.005 * total:
            assert route not in got
    for route, est in got.items():
        assert abs(est - exact[route]) <= 0.001 * total


def test_heavy_hitters_small_partitions(spark):
    # Many partitions with few counters each still respect the error bound.
    rows = [("a", "b")] * 500 + [(str(i), str(i + 1)) for i in range(3000)]
    edges = spark.createDataFrame(rows, "src string, dst string").repartition(16)
    got = {(r.src, r.dst): r.count_estimate for r in approx.heavy_hitter_routes(edges, tracked=1000, share=0.05).collect()}
    assert list(got) == [("a", "b")]
    assert abs(got[("a", "b")] - 500) <= len(rows) / 100
