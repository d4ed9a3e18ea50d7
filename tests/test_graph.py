"""Graph algorithms against brute-force versions on small hand-built graphs."""

import itertools
import random
from collections import Counter

import pytest

from pedalflow.jobs.common import stored_edges
from pedalflow.jobs.graph import hops_from_hub
from pedalflow.operators import graph

# A small directed multigraph with a cycle, a chain, a self-loop, parallel
# edges, an isolated station and an unregistered end station ("99").
EDGES = [
    ("1", "2"), ("2", "3"), ("3", "1"), ("3", "1"), ("3", "4"), ("4", "5"), ("5", "5"),
    ("6", "7"), ("7", "6"), ("6", "99"), ("2", "1"), ("10", "4"),
]
STATIONS = ["1", "2", "3", "4", "5", "6", "7", "8", "10"]


@pytest.fixture
def frames(spark):
    edges = spark.createDataFrame(EDGES, "src string, dst string")
    stations = spark.createDataFrame([(s,) for s in STATIONS], "station_id string")
    return graph.all_vertices(stations, edges), graph.route_graph(edges)


def _vertices():
    return sorted(set(STATIONS) | {v for e in EDGES for v in e})


def _reach(start, adj):
    seen, todo = {start}, [start]
    while todo:
        u = todo.pop()
        for v in adj.get(u, ()):
            if v not in seen:
                seen.add(v)
                todo.append(v)
    return seen


def test_connected_components(frames):
    verts = _vertices()
    adj = {}
    for a, b in EDGES:
        adj.setdefault(a, set()).add(b)
        adj.setdefault(b, set()).add(a)
    want = {v: min(_reach(v, adj)) for v in verts}
    got = {r.id: r.component for r in graph.connected_components(*frames).collect()}
    assert got == want


def test_strongly_connected_components(frames):
    verts = _vertices()
    adj = {}
    for a, b in EDGES:
        adj.setdefault(a, set()).add(b)
    reach = {v: _reach(v, adj) for v in verts}
    want = {v: min(u for u in verts if u in reach[v] and v in reach[u]) for v in verts}
    got = {r.id: r.component for r in graph.strongly_connected_components(*frames).collect()}
    assert got == want


def test_bfs_hops(frames):
    _, routes = frames
    got = {r.id: r.hops for r in graph.bfs_hops(routes, "1").collect()}
    assert got == {"1": 0, "2": 1, "3": 2, "4": 3, "5": 4}


def test_triangles(frames):
    verts = _vertices()
    adj = {v: set() for v in verts}
    for a, b in EDGES:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    want = {v: sum(1 for b, c in itertools.combinations(sorted(adj[v]), 2) if c in adj[b]) for v in verts}
    got = {r.id: r.triangles for r in graph.triangle_counts(*frames).collect()}
    assert got == want


def test_triangles_random_graph(spark):
    rnd = random.Random(7)
    edges = [(str(rnd.randrange(30)), str(rnd.randrange(30))) for _ in range(200)]
    df = spark.createDataFrame(edges, "src string, dst string")
    stations = spark.createDataFrame([], "station_id string")
    got = {r.id: r.triangles for r in graph.triangle_counts(graph.all_vertices(stations, df), graph.route_graph(df)).collect()}
    adj = {}
    for a, b in edges:
        if a != b:
            adj.setdefault(a, set()).add(b)
            adj.setdefault(b, set()).add(a)
    for v, n in got.items():
        nb = sorted(adj.get(v, ()))
        assert n == sum(1 for b, c in itertools.combinations(nb, 2) if c in adj[b])
    assert sum(got.values()) % 3 == 0


def test_pagerank_fixed_point(frames):
    verts = _vertices()
    n = len(verts)
    w = {}
    for a, b in EDGES:
        w[(a, b)] = w.get((a, b), 0) + 1
    out = {}
    for (a, _), c in w.items():
        out[a] = out.get(a, 0) + c
    r = {v: 1 / n for v in verts}
    for _ in range(1000):
        dangling = sum(r[v] for v in verts if v not in out)
        new = {v: 0.15 / n + 0.85 * (dangling / n) for v in verts}
        for (a, b), c in w.items():
            new[b] += 0.85 * r[a] * c / out[a]
        r = new
    got = {row.id: row.pagerank for row in graph.pagerank(*frames).collect()}
    assert abs(sum(got.values()) - 1) < 1e-9
    for v in verts:
        assert got[v] == pytest.approx(r[v], abs=1e-9)


def test_label_propagation_separates_components(frames):
    got = {r.id: r.community for r in graph.label_propagation(*frames).collect()}
    assert set(got) == set(_vertices())
    assert got["8"] == "8"
    assert {got["6"], got["7"], got["99"]}.isdisjoint({got["1"], got["2"], got["3"]})


def test_hops_start_at_the_busiest_departure_station(spark, data_root):
    tables = f"{data_root}/sf0.001"
    departures = Counter(r.src for r in stored_edges(spark, tables).select("src").collect())
    hub = min(departures, key=lambda s: (-departures[s], s))
    assert [r.id for r in hops_from_hub(spark, tables).where("hops = 0").collect()] == [hub]
