"""Groups of stations: communities of riding and types of weekly rhythm."""

from itertools import product

import numpy as np

from pedalflow.jobs.common import ride_store
from pedalflow.operators import graph, usage_types


def test_communities_settle(spark):
    # Two groups with a weak tie, a pair linked only to each other, and a lone station.
    inside = [(a, b, 10) for group in ("abcd", "efgh") for a, b in product(group, group) if a != b]
    routes = spark.createDataFrame([*inside, ("d", "e", 1), ("x", "y", 1)], "src string, dst string, w long")
    vertices = spark.createDataFrame([(v,) for v in "abcdefghxyz"], "id string")
    found = {r.id: r.community for r in graph.label_propagation(vertices, routes).collect()}
    assert [len({found[v] for v in group}) for group in ("abcd", "efgh", "xy", "z")] == [1, 1, 1, 1]
    assert len(set(found.values())) == 4


def test_usage_types_are_stable(spark, data_root):
    rides = ride_store(spark, f"{data_root}/sf0.01")
    profiles = {r.id: np.array(r.profile) for r in usage_types.weekly_profiles(rides).collect()}
    types = {r.id: r.type for r in usage_types.station_usage_types(rides).collect()}
    assert profiles.keys() == types.keys() and set(types.values()) == {0, 1, 2, 3}
    assert all(abs(p.sum() - 1) < 1e-9 for p in profiles.values())
    means = [np.mean([profiles[i] for i in types if types[i] == t], axis=0) for t in range(4)]
    for i, p in profiles.items():
        far = [np.linalg.norm(p - m) for m in means]
        assert far[types[i]] <= min(far) + 1e-9
    assert usage_types.station_usage_types(rides.limit(0)).count() == 0
    assert {r.type for r in usage_types.station_usage_types(rides.limit(1)).collect()} == {0}
