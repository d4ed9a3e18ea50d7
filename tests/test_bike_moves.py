"""Plans of nightly bike moves keep to what stations have and lack, and no cheaper plan exists."""

import datetime as dt
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from pedalflow.jobs import history
from pedalflow.jobs.common import station_store
from pedalflow.operators import bike_moves
from pedalflow.schemas import RIDE_COLUMNS


def test_no_plan_is_cheaper():
    rng = np.random.default_rng(3)
    for _ in range(150):
        surplus, lack = rng.integers(1, 4, rng.integers(1, 4)), rng.integers(1, 4, rng.integers(1, 4))
        cost = rng.integers(0, 9, (len(surplus), len(lack)))
        moved = bike_moves.cheapest_moves(surplus, lack, cost)
        # One by one: each bike of the smaller side goes to a place of its own on the other.
        few, many = np.repeat(np.arange(len(surplus)), surplus), np.repeat(np.arange(len(lack)), lack)
        single = cost[np.ix_(few, many)]
        single = single if len(few) <= len(many) else single.T
        rows = range(len(single))
        if single.shape[1] <= 7:
            least = min(sum(single[i, j] for i, j in zip(rows, p)) for p in permutations(range(single.shape[1]), len(single)))
            assert (moved * cost).sum() == least
        assert moved.min() >= 0 and moved.sum() == min(surplus.sum(), lack.sum())
        assert (moved.sum(axis=1) <= surplus).all() and (moved.sum(axis=0) <= lack).all()


def test_large_plans_leave_no_cheaper_detour():
    rng = np.random.default_rng(4)
    place = rng.uniform(51.4, 51.6, 120), rng.uniform(-0.2, 0.0, 120)
    cost = bike_moves.distances(*place)[:50, 50:]
    surplus, lack = rng.integers(1, 5000, 50), rng.integers(1, 5000, 70)
    moved = bike_moves.cheapest_moves(surplus, lack, cost)
    assert moved.sum() == min(surplus.sum(), lack.sum())
    # No way round from a giver over other moves back to it saves anything.
    step = np.full((50, 50), np.inf)
    for giver in range(50):
        taken = np.where(moved > 0, -cost, np.inf)
        step[giver] = (cost[giver][None] + taken).min(axis=1)
    for middle in range(50):
        step = np.minimum(step, step[:, [middle]] + step[[middle]])
    assert np.diag(step).min() >= 0


def test_plans_keep_to_each_days_balance(spark, data_root):
    tables = f"{data_root}/sf0.001"
    plan = history.overnight_bike_moves(spark, tables).toPandas()
    assert not plan.duplicated(["date", "from_id", "to_id"]).any() and (plan["bikes"] > 0).all()
    swings = history.station_stock_swings(spark, tables).join(station_store(spark, tables).select(F.col("station_id").alias("id")), "id").collect()
    balance = {(str(r.date), r.id): r.arrivals - r.departures for r in swings}
    gives, gets = plan.groupby(["date", "from_id"])["bikes"].sum(), plan.groupby(["date", "to_id"])["bikes"].sum()
    assert all(n <= balance[str(d), i] for (d, i), n in gives.items()) and all(n <= -balance[str(d), i] for (d, i), n in gets.items())
    for day in {d for d, _ in balance}:
        values = [n for (d, _), n in balance.items() if d == day]
        want = min(sum(n for n in values if n > 0), -sum(n for n in values if n < 0))
        assert plan[plan["date"].astype(str) == day]["bikes"].sum() == want


def test_repeats_and_unknown_stations_take_no_part(spark):
    at = dt.datetime(2022, 5, 1, 9)
    ride = lambda a, b: (at, a, at + dt.timedelta(minutes=5), b, 300, at.date(), 0)
    kind = "started_at timestamp_ntz, start_station_id string, ended_at timestamp_ntz, end_station_id string, duration long, start_date date, start_date_epoch long"
    rides = spark.createDataFrame([ride("1", "2"), ride("1", "2"), ride("3", "gone"), ride("1", None)], kind).select(*RIDE_COLUMNS)
    stations = spark.createDataFrame([("1", 51.5, 0.0), ("2", 51.6, 0.0), ("3", 51.61, 0.0)], "station_id string, latitude double, longitude double")
    assert [tuple(r) for r in bike_moves.overnight_bike_moves(rides, stations).collect()] == [(at.date(), "2", "3", 1)]
    assert bike_moves.overnight_bike_moves(rides.limit(0), stations).count() == 0
