"""Van moves that give stations their morning stock back over the least distance.

Rides are first added up to one balance for each station and day, so what
meets for a day's plan is one row per station, however many rides there were.
Days are planned independently of each other, each in a task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.geo import EARTH_RADIUS_KM
from pedalflow.operators.trips import distinct_rides

_FAR = np.int64(1) << 60


def daily_balance(rides: DataFrame) -> DataFrame:
    """Arrivals minus departures of every station and day: ``id, date, balance``. A repeated ride counts once."""
    event = lambda station, at, n: F.struct(F.col(station).alias("id"), F.to_date(at).alias("date"), F.lit(n).cast("long").alias("change"))
    events = distinct_rides(rides).select(F.inline(F.array(event("start_station_id", "started_at", -1), event("end_station_id", "ended_at", 1))))
    return events.where("id is not null and date is not null").groupBy("id", "date").agg(F.sum("change").alias("balance"))


def distances(latitude: np.ndarray, longitude: np.ndarray) -> np.ndarray:
    """Great-circle distances between all given points, in whole millimetres."""
    phi, lam = np.radians(latitude), np.radians(longitude)
    points = np.stack([np.cos(phi) * np.cos(lam), np.cos(phi) * np.sin(lam), np.sin(phi)], axis=1)
    chords = np.sqrt(((points[:, None] - points[None]) ** 2).sum(axis=2))
    return np.rint(2e6 * EARTH_RADIUS_KM * np.arcsin(np.minimum(1.0, chords / 2))).astype(np.int64)


def cheapest_moves(surplus: np.ndarray, lack: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """How many bikes go from each giver (row) to each taker (column), at the least total cost.

    Bikes are sent along the cheapest path from a giver with bikes left to a
    taker that still lacks some. A path may take back bikes of earlier moves
    and send them elsewhere, which keeps the plan the cheapest for the number
    moved so far.
    """
    surplus, lack = surplus.copy(), lack.copy()
    moved = np.zeros(cost.shape, dtype=np.int64)
    while surplus.any() and lack.any():
        # Cost of having one more bike at each giver and taker, and where it comes from.
        at_giver, at_taker = np.where(surplus > 0, np.int64(0), _FAR), np.full(len(lack), _FAR)
        taken_back, sent = np.full(len(surplus), -1), np.full(len(lack), -1)
        while True:
            offers = at_giver[:, None] + cost
            cheapest = offers.argmin(axis=0)
            price = offers[cheapest, np.arange(len(lack))]
            closer = price < at_taker
            if not closer.any():
                break
            sent[closer], at_taker[closer] = cheapest[closer], price[closer]
            returns = np.where(moved > 0, at_taker - cost, _FAR)
            cheapest = returns.argmin(axis=1)
            price = returns[np.arange(len(surplus)), cheapest]
            closer = price < at_giver
            taken_back[closer], at_giver[closer] = cheapest[closer], price[closer]
        taker = int(np.where(lack > 0, at_taker, 2 * _FAR).argmin())
        giver = int(sent[taker])
        more, less = [(giver, taker)], []
        while taken_back[giver] >= 0:
            less.append((giver, int(taken_back[giver])))
            giver = int(sent[less[-1][1]])
            more.append((giver, less[-1][1]))
        bikes = min([surplus[giver], lack[taker], *(moved[x] for x in less)])
        for x in more:
            moved[x] += bikes
        for x in less:
            moved[x] -= bikes
        surplus[giver] -= bikes
        lack[taker] -= bikes
    return moved


def overnight_bike_moves(rides: DataFrame, stations: DataFrame) -> DataFrame:
    """Each night's moves of bikes between registered stations: ``date, from_id, to_id, bikes``.

    Stations that more bikes reached than left on a day give the surplus to
    those that lost bikes, until either side is done, over the fewest
    bike-kilometres. Other stations take no part.
    """
    places = stations.select(F.col("station_id").alias("id"), F.col("latitude").cast("double"), F.col("longitude").cast("double"))
    uneven = daily_balance(rides).where("balance != 0").join(places, "id")

    def plan(day: pd.DataFrame) -> pd.DataFrame:
        day = day.sort_values("id", ignore_index=True)
        balance = day["balance"].to_numpy()
        givers, takers = np.flatnonzero(balance > 0), np.flatnonzero(balance < 0)
        cost = distances(day["latitude"].to_numpy(), day["longitude"].to_numpy())[np.ix_(givers, takers)]
        moved = cheapest_moves(balance[givers], -balance[takers], cost)
        giver, taker = np.nonzero(moved)
        ids = day["id"].to_numpy()
        return pd.DataFrame({"date": day["date"].iloc[0], "from_id": ids[givers[giver]], "to_id": ids[takers[taker]], "bikes": moved[giver, taker]})

    # A day has few rows but takes long to plan, so days are spread over tasks by number, not by size.
    tasks = int(rides.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return uneven.repartition(tasks, "date").groupBy("date").applyInPandas(plan, "date date, from_id string, to_id string, bikes long")
