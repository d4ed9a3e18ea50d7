"""Running totals over time: bikes out at once, and how far a station's stock swings.

Changes are first added up for each instant, then summed within each hour, and
the hours' totals are carried across the day. So no task has to sweep more than
an hour of one station, or of the whole city, however many rides there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.operators.trips import distinct_rides


def day_sweeps(changes: DataFrame, *keys: str) -> DataFrame:
    """The running total of ``change`` over each day: ``keys, date, change, lowest, highest, highest_at``.

    ``changes`` has ``keys``, ``at`` and ``change``. Changes at one instant
    apply together. The total starts at 0 every day; ``lowest`` and ``highest``
    are taken after each instant with a change, ``highest_at`` is the first one
    with the highest total.
    """
    day, hour = [*keys, "date"], [*keys, "date", "hour"]
    instants = changes.groupBy(*keys, "at").agg(F.sum("change").alias("change"))
    instants = instants.select("*", F.to_date("at").alias("date"), F.hour("at").alias("hour"))
    running = instants.withColumn("total", F.sum("change").over(Window.partitionBy(*hour).orderBy("at")))
    # The least negated total is the highest one, at its first instant.
    top = F.min(F.struct((-F.col("total")).alias("total"), "at"))
    hours = running.groupBy(*hour).agg(F.sum("change").alias("change"), F.min("total").alias("low"), top.alias("top"))
    earlier = Window.partitionBy(*day).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.withColumn("before", F.coalesce(F.sum("change").over(earlier), F.lit(0)))
    best = F.min(F.struct((F.col("top.total") - F.col("before")).alias("total"), "top.at"))
    days = carried.groupBy(*day).agg(F.sum("change").alias("change"), F.min(F.col("before") + F.col("low")).alias("lowest"), best.alias("top"))
    return days.select(*day, "change", "lowest", (-F.col("top.total")).alias("highest"), F.col("top.at").alias("highest_at"))


def peak_bikes_in_use(rides: DataFrame) -> DataFrame:
    """The most rides under way at one instant of each start date: ``start_date, peak, peak_at``.

    A repeated ride counts once. A ride is under way from its start up to, but
    not including, its end; one that never ended, or not after its start, never
    is. Rides begun on earlier days count on.
    """
    out = distinct_rides(rides).where("ended_at > started_at")
    change = lambda at, n: F.struct(F.col(at).alias("at"), F.lit(n).cast("long").alias("change"))
    moves = out.select(F.inline(F.array(change("started_at", 1), change("ended_at", -1))))
    dates = rides.select("start_date").where("start_date is not null").distinct()
    midnights = dates.select(F.col("start_date").cast("timestamp_ntz").alias("at"), F.lit(0).cast("long").alias("change"))
    days = day_sweeps(moves.unionByName(midnights))
    # One row for each day of the calendar.
    earlier = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.withColumn("before", F.coalesce(F.sum("change").over(earlier), F.lit(0)))
    peaks = carried.select(F.col("date").alias("start_date"), (F.col("before") + F.col("highest")).alias("peak"), F.col("highest_at").alias("peak_at"))
    return peaks.join(dates, "start_date", "left_semi")


def station_stock_swings(rides: DataFrame, stations: DataFrame) -> DataFrame:
    """How far each station's stock moves on each day, against its docks.

    Returns ``id, date, departures, arrivals, lowest, highest, capacity,
    over_capacity``. The balance starts at 0 every day and moves by one with
    each departure and arrival. A repeated ride counts once; capacity is null
    for unregistered stations.
    """
    event = lambda station, at, n: F.struct(F.col(station).alias("id"), F.col(at).alias("at"), F.lit(n).cast("long").alias("change"))
    moves = distinct_rides(rides).select(F.inline(F.array(event("start_station_id", "started_at", -1), event("end_station_id", "ended_at", 1))))
    moves = moves.where("id is not null and at is not null")
    counts = moves.groupBy("id", F.to_date("at").alias("date")).agg(F.count_if(F.col("change") < 0).alias("departures"), F.count_if(F.col("change") > 0).alias("arrivals"))
    days = counts.join(day_sweeps(moves, "id"), ["id", "date"])
    docks = stations.select(F.col("station_id").alias("id"), "capacity")
    lowest, highest = F.least("lowest", F.lit(0)), F.greatest("highest", F.lit(0))
    return days.join(docks, "id", "left").select(
        "id", "date", "departures", "arrivals", lowest.alias("lowest"), highest.alias("highest"), "capacity", (highest - lowest > F.col("capacity")).alias("over_capacity")
    )
