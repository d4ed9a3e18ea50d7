"""What stored rides say is wrong: implausible travel times, and stations out of use."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.operators.trips import distinct_rides
from pedalflow.operators.usage import nearest_rank_percentiles


def travel_time_anomalies(rides: DataFrame, factor: int = 3) -> DataFrame:
    """Rides that took far less or far more time than their route usually does.

    A ride is ``short`` if ``factor`` times its duration is below the route's
    lower quartile, ``long`` if it is above ``factor`` times the upper one.
    Rides without an end station or a positive duration are left out.
    """
    timed = rides.where("end_station_id is not null and duration > 0").select(
        "rides_id", F.col("start_station_id").alias("src"), F.col("end_station_id").alias("dst"), "duration"
    )
    usual = nearest_rank_percentiles(timed, ["src", "dst"], "duration", {"p25": 25, "p75": 75}).drop("n")
    kind = F.when(F.col("duration") * factor < F.col("p25"), "short").when(F.col("duration") > F.col("p75") * factor, "long")
    return timed.join(usual, ["src", "dst"]).select("rides_id", "src", "dst", "duration", "p25", "p75", kind.alias("kind")).where("kind is not null")


def station_outages(rides: DataFrame, missed: int = 20) -> DataFrame:
    """Stretches without a departure in which a station would usually have had ``missed`` rides or more.

    Returns ``id, since, until, others, missed``. What a station misses is its
    share of the rides that started elsewhere meanwhile, so quiet hours count
    for little. ``until`` is null for a station that has not come back. A
    repeated ride counts once.
    """
    departures = distinct_rides(rides).where("started_at is not null").groupBy(F.col("start_station_id").alias("id"), F.col("started_at").alias("since"))
    starts = departures.agg(F.count(F.lit(1)).alias("n")).select("*", F.to_date("since").alias("date"), F.hour("since").alias("hour"))

    # Rides of the whole city before and up to each start: counted within each hour, then carried on.
    hour = Window.partitionBy("date", "hour")
    running = starts.withColumn("through", F.sum("n").over(hour.orderBy("since"))).withColumn("together", F.sum("n").over(Window.partitionBy("date", "hour", "since")))
    earlier = Window.orderBy("date", "hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = starts.groupBy("date", "hour").agg(F.sum("n").alias("in_hour")).select("date", "hour", F.coalesce(F.sum("in_hour").over(earlier), F.lit(0)).alias("carried"))
    through = F.col("carried") + F.col("through")
    counted = running.join(hours, ["date", "hour"]).select("id", "date", "since", "n", through.alias("through"), (through - F.col("together")).alias("before"))

    # The next start is on the same day or else the first one of the station's next day, so a busy station is split by day.
    start = F.struct("since", "before")
    days = counted.groupBy("id", "date").agg(F.min(start).alias("first"), F.sum("n").alias("in_day"))
    days = days.select("id", "date", F.lead("first").over(Window.partitionBy("id").orderBy("date")).alias("next_day"), F.sum("in_day").over(Window.partitionBy("id")).alias("here"))
    same_day = F.lead(start).over(Window.partitionBy("id", "date").orderBy("since"))
    stretches = counted.withColumn("same_day", same_day).join(days, ["id", "date"]).withColumn("next", F.coalesce("same_day", "next_day"))

    total = starts.agg(F.sum("n")).scalar()
    found = stretches.select("id", "since", F.col("next.since").alias("until"), (F.coalesce("next.before", total) - F.col("through")).alias("others"), "here", (total - F.col("here")).alias("elsewhere"))
    exact = lambda c: F.col(c).cast("decimal(18,0)")
    long_enough = (F.col("elsewhere") > 0) & (exact("others") * exact("here") >= exact("elsewhere") * missed)
    share = F.col("others").cast("double") * F.col("here") / F.col("elsewhere")
    return found.where(long_enough).select("id", "since", "until", "others", share.alias("missed"))
