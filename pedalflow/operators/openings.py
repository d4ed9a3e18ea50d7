"""What a new station changes: rides it brings, and rides it draws from its neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.functions.geo import cells_around, great_circle_km, grid_cell
from pedalflow.operators.trips import distinct_rides


def new_station_effect(rides: DataFrame, stations: DataFrame, days: int = 28, km: float = 0.5) -> DataFrame:
    """Rides at each new station and at its neighbours, ``days`` before and after it opened.

    Returns ``id, opened, rides, neighbours, near_before, near_after,
    expected``. A station opens with its first ride; its neighbours are those
    within ``km`` that opened ``days`` earlier or more. ``expected`` is what the
    neighbours would have had if they had changed like the rest of the city.
    Stations whose time before or after is not fully covered by ``rides`` are
    left out. A repeated ride counts once.
    """
    daily = distinct_rides(rides).groupBy(F.col("start_station_id").alias("id"), F.col("start_date").alias("date")).agg(F.count(F.lit(1)).alias("n"))
    daily = daily.where("id is not null and date is not null")
    opened = daily.groupBy("id").agg(F.min("date").alias("opened"))
    places = stations.select(F.col("station_id").alias("id"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon")).join(opened, "id")

    # One row for each day of the calendar, with the city's rides before and from that day on.
    calendar = Window.orderBy(F.unix_date("date"))
    city = daily.groupBy("date").agg(F.sum("n").alias("n")).select(
        F.col("date").alias("opened"),
        F.coalesce(F.sum("n").over(calendar.rangeBetween(-days, -1)), F.lit(0)).alias("city_before"),
        F.sum("n").over(calendar.rangeBetween(0, days - 1)).alias("city_after"),
        F.min("date").over(Window.partitionBy()).alias("first"),
        F.max("date").over(Window.partitionBy()).alias("last"),
    )
    covered = (F.date_sub("opened", days) >= F.col("first")) & (F.date_add("opened", days - 1) <= F.col("last"))
    new = places.join(city.where(covered).drop("first", "last"), "opened")

    older = places.select(F.col("id").alias("near"), F.col("lat").alias("near_lat"), F.col("lon").alias("near_lon"), F.col("opened").alias("near_opened"), F.explode(cells_around(F.col("lat"), F.col("lon"), km)).alias("cell"))
    close = great_circle_km(F.col("lat"), F.col("lon"), F.col("near_lat"), F.col("near_lon")) <= km
    pairs = new.withColumn("cell", grid_cell(F.col("lat"), F.col("lon"), km)).join(older, "cell").where(close & (F.col("near_opened") <= F.date_sub("opened", days)))
    both = pairs.select("id", "opened", "near").unionByName(new.select("id", "opened", F.col("id").alias("near")))

    around = F.col("date").between(F.date_sub("opened", days), F.date_add("opened", days - 1))
    counts = both.join(daily.select(F.col("id").alias("near"), "date", "n"), "near").groupBy("id", "near").agg(
        F.sum(F.when(around & (F.col("date") < F.col("opened")), F.col("n")).otherwise(0)).alias("before"),
        F.sum(F.when(around & (F.col("date") >= F.col("opened")), F.col("n")).otherwise(0)).alias("after"),
    )
    own = F.col("near") == F.col("id")
    sums = counts.groupBy("id").agg(
        F.sum(F.when(own, F.col("after"))).alias("rides"),
        F.count_if(~own).alias("neighbours"),
        F.sum(F.when(own, 0).otherwise(F.col("before"))).alias("near_before"),
        F.sum(F.when(own, 0).otherwise(F.col("after"))).alias("near_after"),
    )
    rest_before = F.col("city_before") - F.col("near_before")
    rest_after = F.col("city_after") - F.col("near_after") - F.col("rides")
    expected = F.when(rest_before != 0, F.col("near_before").cast("double") * rest_after / rest_before)
    return new.join(sums, "id").select("id", "opened", "rides", "neighbours", "near_before", "near_after", expected.alias("expected"))
