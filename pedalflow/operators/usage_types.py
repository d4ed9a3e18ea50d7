"""Types of stations by their weekly rhythm of departures.

A station's profile is the share of its departures in each hour, on working
days and at weekends. Profiles are grouped by k-means until no station is
nearer to another type's mean. Rides are read once, into one profile for each
station; the rounds work on those, and only the means pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.tables import reliable_checkpoint

CELLS = 48
#: A station moves only if it gets nearer by more than rounding can explain.
_MARGIN = 1e-12


def weekly_profiles(rides: DataFrame) -> DataFrame:
    """``id, rides, profile``: each station's departures, and their shares by hour, working days before weekends."""
    cell = F.hour("started_at") + F.when(F.weekday("started_at") >= 5, 24).otherwise(0)
    counts = rides.groupBy(F.col("start_station_id").alias("id"), cell.alias("cell")).agg(F.count(F.lit(1)).alias("n"))
    found = counts.groupBy("id").agg(F.sum("n").alias("rides"), F.map_from_entries(F.collect_list(F.struct("cell", "n"))).alias("cells"))
    share = lambda cell: F.coalesce(F.try_element_at("cells", cell), F.lit(0)) / F.col("rides")
    return found.select("id", "rides", F.transform(F.sequence(F.lit(0), F.lit(CELLS - 1)), share).alias("profile"))


def _distance(profile: Column, mean: list[float]) -> Column:
    squares = F.zip_with(profile, F.array(*map(F.lit, mean)), lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))


def _furthest(profiles: DataFrame, distance: Column) -> tuple[float, list[float]]:
    row = profiles.select(distance.alias("far"), "profile").orderBy(F.desc("far"), "profile").first()
    return row.far, row.profile


def station_usage_types(rides: DataFrame, types: int = 4) -> DataFrame:
    """``id, rides, type``: the type of every station, from 0 to ``types`` - 1.

    Each profile is at least as near to the mean of its own type as to any
    other mean. Stations weigh equally. No type is empty if there are as many
    different profiles.
    """
    profiles = reliable_checkpoint(weekly_profiles(rides))
    first = profiles.orderBy("id").first()
    if first is None:
        return profiles.select("id", "rides", F.lit(0).alias("type"))
    # Start with profiles that lie far apart.
    means = [first.profile]
    while len(means) < types:
        far, profile = _furthest(profiles, F.least(*(_distance(F.col("profile"), m) for m in means), F.lit(float("inf"))))
        if far <= _MARGIN:
            break
        means.append(profile)
    now = profiles.withColumn("type", F.lit(-1))
    while True:
        near = F.array(*(_distance(F.col("profile"), m) for m in means))
        least = F.array_min(near)
        own = F.get(near, F.col("type"))
        type_ = F.when(own <= least + _MARGIN, F.col("type")).otherwise(F.array_position(near, least).cast("int") - 1)
        after = reliable_checkpoint(now.select("id", "rides", "profile", type_.alias("type"), F.col("type").alias("before"), least.alias("far")))
        if after.where("type != before").isEmpty():
            return after.select("id", "rides", "type")
        shares = after.select("type", F.posexplode("profile").alias("cell", "share"))
        found = shares.groupBy("type", "cell").agg(F.avg("share").alias("mean")).collect()
        cells = {(r.type, r.cell): r.mean for r in found}
        for t in range(len(means)):
            # A type that lost all its stations starts again at the worst placed one.
            means[t] = [cells[t, c] for c in range(CELLS)] if (t, 0) in cells else _furthest(after, F.col("far"))[1]
        now = after.drop("before", "far")
