"""Usage summaries of stored rides: routes, stations, hours and months.

All of these are aggregations. Where a result needs both per-group totals and
distinct counts, the totals are taken from a pre-aggregated route table so
the raw rides are scanned and shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.functions.geo import great_circle_km
from pedalflow.operators.network import daily_route_counts
from pedalflow.operators.trips import station_ids


def route_totals(edges: DataFrame) -> DataFrame:
    """The weighted directed graph: rides, ride time and date range per route."""
    return edges.groupBy("src", "dst").agg(
        F.count(F.lit(1)).alias("rides"),
        F.sum("duration").alias("total_duration"),
        F.min("start_date").alias("first_date"),
        F.max("start_date").alias("last_date"),
    )


def round_trips(edges: DataFrame) -> DataFrame:
    """Per start station: edges, those returning to it, and their share."""
    agg = edges.groupBy(F.col("src").alias("id")).agg(
        F.count(F.lit(1)).alias("edges"),
        F.count(F.when(F.col("src") == F.col("dst"), F.lit(1))).alias("round_trips"),
    )
    return agg.withColumn("share", F.col("round_trips") / F.col("edges"))


def reciprocal_routes(edges: DataFrame) -> DataFrame:
    """Unordered station pairs ridden both ways, with the count each way.

    Each edge is keyed by its unordered pair, so one aggregation counts both
    directions; no self-join of the route table is needed.
    """
    a = F.least("src", "dst")
    b = F.greatest("src", "dst")
    pairs = edges.where(F.col("src") != F.col("dst")).groupBy(a.alias("a"), b.alias("b")).agg(
        F.count(F.when(F.col("src") == F.least("src", "dst"), F.lit(1))).alias("ab"),
        F.count(F.when(F.col("src") == F.greatest("src", "dst"), F.lit(1))).alias("ba"),
    )
    return pairs.where((F.col("ab") > 0) & (F.col("ba") > 0))


def open_rides_daily(rides: DataFrame) -> DataFrame:
    """Rides without an end time, per start day and start station."""
    return (
        rides.where(F.col("ended_at").isNull())
        .groupBy("start_date", "start_station_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def unregistered_end_stations(rides: DataFrame, stations: DataFrame) -> DataFrame:
    """End ids that are not registered, with counts and first and last day.

    Aggregated first, so the anti-join sees one row per distinct end id.
    """
    per_end = (
        rides.where(F.col("end_station_id").isNotNull())
        .groupBy("end_station_id")
        .agg(
            F.count(F.lit(1)).alias("rides"),
            F.min("start_date").alias("first_date"),
            F.max("start_date").alias("last_date"),
        )
    )
    ids = station_ids(stations)
    return per_end.join(ids, per_end["end_station_id"] == ids["_station"], "left_anti")


def route_distances(edges: DataFrame, stations: DataFrame) -> DataFrame:
    """Great-circle distance and mean speed of routes between registered stations."""
    routes = (
        edges.where(F.col("src") != F.col("dst"))
        .groupBy("src", "dst")
        .agg(
            F.count(F.lit(1)).alias("rides"),
            F.avg(F.when(F.col("duration") > 0, F.col("duration"))).alias("_mean_s"),
        )
    )
    coords = stations.select(F.col("station_id"), F.col("latitude").cast("double"), F.col("longitude").cast("double"))
    s = coords.select(F.col("station_id").alias("src"), F.col("latitude").alias("_lat1"), F.col("longitude").alias("_lon1"))
    d = coords.select(F.col("station_id").alias("dst"), F.col("latitude").alias("_lat2"), F.col("longitude").alias("_lon2"))
    joined = routes.join(s, "src").join(d, "dst")
    dist = great_circle_km(F.col("_lat1"), F.col("_lon1"), F.col("_lat2"), F.col("_lon2"))
    return joined.select(
        "src",
        "dst",
        dist.alias("distance_km"),
        "rides",
        (dist / (F.col("_mean_s") / 3600.0)).alias("mean_speed_kmh"),
    )


def nearest_rank_percentiles(
    values: DataFrame, keys: list[str], value: str, percents: dict[str, int]
) -> DataFrame:
    """Exact nearest-rank percentiles per group.

    ``percents`` maps an output name to a whole percentage p; the result is the
    smallest value v with at least ceil(p*n/100) values <= v. Values are first
    counted per (group, value), so a hot group shrinks to its distinct values
    before the ordered window runs; ranks are computed in integer arithmetic.
    """
    counted = (
        values.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    running = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    cum = counted.select(
        *keys, value, F.sum("_c").over(running).alias("_cum"), F.sum("_c").over(whole).alias("n")
    )
    aggs = [
        F.min(F.when(F.col("_cum") * 100 >= F.col("n") * p, F.col(value))).alias(name)
        for name, p in percents.items()
    ]
    return cum.groupBy(*keys).agg(F.first("n").alias("n"), *aggs)


def duration_percentiles_by_route(edges: DataFrame) -> DataFrame:
    """Exact median and 90th percentile ride duration per route."""
    return nearest_rank_percentiles(edges, ["src", "dst"], "duration", {"p50": 50, "p90": 90}).select(
        "src", "dst", "n", "p50", "p90"
    )


def hourly_departures(rides: DataFrame) -> DataFrame:
    """Stored rides per start station and hour of day (wall clock, no zone)."""
    return rides.groupBy("start_station_id", F.hour("started_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("rides")
    )


def _weekday(day) -> F.Column:
    """ISO weekday: 1 = Monday .. 7 = Sunday."""
    return (F.weekday(day) + 1).cast("int")


def weekday_hour_profile(rides: DataFrame) -> DataFrame:
    """Average rides per weekday and hour across the history."""
    per_slot = rides.groupBy(
        _weekday("start_date").alias("weekday"), F.hour("started_at").alias("hour")
    ).agg(F.count(F.lit(1)).alias("rides"))
    days = (
        rides.select("start_date")
        .distinct()
        .groupBy(_weekday("start_date").alias("weekday"))
        .agg(F.count(F.lit(1)).alias("days"))
    )
    return per_slot.join(days, "weekday").select(
        "weekday", "hour", "rides", "days", (F.col("rides") / F.col("days")).alias("mean_rides")
    )


def monthly_usage(rides: DataFrame) -> DataFrame:
    """Monthly volume, unreturned bikes, distinct routes, ride time and active stations.

    The rides are read and grouped once, by month and route; stations and
    months are summed up from those rows.
    """
    by_route = rides.groupBy(
        F.date_format("start_date", "yyyy-MM").alias("month"), "start_station_id", "end_station_id"
    ).agg(
        F.count(F.lit(1)).alias("rides"),
        F.count(F.when(F.col("ended_at").isNull(), F.lit(1))).alias("unreturned"),
        F.sum("duration").alias("total_duration"),
    )
    by_station = by_route.groupBy("month", "start_station_id").agg(
        F.sum("rides").alias("rides"),
        F.coalesce(F.sum(F.when(F.col("end_station_id").isNotNull(), F.col("rides"))), F.lit(0)).alias("edges"),
        F.sum("unreturned").alias("unreturned"),
        F.count("end_station_id").alias("distinct_routes"),
        F.sum("total_duration").alias("total_duration"),
    )
    return by_station.groupBy("month").agg(
        F.sum("rides").alias("rides"),
        F.sum("edges").alias("edges"),
        F.sum("unreturned").alias("unreturned"),
        F.sum("distinct_routes").alias("distinct_routes"),
        F.coalesce(F.sum("total_duration"), F.lit(0)).alias("total_duration"),
        F.count(F.lit(1)).alias("active_stations"),
    )


def daily_network_metrics(edges: DataFrame) -> DataFrame:
    """Per service day: edges, distinct routes, self-loops and active stations."""
    routes = daily_route_counts(edges)
    sizes = routes.groupBy("start_date").agg(
        F.sum("count").alias("edges"),
        F.count(F.lit(1)).alias("distinct_routes"),
        F.coalesce(F.sum(F.when(F.col("src") == F.col("dst"), F.col("count"))), F.lit(0)).alias("self_loops"),
    )
    ends = routes.select("start_date", F.col("src").alias("id")).unionByName(
        routes.select("start_date", F.col("dst").alias("id"))
    )
    active = ends.distinct().groupBy("start_date").agg(F.count(F.lit(1)).alias("active_stations"))
    return sizes.join(active, "start_date").select(
        "start_date", "edges", "distinct_routes", "self_loops", "active_stations"
    )


def rebalancing_profile(rides: DataFrame) -> DataFrame:
    """Average departures, arrivals and net flow per station, weekday and hour.

    Departures count at the hour a ride starts at its start station, arrivals
    at the hour it ends at its end station (rides without an end arrive
    nowhere). Means divide by the number of stored days on that weekday, so a
    negative ``mean_net`` is the bikes a station loses in that hour on an
    average day: the quantity a rebalancing crew plans around.
    """
    out = rides.select(
        F.col("start_station_id").alias("id"),
        _weekday("start_date").alias("weekday"),
        F.hour("started_at").alias("hour"),
        F.lit(1).alias("_dep"),
        F.lit(0).alias("_arr"),
    )
    arrived = rides.where(F.col("end_station_id").isNotNull() & F.col("ended_at").isNotNull())
    inbound = arrived.select(
        F.col("end_station_id").alias("id"),
        _weekday(F.to_date("ended_at")).alias("weekday"),
        F.hour("ended_at").alias("hour"),
        F.lit(0).alias("_dep"),
        F.lit(1).alias("_arr"),
    )
    counts = out.unionByName(inbound).groupBy("id", "weekday", "hour").agg(
        F.sum("_dep").cast("long").alias("departures"), F.sum("_arr").cast("long").alias("arrivals")
    )
    days = (
        rides.select("start_date")
        .distinct()
        .groupBy(_weekday("start_date").alias("weekday"))
        .agg(F.count(F.lit(1)).alias("days"))
    )
    return counts.join(days, "weekday").select(
        "id",
        "weekday",
        "hour",
        (F.col("departures") / F.col("days")).alias("mean_departures"),
        (F.col("arrivals") / F.col("days")).alias("mean_arrivals"),
        ((F.col("arrivals") - F.col("departures")) / F.col("days")).alias("mean_net"),
    )
