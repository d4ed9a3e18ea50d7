"""Top-k reports.

Whole-history top-k uses ``orderBy(...).limit(k)``, which Spark runs as a
per-partition top-k followed by a merge of k rows per task
(``TakeOrderedAndProject``); no full sort happens. Per-group top-k uses
``row_number`` over a window, which Spark 3.5+ limits per partition before the
shuffle (window group limit), and the groups hold pre-aggregated rows only.
Ties are always broken on the group keys so results are reproducible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.operators.network import daily_in_degrees, daily_route_counts, in_degrees, service_dates


def ranked(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank column."""
    top = df.orderBy(*order).limit(k)
    # k rows at most: numbering them in one partition is bounded work.
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, ranked 1..k."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


def top_routes(edges: DataFrame, k: int = 33) -> DataFrame:
    """The k busiest day-routes over the whole history."""
    return rank_routes(daily_route_counts(edges), k)


def rank_routes(routes: DataFrame, k: int) -> DataFrame:
    """The k greatest of ``start_date, src, dst, count``."""
    order = [F.desc("count"), F.asc("start_date"), F.asc("src"), F.asc("dst")]
    return ranked(routes, order, k).select("rank", "start_date", "src", "dst", "count")


def top_destinations(edges: DataFrame, k: int = 33) -> DataFrame:
    """The k stations with the most arrivals."""
    return rank_destinations(in_degrees(edges), k)


def rank_destinations(arrivals: DataFrame, k: int) -> DataFrame:
    """The k greatest of ``id, inDegree``."""
    order = [F.desc("inDegree"), F.asc("id")]
    return ranked(arrivals, order, k).select("rank", "id", "inDegree")


def earliest_dates(edges: DataFrame, days: int) -> DataFrame:
    """The ``days`` earliest service dates (a bounded list)."""
    return service_dates(edges).orderBy("start_date").limit(days)


def daily_in_degrees_head(edges: DataFrame, days: int = 16, k: int = 33) -> DataFrame:
    """Daily in-degrees on the earliest ``days`` service days, first ``k`` rows."""
    dates = F.broadcast(earliest_dates(edges, days))
    return rank_days(daily_in_degrees(edges, dates), k)


def rank_days(daily: DataFrame, k: int) -> DataFrame:
    """The first k of ``id, inDegree, start_date`` by day and id."""
    order = [F.asc("start_date"), F.asc("id")]
    return ranked(daily, order, k).select("rank", "id", "inDegree", "start_date")


def top_routes_per_day(edges: DataFrame, k: int = 3) -> DataFrame:
    """The k busiest routes of every service day."""
    routes = daily_route_counts(edges)
    order = [F.desc("count"), F.asc("src"), F.asc("dst")]
    return top_per_group(routes, ["start_date"], order, k).select("start_date", "rank", "src", "dst", "count")


def busiest_stations_by_month(rides: DataFrame, k: int = 5) -> DataFrame:
    """The k start stations with the most stored rides in each month."""
    counts = rides.groupBy(
        F.date_format("start_date", "yyyy-MM").alias("month"), F.col("start_station_id").alias("id")
    ).agg(F.count(F.lit(1)).alias("rides"))
    order = [F.desc("rides"), F.asc("id")]
    return top_per_group(counts, ["month"], order, k).select("month", "rank", "id", "rides")
