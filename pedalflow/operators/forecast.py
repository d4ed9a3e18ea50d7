"""Demand forecasts of daily departures per station.

Both forecasts work on the per-(station, day) departure counts, a table far
smaller than the rides. Shifting a count table by a week and joining it to
itself on ``(station, day)`` replaces any per-station loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def daily_departures(rides: DataFrame) -> DataFrame:
    """Stored rides per start station and start day."""
    return rides.groupBy("start_station_id", "start_date").agg(F.count(F.lit(1)).alias("departures"))

def weekly_naive_forecast(rides: DataFrame) -> DataFrame:
    """Predict each station-day by the same station's departures a week earlier.

    Days run from the first stored day plus 7 to the last; a station-day is
    reported when either count is positive, and missing counts are zero.
    """
    counts = daily_departures(rides)
    first = rides.select(F.min("start_date")).scalar()
    last = rides.select(F.max("start_date")).scalar()
    actual = counts.select("start_station_id", "start_date", F.col("departures").alias("actual"))
    lagged = counts.select(
        "start_station_id", F.date_add("start_date", 7).alias("start_date"), F.col("departures").alias("predicted")
    )
    joined = actual.join(lagged, ["start_station_id", "start_date"], "full_outer")
    return joined.where(F.col("start_date").between(F.date_add(first, 7), last)).select(
        "start_station_id",
        "start_date",
        F.coalesce("predicted", F.lit(0)).cast("long").alias("predicted"),
        F.coalesce("actual", F.lit(0)).cast("long").alias("actual"),
        (F.coalesce("actual", F.lit(0)) - F.coalesce("predicted", F.lit(0))).cast("long").alias("error"),
    )

def dense_daily_departures(rides: DataFrame, stations: DataFrame | None = None) -> DataFrame:
    """Departures for every station and every day of the history, zeros included.

    The day list comes from ``sequence`` over the stored range; stations are
    those that ever departed (plus registered stations when given). The grid is
    built by joining each station to its own active date range, not by a cross
    product of all stations and all days.
    """
    counts = daily_departures(rides)
    span = counts.groupBy("start_station_id").agg(F.min("start_date").alias("_lo"))
    last = rides.select(F.max("start_date")).scalar()
    if stations is not None:
        first = rides.select(F.min("start_date")).scalar()
        registered = stations.select(F.col("station_id").alias("start_station_id")).withColumn("_lo", first)
        span = span.unionByName(registered).groupBy("start_station_id").agg(F.min("_lo").alias("_lo"))
    grid = span.select("start_station_id", F.explode(F.sequence("_lo", last)).alias("start_date"))
    return grid.join(counts, ["start_station_id", "start_date"], "left").select(
        "start_station_id", "start_date", F.coalesce("departures", F.lit(0)).cast("long").alias("departures")
    )

def seasonal_forecast(
    rides: DataFrame,
    stations: DataFrame | None = None,
    *,
    horizon: int = 7,
    decay: float = 0.8,
    as_of=None,
) -> DataFrame:
    """Forecast the next ``horizon`` days of departures per station from its whole history.

    The forecast for a day is the station's mean over all earlier days of that
    weekday, up to ``as_of`` (default: the last stored day), in which each week
    counts ``decay`` times as much as the one after it. A weekday seen fewer
    than four times leans on the mean over all weekdays. Days without rides
    count as zero: their weights follow from the first day of the history, so
    only weighted sums of departures are made, not a row for every day.
    Returns ``start_station_id, forecast_date, predicted, history_days``.
    """
    end = F.lit(as_of).cast("date") if as_of is not None else rides.select(F.max("start_date")).scalar()
    past = rides.where(F.col("start_date") <= end)
    age = F.datediff(end, "start_date")
    week = lambda days: F.floor(days / 7)
    # Days of one weekday share their age modulo seven.
    sums = past.groupBy("start_station_id", (age % 7).alias("turn")).agg(F.sum(F.pow(F.lit(decay), week(age))).alias("rides"))
    first = past.groupBy("start_station_id").agg(F.min("start_date").alias("first"))
    if stations is not None:
        registered = stations.select(F.col("station_id").alias("start_station_id"), past.select(F.min("start_date")).scalar().alias("first"))
        first = first.unionByName(registered).groupBy("start_station_id").agg(F.min("first").alias("first"))
    turns = first.select("start_station_id", (F.datediff(end, "first") + 1).alias("history_days"), F.explode(F.sequence(F.lit(0), F.lit(6))).alias("turn"))
    seen = F.greatest(F.floor((F.col("history_days") - F.col("turn") + 6) / 7), F.lit(0))
    weight = (1 - F.pow(F.lit(decay), seen)) / (1 - decay)
    known = turns.select("*", seen.alias("seen"), weight.alias("weight")).join(sums, ["start_station_id", "turn"], "left").fillna(0.0, ["rides"])
    level = known.groupBy("start_station_id").agg((F.sum("rides") / F.sum("weight")).alias("level"))
    trust = F.least(F.col("seen") / 4, F.lit(1.0))
    mean = F.when(F.col("seen") > 0, F.col("rides") / F.col("weight")).otherwise(0.0)
    ahead = F.filter(F.sequence(F.lit(1), F.lit(horizon)), lambda day: F.pmod(-day, F.lit(7)) == F.col("turn"))
    return known.join(level, "start_station_id").select(
        "start_station_id",
        F.explode(ahead).alias("day"),
        (trust * mean + (1 - trust) * F.col("level")).alias("predicted"),
        "history_days",
    ).select("start_station_id", F.date_add(end, F.col("day")).alias("forecast_date"), "predicted", F.col("history_days").cast("long").alias("history_days"))


def backtest(rides: DataFrame, holdout_days: int = 7, **kwargs) -> DataFrame:
    """Mean absolute error of the seasonal forecast and of the week-ago baseline
    on the last ``holdout_days`` stored days, trained only on earlier days."""
    last = rides.select(F.max("start_date")).scalar()
    cut = F.date_sub(last, holdout_days)
    train = rides.where(F.col("start_date") <= cut)
    forecast = seasonal_forecast(train, horizon=holdout_days, as_of=cut, **kwargs)
    dense = dense_daily_departures(rides)
    truth = dense.where(F.col("start_date") > cut)
    naive = dense.select(
        "start_station_id", F.date_add("start_date", 7).alias("start_date"), F.col("departures").alias("_naive")
    )
    scored = (
        truth.join(
            forecast.withColumnRenamed("forecast_date", "start_date"), ["start_station_id", "start_date"], "inner"
        )
        .join(naive, ["start_station_id", "start_date"], "left")
    )
    return scored.agg(
        F.avg(F.abs(F.col("departures") - F.col("predicted"))).alias("mae_seasonal"),
        F.avg(F.abs(F.col("departures") - F.coalesce("_naive", F.lit(0)))).alias("mae_week_ago"),
        F.count(F.lit(1)).alias("station_days"),
    )

__all__ = ["backtest", "daily_departures", "dense_daily_departures", "seasonal_forecast", "weekly_naive_forecast"]
