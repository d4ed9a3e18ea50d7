"""Demand forecasting jobs over stored rides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalflow.jobs.common import ride_store, station_store
from pedalflow.operators import forecast


def weekly_naive_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station-day predicted by the same station's departures a week earlier."""
    return forecast.weekly_naive_forecast(ride_store(spark, tables_dir))


WEEKLY_NAIVE_FORECAST_SQL = """
WITH c AS (SELECT start_station_id, start_date, count(*) AS n FROM ride_store GROUP BY ALL),
b AS (SELECT min(start_date) + 7 AS lo, max(start_date) AS hi FROM ride_store),
j AS (SELECT coalesce(a.start_station_id, p.start_station_id) AS start_station_id,
             coalesce(a.start_date, CAST(p.start_date + 7 AS DATE)) AS start_date,
             coalesce(p.n, 0) AS predicted, coalesce(a.n, 0) AS actual
      FROM c a FULL OUTER JOIN c p ON a.start_station_id = p.start_station_id AND a.start_date = p.start_date + 7)
SELECT start_station_id, start_date, predicted, actual, actual - predicted AS error
FROM j, b WHERE start_date BETWEEN lo AND hi
"""


def demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next week's daily departures per station from same-weekday history."""
    return forecast.seasonal_forecast(ride_store(spark, tables_dir), station_store(spark, tables_dir))


def demand_forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out error of the demand forecast and of the week-ago baseline on the last stored week."""
    return forecast.backtest(ride_store(spark, tables_dir), holdout_days=7)
