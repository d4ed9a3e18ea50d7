"""Forecasts: held-out accuracy against the week-ago baseline, and the dense day grid."""

import datetime as dt

import pytest

from pedalflow.jobs.common import ride_store
from pedalflow.operators import forecast


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_seasonal_forecast_beats_week_ago(spark, data_root, scale):
    row = forecast.backtest(ride_store(spark, f"{data_root}/{scale}"), holdout_days=7).first()
    assert row.station_days > 0
    assert row.mae_seasonal < row.mae_week_ago


def test_dense_grid_fills_missing_days(spark):
    rides = spark.createDataFrame(
        [("a", dt.date(2024, 1, 1)), ("a", dt.date(2024, 1, 4)), ("a", dt.date(2024, 1, 4)), ("b", dt.date(2024, 1, 3))],
        "start_station_id string, start_date date",
    )
    got = {(r.start_station_id, r.start_date.day): r.departures for r in forecast.dense_daily_departures(rides).collect()}
    assert got == {("a", 1): 1, ("a", 2): 0, ("a", 3): 0, ("a", 4): 2, ("b", 3): 1, ("b", 4): 0}


def test_forecast_horizon_and_weekday(spark):
    rows = [("a", dt.date(2024, 1, 1) + dt.timedelta(days=i)) for i in range(28) for _ in range(3 if i % 7 == 0 else 1)]
    rides = spark.createDataFrame(rows, "start_station_id string, start_date date")
    out = {r.forecast_date: r.predicted for r in forecast.seasonal_forecast(rides, horizon=7).collect()}
    assert sorted(out) == [dt.date(2024, 1, 29) + dt.timedelta(days=i) for i in range(7)]
    # Mondays (every 7th day from 1 January) are busier, and the forecast says so.
    assert out[dt.date(2024, 1, 29)] == pytest.approx(3.0)
    assert out[dt.date(2024, 1, 30)] == pytest.approx(1.0)
