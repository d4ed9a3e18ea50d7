"""Every job that has reference SQL returns the same rows as DuckDB."""

import inspect

import pytest

from pedalflow.jobs import calendar, corrections, forecast, history, loads, network, sources, stations, trips
from pedalflow.testing.compare import compare


def _cases():
    for module in (trips, stations, network, forecast, calendar, sources, loads, history, corrections):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if sql is not None and fn.__module__ == module.__name__:
                yield pytest.param(fn, sql, id=name)
    yield pytest.param(trips.rejected_trips, trips.REJECTED_TRIPS_SQL, id="rejected_trips")


CASES = list(_cases())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES)
def test_job_matches_sql(spark, data_root, scale, job, sql):
    tables = f"{data_root}/{scale}"
    df = job(spark, tables)
    # Which new ride gets which id is open; the ids' own laws are tested elsewhere.
    assert compare(df, sql, tables, ignore=("rides_id",)) is None


def test_enough_cases():
    assert len(CASES) >= 45
