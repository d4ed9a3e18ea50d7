"""The whole run from published files, with files on disk as the published ones."""

import gzip
import json
import os

import pytest

from pedalflow.plans.published import published_files, refresh_from_published_files, stored_report
from pedalflow.plans.ride_cleaning import remove_repeated_rides
from pedalflow.schemas import RIDE_COLUMNS
from pedalflow.sinks.tables import read_rides, read_stations
from pedalflow.sinks.versions import current_version
from pedalflow.sources.feeds import FetchFailed, land_feeds, landed_trips


def _ride(day: str, start: str, end: str | None) -> str:
    return json.dumps({"started_at": f"{day} 08:00:00.123456+00:00", "ended_at": f"{day} 08:10:00.000000+00:00", "duration": 600, "start_station_id": start, "end_station_id": end})


@pytest.fixture
def published(scratch):
    """Made-up trip files for two months, with a broken line, and a station document."""
    station = lambda i: {"station_id": i, "name": f"Station {i}", "capacity": 10, "lat": 55.9, "lon": -3.2, "address": None}
    files = {
        "2018/09.json": [_ride("2018-09-20", "1", "2"), _ride("2018-09-20", "1", "2"), "{broken", _ride("2018-09-21", "9", "1")],
        "2018/10.json": [_ride("2018-10-01", "2", "1"), _ride("2018-09-20", "1", "2"), _ride("2018-10-02", "2", None)],
        "stations.json": [json.dumps({"ttl": 10, "last_updated": 1537000000, "data": {"stations": [station("1"), station("2")]}}, indent=2)],
    }
    for name, lines in files.items():
        os.makedirs(os.path.dirname(f"{scratch}/{name}"), exist_ok=True)
        with open(f"{scratch}/{name}", "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
    return scratch


def test_refresh_is_all_or_nothing_and_repeatable(spark, published):
    tables = [f"{published}/{name}" for name in ("stations", "rides", "report")]
    files = lambda last: published_files(spark, f"file://{published}/%s.json", f"file://{published}/stations.json", "2018/09", last)
    with pytest.raises(FetchFailed) as failure:
        refresh_from_published_files(spark, files("2018/11"), *tables, f"{published}/run1")
    assert [r.url for r in failure.value.problems.collect()] == [f"file://{published}/2018/11.json"]
    assert read_rides(spark, tables[1]).count() == 0 and stored_report(spark, tables[2]) is None

    first = refresh_from_published_files(spark, files("2018/10"), *tables, f"{published}/run2")
    assert {(r.month, r.lines) for r in first.manifest.collect()} == {("2018/09", 4), ("2018/10", 3), (None, 1)}
    rides = read_rides(spark, tables[1])
    assert rides.count() == 3 and read_stations(spark, tables[0]).count() == 2
    assert all("comment" in rides.schema[c].metadata for c in ["rides_id", *RIDE_COLUMNS])
    report = sorted(map(str, first.report.collect()))
    assert len(report) == 6

    again = refresh_from_published_files(spark, files("2018/10"), *tables, f"{published}/run3")
    assert read_rides(spark, tables[1]).count() == 3 and sorted(map(str, again.report.collect())) == report
    assert current_version(spark, tables[2], "report").endswith("version=1")


def test_downloads_are_unpacked_and_shared_by_tasks(spark, scratch):
    """Made-up trip files, one ride each."""
    months = [f"2018/{m:02}" for m in range(1, 13)]
    for month in months:
        os.makedirs(f"{scratch}/2018", exist_ok=True)
        with gzip.open(f"{scratch}/{month}.json.gz", "wt", encoding="utf-8") as f:
            f.write(_ride(f"{month.replace('/', '-')}-01", "1", "2") + "\n")
    files = spark.createDataFrame([(f"file://{scratch}/{m}.json.gz", "trips", m) for m in months], "url string, kind string, month string")
    landed = land_feeds(files.repartition("url"), f"{scratch}/landed")
    assert sorted((r.feed_month, r.started_at[:7]) for r in landed_trips(landed).collect()) == [(m, m.replace("/", "-")) for m in months]
    assert len(landed.inputFiles()) > 4


def test_cleaned_and_removed_rides_are_the_table(spark, data_root, scratch):
    rides = spark.read.parquet(f"{data_root}/odd/ride_store.parquet").select("rides_id", *RIDE_COLUMNS)
    # A run that stopped before the cleaned table was complete leaves a version that doesn't count.
    rides.limit(3).write.parquet(f"{scratch}/t/version=1/removed")
    assert current_version(spark, f"{scratch}/t", "rides") is None
    version = remove_repeated_rides(rides, f"{scratch}/t")
    assert current_version(spark, f"{scratch}/t", "rides") == version == f"{scratch}/t/version=2"
    cleaned, removed = (read_rides(spark, f"{version}/{name}").select(*rides.columns) for name in ("rides", "removed"))
    assert removed.count() > 0 and cleaned.select(*RIDE_COLUMNS).distinct().count() == cleaned.count()
    both = cleaned.unionByName(removed)
    assert both.exceptAll(rides).isEmpty() and rides.exceptAll(both).isEmpty()
    again = remove_repeated_rides(cleaned, f"{scratch}/t")
    assert read_rides(spark, f"{again}/removed").isEmpty()
