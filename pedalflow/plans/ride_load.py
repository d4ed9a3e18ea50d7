"""Incremental loading of monthly trip files into the stored ride table.

Steps:

1. Create the ride table if it is absent.
2. Resolve the load position (cutoff day, resume month) and the greatest
   stored ``rides_id`` as literals, from the table's ledger: stored rides
   aren't read for it, and the plan must not re-read the table after rows are
   appended to it.
3. Take every row of the given feed; a ride's own day decides, not its file.
   The resume month tells callers which monthly files are worth fetching.
4. Build the batch: usable rides after the cutoff, each seven-column ride
   once across all months, minus rides already stored (null equals null).
5. Materialise the batch in the shared checkpoint folder, so the rule check,
   the id numbering and the write all see the same rows, even if executors
   are lost and tasks re-run.
6. Check the table rules on the whole batch; any breaking row stops the load
   before anything is written.
7. Number the batch above the stored ids, append it in one write, and note
   the new position in the ledger.

Running the load again over the same input appends nothing: every ride of
the first run is then stored and removed by step 4.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.operators.constraints import check_constraints, ride_rules
from pedalflow.operators.ids import dense_ids
from pedalflow.operators.loads import count_reasons, high_water_mark, new_rides, sorted_rides
from pedalflow.schemas import DEFAULT_CUTOFF, DEFAULT_RESUME_PERIOD, RIDE_COLUMNS
from pedalflow.sinks.ledger import Position, note_position, table_position
from pedalflow.sinks.tables import append_rides, ensure_ride_table, read_rides
from pedalflow.tables import reliable_checkpoint


class LoadRejected(RuntimeError):
    """A batch broke a table rule; nothing was written."""

    def __init__(self, message: str, problems: DataFrame):
        super().__init__(message)
        self.problems = problems


class RideLoad(NamedTuple):
    appended: DataFrame  # rides_id plus the seven ride columns of every appended ride
    report: DataFrame  # reason, n: every feed row under the first reason that applies
    cutoff: dt.date
    resume_period: str
    first_id: int  # the greatest stored rides_id before the load


def load_position(stored: DataFrame, cutoff: dt.date | str | None = None) -> tuple[dt.date, str, int]:
    """Cutoff day, resume month and greatest stored id, in one aggregate job."""
    row = (
        high_water_mark(stored)
        .withColumn("max_id", stored.agg(F.coalesce(F.max("rides_id"), F.lit(0))).scalar())
        .first()
    )
    if cutoff is None:
        return row["cutoff_date"], row["resume_period"], int(row["max_id"])
    cut = dt.date.fromisoformat(cutoff) if isinstance(cutoff, str) else cutoff
    return cut, cut.strftime("%Y/%m"), int(row["max_id"])


def table_load_position(spark: SparkSession, target: str, cutoff: dt.date | str | None = None) -> tuple[dt.date, str, int]:
    """load_position() of the ride table at ``target``, without reading its rides."""
    top_id, last_date = table_position(spark, target)
    if cutoff is None and last_date is None:
        return dt.date.fromisoformat(DEFAULT_CUTOFF), DEFAULT_RESUME_PERIOD, top_id
    cut = dt.date.fromisoformat(cutoff) if isinstance(cutoff, str) else cutoff or last_date
    return cut, cut.strftime("%Y/%m"), top_id


def load_rides(
    spark: SparkSession,
    feed: DataFrame,
    stations: DataFrame,
    target: str,
    *,
    cutoff: dt.date | str | None = None,
    inclusive: bool = False,
) -> RideLoad:
    """Load the trip ``feed`` (raw records) into ``target``.

    ``cutoff`` overrides the stored load position, to repair a stopped or
    half-written load from an earlier day; ``inclusive`` re-reads the cutoff
    day itself, completing a partly loaded day without duplicates.
    """
    ensure_ride_table(spark, target)
    stored = read_rides(spark, target)
    last_date = table_position(spark, target).last_date
    cut, resume, max_id = table_load_position(spark, target, cutoff)
    cut_col = F.lit(cut).cast("date")

    # The feed is parsed once, for the batch and for the report.
    rides = reliable_checkpoint(sorted_rides(feed, stations, cut_col, inclusive=inclusive))
    batch = reliable_checkpoint(new_rides(rides, stored, cut_col))
    problems = check_constraints(batch, ride_rules())
    if not problems.isEmpty():
        raise LoadRejected("ride batch breaks the ride table rules; nothing was written", problems)
    numbered = dense_ids(batch, max_id).select("rides_id", *RIDE_COLUMNS)
    added, latest = batch.agg(F.count(F.lit(1)), F.max("start_date")).first()
    # The six rows are kept as literal rows.
    report = spark.createDataFrame(count_reasons(rides, F.lit(added)).collect(), "reason string, n long")
    if added:
        append_rides(numbered, target)
        note_position(spark, target, Position(max_id + added, max(filter(None, (last_date, latest)))))
    return RideLoad(numbered, report, cut, resume, max_id)


def first_load(spark: SparkSession, feed: DataFrame, stations: DataFrame, target: str) -> RideLoad:
    """Full load of every monthly file into a new, empty ride table."""
    return load_rides(spark, feed, stations, target, cutoff=None)


__all__ = ["DEFAULT_CUTOFF", "DEFAULT_RESUME_PERIOD", "LoadRejected", "RideLoad", "first_load", "load_position", "load_rides", "table_load_position"]
