"""Station table maintenance across many documents: upsert and replay.

``merge_stations_latest`` gives each station its newest valid listing (an
upsert), instead of the insert-only load. ``replay_station_loads`` replays the
insert-only load over every document in time order; whether a document's load
fails depends on which stations earlier documents added, so the replay is
computed as a fixed point over the (document, station) table: assume every
document loads, derive which stations each document would add, mark the
documents whose new stations break a rule or conflict, and repeat until the
set of failing documents stops changing. Each round fixes at least the
earliest undecided document, and the result equals the one-by-one replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.operators.constraints import station_rules
from pedalflow.operators.stations import FLAT_COLUMNS, station_elements, to_stored_types
from pedalflow.schemas import STATION_COLUMNS
from pedalflow.tables import reliable_checkpoint

_VALUES = [c for c in FLAT_COLUMNS if c != "station_id"]


def _broken() -> F.Column:
    return F.greatest(*[cond for _, cond in station_rules()])


def merge_stations_latest(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """The station table after upserting each id's newest agreeing valid listing."""
    elements = station_elements(feed, with_document=True)
    valid = elements.where(~F.coalesce(_broken(), F.lit(False)) & F.col("document").isNotNull())
    newest = valid.groupBy("station_id").agg(F.max("document").alias("_newest"))
    latest = valid.join(newest, "station_id").where(F.col("document") == F.col("_newest"))
    row = F.struct(*_VALUES)
    agreed = (
        latest.groupBy("station_id")
        .agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
        .where(F.col("_lo").eqNullSafe(F.col("_hi")))
        .select("station_id", *[F.col(f"_lo.{c}").alias(c) for c in _VALUES])
    )
    updates = to_stored_types(agreed)
    kept = stored.join(updates.select("station_id"), "station_id", "left_anti")
    return kept.select(*STATION_COLUMNS).unionByName(updates.select(*STATION_COLUMNS))


def replay_station_loads(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Stations appended by replaying insert-only loads document by document.

    Returns the stored station columns plus ``added_by``, the adding
    document's ``last_updated`` as a number.
    """
    elements = station_elements(feed, with_document=True).where(
        F.col("station_id").isNotNull() & F.col("document").isNotNull()
    )
    unseen = elements.join(stored.select("station_id"), "station_id", "left_anti")
    row = F.struct(*_VALUES)
    pairs = reliable_checkpoint(
        unseen.groupBy("document", "station_id").agg(
            F.min(row).alias("_row"),
            (~F.min(row).eqNullSafe(F.max(row)) | F.max(F.coalesce(_broken(), F.lit(False)))).alias("_bad"),
        )
    )
    failed = pairs.sparkSession.createDataFrame([], "document long")
    while True:
        ok_pairs = pairs.join(failed, "document", "left_anti")
        added_at = ok_pairs.groupBy("station_id").agg(F.min("document").alias("_added"))
        new_here = pairs.join(added_at, "station_id", "left").where(
            F.col("_added").isNull() | (F.col("_added") >= F.col("document"))
        )
        now_failed = reliable_checkpoint(new_here.where(F.col("_bad")).select("document").distinct())
        changed = now_failed.exceptAll(failed).isEmpty() and failed.exceptAll(now_failed).isEmpty()
        failed = now_failed
        if changed:
            break
    ok_pairs = pairs.join(failed, "document", "left_anti")
    added_at = ok_pairs.groupBy("station_id").agg(F.min("document").alias("document"))
    added = pairs.join(added_at, ["station_id", "document"])
    flat = added.select("station_id", *[F.col(f"_row.{c}").alias(c) for c in _VALUES], "document")
    return to_stored_types(flat).join(
        flat.select("station_id", F.col("document").alias("added_by")), "station_id"
    ).select(*STATION_COLUMNS, "added_by")
