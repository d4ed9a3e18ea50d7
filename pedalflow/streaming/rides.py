"""Continuous ride loading and network counts over arriving trip files.

Sources are folders that trip files (or station documents) arrive in, read
with a declared schema. Progress lives in the query's checkpoint folder, which
must be on shared storage; a restarted query resumes from it.

* Counts (routes per day, arrivals per station, first sighting of a station)
  are stateful streaming aggregations. Rides are de-duplicated across batches
  by Spark's streaming de-duplication on the seven ride columns, without a
  watermark, because a copy may arrive arbitrarily late; its state holds one
  key per distinct ride and is partitioned across the state store. Updated
  rows go to an append-only changelog, tagged with the batch id; the current
  value of a key is its row from the latest batch. A batch replayed after a
  failure rewrites the same rows, so reading stays correct.
* The ride load appends through ``foreachBatch``: each micro-batch is
  normalised, filtered, de-duplicated, and has rides already in the target
  removed before it is numbered and appended. A replayed batch therefore
  appends nothing twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

from pedalflow.functions.timestamps import month_label
from pedalflow.operators.constraints import check_constraints, ride_rules
from pedalflow.operators.ids import dense_ids
from pedalflow.operators.stations import station_elements
from pedalflow.operators.trips import keep_known_start, normalize_trips, station_ids
from pedalflow.plans.ride_load import LoadRejected
from pedalflow.schemas import DEFAULT_CUTOFF, RIDE_COLUMNS, RIDE_PARTITION, STATION_FEED_SCHEMA
from pedalflow.sinks.ledger import Position, note_position, table_position
from pedalflow.sinks.tables import append_rides, ensure_ride_table, read_rides
from pedalflow.tables import reliable_checkpoint


def _files(spark: SparkSession, schema: T.StructType, per_batch: int | None) -> DataStreamReader:
    reader = spark.readStream.schema(schema)
    return reader if per_batch is None else reader.option("maxFilesPerTrigger", per_batch)


def first_cutoff(spark: SparkSession, target: str, checkpoint: str) -> dt.date:
    """The day after which a stream loads rides, fixed at its first start.

    It is the latest stored start day then, and is kept beside the stream's
    checkpoint: the stream itself adds later days to the table, and files that
    arrive after a restart may still hold earlier ones.
    """
    path = f"{checkpoint.rstrip('/')}_cutoff"
    try:
        return spark.read.schema("cutoff date").parquet(path).first()[0]
    except AnalysisException:
        latest = read_rides(spark, target).agg(F.coalesce(F.max("start_date"), F.lit(DEFAULT_CUTOFF).cast("date")).alias("cutoff"))
        latest.write.parquet(path)
        return spark.read.parquet(path).first()[0]


def trip_stream(spark: SparkSession, source: str, schema: T.StructType, *, files_per_batch: int | None = None) -> DataFrame:
    """Trip records arriving as Parquet files in ``source``; a batch takes all new files unless limited."""
    return _files(spark, schema, files_per_batch).parquet(source)


def station_stream(spark: SparkSession, source: str, *, files_per_batch: int | None = None) -> DataFrame:
    """Station documents arriving as Parquet files in ``source``."""
    return _files(spark, STATION_FEED_SCHEMA, files_per_batch).parquet(source)


def streamed_rides(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Distinct usable rides that ended at a station, de-duplicated across batches."""
    rides = normalize_trips(trips).where(
        F.col("started_at").isNotNull() & F.col("end_station_id").isNotNull()
    )
    return keep_known_start(rides, stations).dropDuplicates(RIDE_COLUMNS)


def route_counts_stream(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Running ride counts per ``(start_date, src, dst)``."""
    return streamed_rides(trips, stations).groupBy(
        "start_date", F.col("start_station_id").alias("src"), F.col("end_station_id").alias("dst")
    ).agg(F.count(F.lit(1)).alias("count"))


def in_degrees_stream(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Running arrivals per end station."""
    return streamed_rides(trips, stations).groupBy(F.col("end_station_id").alias("id")).agg(
        F.count(F.lit(1)).alias("inDegree")
    )


def new_stations_stream(documents: DataFrame, stored: DataFrame) -> DataFrame:
    """First document time of every listed station id that is not stored."""
    elements = station_elements(documents, with_document=True).where(F.col("station_id").isNotNull())
    ids = station_ids(stored)
    unseen = elements.join(ids, elements["station_id"] == ids["_station"], "left_anti")
    return unseen.groupBy("station_id").agg(F.min("document").alias("first_seen"))


def run_to_changelog(updates: DataFrame, changelog: str, checkpoint: str, *, available_now: bool = True):
    """Run a streaming aggregation, appending updated rows with their batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("append").parquet(changelog)

    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def current_values(spark: SparkSession, changelog: str, keys: list[str]) -> DataFrame:
    """The latest row of every key in a changelog written by ``run_to_changelog``."""
    log = spark.read.parquet(changelog)
    values = [c for c in log.columns if c not in keys and c != "_batch"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "_batch").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def on_same_days(stored: DataFrame, rides: DataFrame) -> DataFrame:
    """The stored rides that start on a day of ``rides``, found without a shuffle of the stored table."""
    days = rides.select(month_label("start_date").alias(RIDE_PARTITION), "start_date").distinct()
    # One row per day: a bounded side, safe to broadcast.
    return stored.join(F.broadcast(days), [RIDE_PARTITION, "start_date"], "left_semi")


def ride_load_stream(
    trips: DataFrame,
    stations: DataFrame,
    target: str,
    checkpoint: str,
    *,
    cutoff: dt.date | None = None,
    available_now: bool = True,
):
    """Continuously append new rides to the ride table at ``target``.

    The cutoff is the latest stored start day when the stream first started (or
    the given one). Each micro-batch appends its usable rides after the cutoff that
    the table does not hold yet, numbered above the table's greatest id.
    """
    spark = trips.sparkSession
    ensure_ride_table(spark, target)
    if cutoff is None:
        cutoff = first_cutoff(spark, target, checkpoint)
    cut = F.lit(cutoff).cast("date")

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        rides = keep_known_start(normalize_trips(batch), stations)
        rides = rides.where(F.col("start_date") > cut).select(*RIDE_COLUMNS).distinct()
        rides = reliable_checkpoint(rides)
        if rides.isEmpty():
            return
        same_days = on_same_days(read_rides(spark, target), rides)
        new = reliable_checkpoint(rides.subtract(same_days.select(*RIDE_COLUMNS)))
        problems = check_constraints(new, ride_rules())
        if not problems.isEmpty():
            raise LoadRejected(f"batch {batch_id} breaks the ride table rules", problems)
        added, latest = new.agg(F.count(F.lit(1)), F.max("start_date")).first()
        if added:
            top_id, last_date = table_position(spark, target)
            append_rides(dense_ids(new, top_id), target)
            note_position(spark, target, Position(top_id + added, max(filter(None, (last_date, latest)))))

    writer = trips.writeStream.option("checkpointLocation", checkpoint).foreachBatch(append_batch)
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query
