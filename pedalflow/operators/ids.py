"""Surrogate keys for appended rides.

A table identity column hands out ``m+1 .. m+n`` to a batch of ``n`` rows.
Numbering with a global ``row_number`` would move every row to one task, so
the batch is numbered in place instead: rows are counted per partition, the
(small, one row per partition) counts are turned into offsets, and each row's
id is its partition's offset plus its position inside the partition. The
input must be deterministic (for example a checkpoint), so that the counting
pass and the numbering pass see the same partitions in the same order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def dense_ids(batch: DataFrame, after: Column | int, name: str = "rides_id") -> DataFrame:
    """Add ``name`` numbered ``after+1 .. after+n`` (order carries no meaning)."""
    base = F.lit(after) if isinstance(after, int) else after
    tagged = batch.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_row", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), _ROW_BITS)
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    # One row per partition: a bounded side, safe to broadcast.
    numbered = tagged.join(F.broadcast(offsets), "_pid")
    cols = [c for c in batch.columns]
    return numbered.select(
        (base.cast("long") + F.col("_off") + F.col("_row") + F.lit(1)).alias(name), *cols
    )
