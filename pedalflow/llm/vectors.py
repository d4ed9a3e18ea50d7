"""Vectors as whole numbers, so that distances and means are exact whatever the order of rows.

A component x stands as floor(1024 * x). Between jobs a vector is one binary
value of packed 32-bit integers; in a task, many of them are one numpy matrix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 1024
#: Squared distances of vectors up to this size fit 64 bits with room to spare.
LARGEST = 1 << 27


def whole_vectors(vectors: DataFrame, dims: int, *keep: str, column: str = "embedding") -> DataFrame:
    """The columns ``keep`` and ``packed`` of every row whose vector has ``dims`` components, all finite.

    Rows with another vector, or none, are left out. A component of 131,072 or
    more in size is an error, as distances would no longer fit a long.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = pc.fill_null(pc.equal(pc.list_value_length(batch["vector"]), dims), False)
            batch = batch.filter(fits)
            values = batch["vector"].flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)
            finite = np.isfinite(values).all(axis=1)
            whole = np.floor(values[finite] * SCALE)
            if len(whole) and np.abs(whole).max() >= LARGEST:
                raise ValueError(f"A vector has a component of {LARGEST // SCALE} or more in size")
            packed = pa.array([row.tobytes() for row in whole.astype("<i4")], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.filter(pa.array(finite)).select(list(keep)).columns, packed], [*keep, "packed"])

    chosen = vectors.select(*keep, F.col(column).alias("vector"))
    types = ", ".join(f"`{name}` {chosen.schema[name].dataType.simpleString()}" for name in keep)
    return chosen.mapInArrow(run, f"{types}, packed binary")


def unpack(packed: pa.Array | list[bytes], dims: int) -> np.ndarray:
    """Packed vectors as a matrix of 64-bit integers."""
    values = packed if isinstance(packed, list) else packed.to_pylist()
    return np.frombuffer(b"".join(values), dtype="<i4").reshape(-1, dims).astype(np.int64)


class Sums:
    """Counts and componentwise sums of numbered groups of vectors, gathered over a task."""

    TYPE = "part int, place int, n long, sums array<long>"

    def __init__(self, groups: int, dims: int) -> None:
        self.n = np.zeros(groups, np.int64)
        self.sums = np.zeros((groups, dims), np.int64)

    def add(self, group: np.ndarray, values: np.ndarray) -> None:
        order = np.argsort(group, kind="stable")
        found, first = np.unique(group[order], return_index=True)
        if len(found):
            self.n[found] += np.diff(np.append(first, len(group)))
            self.sums[found] += np.add.reduceat(values[order].astype(np.int64), first, axis=0)

    def rows(self, part: int = 0) -> pa.RecordBatch:
        """One row for each group that has vectors."""
        used = np.flatnonzero(self.n)
        columns = [np.full(len(used), part, np.int32), used.astype(np.int32), self.n[used]]
        lists = pa.array(list(self.sums[used]), pa.list_(pa.int64()))
        return pa.RecordBatch.from_arrays([*map(pa.array, columns), lists], ["part", "place", "n", "sums"])


def move_to_means(centres: np.ndarray, sums: DataFrame) -> np.ndarray:
    """Each centre, by part and place, at the rounded down mean of its vectors; one without any stays.

    ``sums`` has the rows of many tasks. Spark adds them up, so the driver
    gets one row for each component of a centre.
    """
    single = sums.select("part", "place", "n", F.posexplode("sums").alias("i", "value"))
    total = single.groupBy("part", "place", "i").agg(F.sum("n").alias("n"), F.sum("value").alias("value")).toArrow()
    part, place, i, n, value = (column.to_numpy() for column in total.columns)
    moved = centres.copy()
    moved[part, place, i] = value // n
    return moved
