"""Compression of vectors to one byte for each part, with codebooks learned by ball k-means.

A vector is cut into equal parts, and each part is replaced by the number of
the nearest entry in its position's codebook. The codebooks are learned in
rounds. Between rounds every part remembers its entry, so an entry has a ball
of members around it:

* Entries further from it than twice the ball's radius are no neighbours and
  are not looked at.
* Members nearer to it than half the way to the nearest neighbour are the
  ball's stable core and stay without any work.
* The rest of the ball is cut into rings; a ring is compared with the
  neighbours that its outermost member can reach.

The result is the same as comparing every part with every entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.vectors import Sums, move_to_means, unpack, whole_vectors
from pedalflow.tables import reliable_checkpoint, stored

DIMS = 64
PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Distances of smaller components are exact in floating point, which multiplies matrices much faster.
EXACT = 1 << 22
#: A table of labels is sent to every executor up to so many rows.
BROADCAST_ROWS = 10_000

_WIDTH = DIMS // PARTS


def nearest_entries(parts: np.ndarray, home: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every part, the lower index on ties, and its squared distance.

    ``home`` is the entry whose ball each part is in; any entry gives the same
    result, a near one gives it faster.
    """
    if max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0)) < EXACT:
        parts, entries = parts.astype(np.float64), entries.astype(np.float64)
    lengths = (entries**2).sum(axis=1)
    gaps = np.stack([((entries - e) ** 2).sum(axis=1) for e in entries])
    order = np.argsort(gaps, axis=1, kind="stable")
    gaps = np.take_along_axis(gaps, order, axis=1)
    distance = ((parts - entries[home]) ** 2).sum(axis=1)
    code = home.copy()
    by_ball = np.lexsort((distance, home))
    ends = np.searchsorted(home[by_ball], np.arange(len(entries) + 1))
    for ball in np.flatnonzero(np.diff(ends)):
        members = by_ball[ends[ball] : ends[ball + 1]]
        # How many entries may be as near as this one; distances are squared, so twice as far is four times as much.
        reach = np.searchsorted(gaps[ball], 4 * distance[members], side="right")
        at = np.searchsorted(reach, 1, side="right")
        while at < len(members):
            to = np.searchsorted(reach, 2 * reach[at], side="right")
            ring, near = members[at:to], np.sort(order[ball, : reach[to - 1]])
            found = lengths[near] - 2 * parts[ring] @ entries[near].T
            best = found.argmin(axis=1)
            code[ring] = near[best]
            distance[ring] = found[np.arange(len(ring)), best] + (parts[ring] ** 2).sum(axis=1)
            at = to
    return code, distance.astype(np.int64)


def encoded(kept: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """The rows of ``kept`` with new ``codes`` and ``error``, starting from the codes they have, if any."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = unpack(batch["packed"], DIMS).reshape(-1, PARTS, _WIDTH)
            if "codes" in batch.schema.names:
                homes = np.frombuffer(b"".join(batch["codes"].to_pylist()), np.uint8).reshape(-1, PARTS).astype(np.int64)
            else:
                homes = np.zeros((len(vectors), PARTS), np.int64)
            found = [nearest_entries(vectors[:, p], homes[:, p], codebooks[p]) for p in range(PARTS)]
            codes = np.stack([code for code, _ in found], axis=1).astype(np.uint8)
            error = sum(distance for _, distance in found)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], batch["packed"], pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)],
                ["vec_id", "label", "packed", "codes", "error"],
            )

    types = ", ".join(f"{name} {kept.schema[name].dataType.simpleString()}" for name in ("vec_id", "label"))
    return kept.mapInArrow(run, f"{types}, packed binary, codes binary, error long")


def entry_sums(rows: DataFrame, entries: int) -> DataFrame:
    """Sums of the parts that have each code, by task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [Sums(entries, _WIDTH) for _ in range(PARTS)]
        for batch in batches:
            vectors = unpack(batch["packed"], DIMS).reshape(-1, PARTS, _WIDTH)
            codes = np.frombuffer(b"".join(batch["codes"].to_pylist()), np.uint8).reshape(-1, PARTS)
            for p in range(PARTS):
                sums[p].add(codes[:, p], vectors[:, p])
        for p in range(PARTS):
            yield sums[p].rows(p)

    return rows.select("packed", "codes").mapInArrow(run, Sums.TYPE)


def compress_vectors(vectors: DataFrame, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, label, code, error`` of every vector of 64 components, and the codebooks.

    ``code`` has two hexadecimal digits for each part, ``error`` is the squared
    distance between the vector and what its code stands for. The codebooks are
    an array by part, entry and component; they start as the vectors with the
    smallest ``vec_id``. Vectors with missing or non-finite components, or
    another number of them, are left out. Rows that share a ``vec_id`` are
    vectors of their own. Without any vector the codebooks are empty.
    """
    kept = reliable_checkpoint(whole_vectors(vectors, DIMS, "vec_id", "label"))
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "packed").limit(entries).collect()
    codebooks = unpack([bytes(r.packed) for r in first], DIMS).reshape(-1, PARTS, _WIDTH).transpose(1, 0, 2)
    code = lambda rows: rows.select("vec_id", "label", F.lower(F.hex("codes")).alias("code"), "error")
    if not len(first):
        return code(kept.select("*", F.lit(b"").alias("codes"), F.lit(0).cast("long").alias("error"))), codebooks
    now = stored(encoded(kept, codebooks))
    for _ in range(rounds):
        codebooks = move_to_means(codebooks, entry_sums(now.rows, len(first)))
        before, now = now, stored(encoded(now.rows, codebooks))
        before.delete()
    return code(now.rows), codebooks


def code_errors(vectors: DataFrame) -> DataFrame:
    """What compression costs: ``vec_id, code, error, label_error, codebooks_sha256``.

    ``label_error`` is the error summed over all vectors with the same label,
    those without one together; the digest is of the final codebooks.
    """
    codes, codebooks = compress_vectors(vectors)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    labels = reliable_checkpoint(codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error")))
    if labels.count() <= BROADCAST_ROWS:
        labels = F.broadcast(labels)
    joined = codes.join(labels, F.col("label").eqNullSafe(F.col("same")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
