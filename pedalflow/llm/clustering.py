"""Clustering of vectors around centroids, with Orchard's search for the nearest one.

Each centroid has a list of the others by their distance from it. A vector
starts at one centroid and walks down its list. When it meets a nearer
centroid it goes on with that one's list; centroids it has met are not measured
again. By the triangle inequality the search may stop at the first centroid
that is more than twice as far from the current one as the vector is.

Only centroids and, in each round, their sums pass through the driver. Every
round reads the vectors where they lie and shuffles one row for each centroid
and task, so neither a common vector nor a large cluster gathers anywhere.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.vectors import Sums, move_to_means, unpack, whole_vectors
from pedalflow.tables import reliable_checkpoint

DIMS = 64
CLUSTERS = 8
ROUNDS = 10


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distance of each row of ``a`` from the same row of ``b``."""
    apart = a - b
    return np.einsum("ij,ij->i", apart, apart)


def neighbour_lists(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each centroid, all of them by distance from it, and these squared distances."""
    gaps = np.stack([squared(centroids, c) for c in centroids])
    order = np.argsort(gaps, axis=1, kind="stable")
    return order, np.take_along_axis(gaps, order, axis=1)


def nearest(vectors: np.ndarray, centroids: np.ndarray, lists: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every vector, the smaller number on ties, and its squared distance.

    All vectors take a step of their own search at once.
    """
    order, gaps = lists
    n, k = len(vectors), len(centroids)
    at, place = np.zeros(n, np.int64), np.zeros(n, np.int64)
    best = squared(vectors, centroids[at])
    met = np.zeros((n, k), dtype=bool)
    met[:, 0] = True
    walking = np.arange(n)
    while len(walking):
        # Distances are squared, so twice as far is four times as much.
        near = gaps[at[walking], place[walking]] <= 4 * best[walking]
        walking = walking[near]
        other = order[at[walking], place[walking]]
        place[walking] += 1
        new = ~met[walking, other]
        row, other = walking[new], other[new]
        met[row, other] = True
        found = squared(vectors[row], centroids[other])
        closer = (found < best[row]) | (found == best[row]) & (other < at[row])
        row = row[closer]
        at[row], best[row], place[row] = other[closer], found[closer], 0
        walking = walking[place[walking] < k]
    return at, best


def first_centroids(kept: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors with the smallest SHA-256 of ``seed:vec_id``: a random choice that reruns repeat."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = kept.orderBy(key.asc_nulls_last(), "packed").limit(clusters).collect()
    return unpack([bytes(r.packed) for r in rows], DIMS)


def centroid_sums(kept: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Sums of the vectors that are nearest to each centroid, by task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists, sums = neighbour_lists(centroids), Sums(*centroids.shape)
        for batch in batches:
            vectors = unpack(batch["packed"], DIMS)
            sums.add(nearest(vectors, centroids, lists)[0], vectors)
        yield sums.rows()

    return kept.select("packed").mapInArrow(run, Sums.TYPE)


def assigned(kept: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id, cluster, distance`` of every vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = neighbour_lists(centroids)
        for batch in batches:
            cluster, distance = nearest(unpack(batch["packed"], DIMS), centroids, lists)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    kind = kept.schema["vec_id"].dataType.simpleString()
    return kept.mapInArrow(run, f"vec_id {kind}, cluster int, distance long")


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 3) -> DataFrame:
    """The cluster of every vector of 64 components.

    Returns ``vec_id, cluster, distance, cluster_inertia, inertia,
    centroid_sha256``: the squared distance from the final centroid, its sum
    over the cluster and over all, and a digest of the centroid. Vectors with
    missing or non-finite components, or another number of them, are left out.
    Rows that share a ``vec_id`` are vectors of their own. With fewer vectors
    than ``clusters``, each is a centroid; without any the result is empty.
    """
    kept = reliable_checkpoint(whole_vectors(vectors, DIMS, "vec_id"))
    centroids = first_centroids(kept, clusters, seed)
    for _ in range(rounds if len(centroids) else 0):
        moved = move_to_means(centroids[None], centroid_sums(kept, centroids))[0]
        if (moved == centroids).all():
            break
        centroids = moved
    if not len(centroids):
        out = kept.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
        return out.select("*", F.col("distance").alias("cluster_inertia"), F.col("distance").alias("inertia"), F.lit("").alias("centroid_sha256"))
    found = reliable_checkpoint(assigned(kept, centroids))
    inertia = {r.cluster: r.total for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    # One row for each centroid.
    facts = vectors.sparkSession.createDataFrame(
        [(c, total, sum(inertia.values()), digests[c]) for c, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return found.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
