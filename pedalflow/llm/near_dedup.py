"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Two documents are linked if their sets of five-word shingles overlap by 75
percent or more; linked documents form groups, and one of each group stays.

1. Documents with the same set are one from here on, however many there are.
2. Each set gets a MinHash signature, cut into bands. Sets that agree on a
   band share a bucket and are candidates.
3. Candidates are compared a batch of signature values at a time. A pair is
   dropped as soon as the values seen make a similarity of 75 percent less
   likely than the chosen miss probability.
4. What survives is confirmed on the full sets.

A bucket's sets are not paired all with all. First each set is compared with
one other only: of the first documents of its buckets, the one it shares most
buckets with. Groups found so need no more pairs inside. Only in buckets that
still hold several groups, the sets outside the largest group are compared
with all others, a block of signatures against a block. Full sets are fetched
for the few that may be similar, and no link between groups is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.text import mix, shingle_sets, text_chunks
from pedalflow.operators.graph import component_labels
from pedalflow.tables import reliable_checkpoint

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
#: Bands and signature values in each: a pair at 75 percent shares none with a probability of 2 in 100,000.
BANDS, BAND_VALUES = 40, 5
#: Signature values compared before each decision.
BATCH = 40
#: Sets compared with as many others at once; a long set counts once more for each LONG_SET shingles.
BLOCK, LONG_SET = 1024, 4096
#: A pair is dropped if the chance that it is similar enough falls below this.
MISS = 1e-6

_VALUES = BANDS * BAND_VALUES
_FACTORS = (mix(np.arange(1, _VALUES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_ADDENDS = (mix(np.arange(5001, _VALUES + 5001, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash signatures of non-empty sets, uint32, sets x values."""
    first = np.concatenate([[0], np.cumsum([len(s) for s in sets])])[:-1]
    members = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat(members * f + a, first) for f, a in zip(_FACTORS, _ADDENDS)], axis=1)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band of each signature."""
    parts = signature.reshape(len(signature), BANDS, BAND_VALUES).astype(np.uint64)
    keys = np.arange(BANDS, dtype=np.uint64)[None, :].repeat(len(signature), axis=0)
    for i in range(BAND_VALUES):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, i])
    return keys.view(np.int64)


def least_matches(similar: float = SIMILAR_PERCENT / 100, miss: float = MISS) -> list[tuple[int, int]]:
    """How many of the first n signature values must agree for a pair to stay, for each n.

    With m of n values equal and no prior knowledge, the similarity follows a
    Beta(m + 1, n - m + 1) distribution.
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    out = []
    for n in range(BATCH, _VALUES + 1, BATCH):
        for m in range(n + 1):
            density = m * np.log(grid) + (n - m) * np.log1p(-grid)
            density = np.exp(density - density.max())
            if density[grid >= similar].sum() / density.sum() >= miss:
                out.append((n, m))
                break
    return out


def described(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, n_shingles, set_key, signature`` of every document; the last two are null for an empty set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches):
            sets = shingle_sets(part["text"], SHINGLE_WORDS)
            filled = [s for s in sets if len(s)]
            keys = iter([np.array([mix(s).sum(), np.bitwise_xor.reduce(mix(s + np.uint64(1)))]).tobytes() for s in filled])
            signature = iter([x.tobytes() for x in signatures(filled).astype(np.uint8)] if filled else ())
            row = lambda values: pa.array([next(values) if len(s) else None for s in sets], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["text_hash"], pa.array([len(s) for s in sets], pa.int64()), row(keys), row(signature)],
                ["doc_id", "text_hash", "n_shingles", "set_key", "signature"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    return texts.mapInArrow(run, "doc_id long, text_hash long, n_shingles long, set_key binary, signature binary")


def with_buckets(sets: DataFrame) -> DataFrame:
    """The sets and the keys of their bands, as ``buckets``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = band_keys(unpacked(batch["signature"].to_pylist()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(keys), pa.list_(pa.int64()))], [*batch.schema.names, "buckets"])

    return sets.mapInArrow(run, "set_key binary, doc_id long, weight int, signature binary, buckets array<long>")


def full_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``doc_id, signature, members`` of the documents in ``wanted``, with their shingles as packed sorted hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches):
            packed = pa.array([s.tobytes() for s in shingle_sets(part["text"], SHINGLE_WORDS)], pa.binary())
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["signature"], packed], ["doc_id", "signature", "members"])

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id")
    return texts.select("doc_id", "signature", "text").mapInArrow(run, "doc_id long, signature binary, members binary")


def unpacked(values: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(values), dtype=np.uint8).reshape(-1, _VALUES)


def surviving(a: np.ndarray, b: np.ndarray, left: np.ndarray, right: np.ndarray, limits: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Of the pairs of rows ``left`` of ``a`` and ``right`` of ``b``, those that may be similar enough."""
    matches, done = np.zeros(len(left), np.int64), 0
    for n, least in limits:
        matches += (a[left, done:n] == b[right, done:n]).sum(axis=1)
        alive = matches >= least
        left, right, matches, done = left[alive], right[alive], matches[alive], n
    return left, right


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets are similar enough."""
    short, long = sorted((len(a), len(b)))
    if 100 * short < SIMILAR_PERCENT * long:
        return False
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= SIMILAR_PERCENT * (short + long - common)


def confirmed(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """The pairs ``src, dst`` that are similar enough: first by their signatures, then by their full sets."""
    limits = least_matches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (unpacked(batch[side].field("signature").to_pylist()) for side in ("a", "b"))
            every = np.arange(len(a))
            likely = batch.take(pa.array(surviving(a, b, every, every, limits)[0]))
            sets = ([np.frombuffer(x.as_buffer(), np.uint64) for x in likely[side].field("members")] for side in ("a", "b"))
            yield likely.select(["src", "dst"]).filter(pa.array([similar(*pair) for pair in zip(*sets)], pa.bool_()))

    side = F.struct("signature", "members")
    a, b = values.select(F.col("doc_id").alias("src"), side.alias("a")), values.select(F.col("doc_id").alias("dst"), side.alias("b"))
    return pairs.join(b, "dst").join(a, "src").select("src", "dst", "a", "b").mapInArrow(run, "src long, dst long")


def cells(members: DataFrame) -> DataFrame:
    """``bucket, i, j, rows``: block i of a bucket's sets outside its largest group, with block j of all its sets.

    ``members`` has ``bucket, doc_id, component, weight, signature``, the
    bucket's ``size`` and its ``largest`` group, which makes up ``most`` of it.
    Every row is sent once to each cell it belongs to, as ``left``, ``right`` or both.
    """
    few, all_ = (F.ceil(size / BLOCK).cast("int") for size in (F.col("size") - F.col("most"), F.col("size")))
    block = lambda blocks: F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    rows = members.select("*", few.alias("few"), all_.alias("all"), (F.col("component") != F.col("largest")).alias("outside"))
    rows = rows.select("*", block(F.col("few")).alias("i"), block(F.col("all")).alias("j"))
    cell = lambda i, j, left, right: F.struct(i.alias("i"), j.alias("j"), left.alias("left"), right.alias("right"))
    across = F.transform(F.sequence(F.lit(0), F.col("all") - 1), lambda j: cell(F.col("i"), j, F.lit(True), j == F.col("j")))
    down = F.transform(F.sequence(F.lit(0), F.col("few") - 1), lambda i: cell(i, F.col("j"), F.lit(False), F.lit(True)))
    places = F.when(F.col("outside"), F.concat(across, F.filter(down, lambda c: c["i"] != F.col("i")))).otherwise(down)
    single = rows.select("bucket", "doc_id", "component", "signature", "outside", F.explode(places).alias("c"))
    row = F.struct("doc_id", "component", "signature", "outside", "c.left", "c.right")
    return single.groupBy("bucket", "c.i", "c.j").agg(F.collect_list(row).alias("rows"))


def likely_links(met: DataFrame) -> DataFrame:
    """Pairs of different groups, from cells(), that may be similar, each in the first bucket they share.

    Returns ``bucket, i, j, doc_id, component, others``: every document that
    has a pair in the cell, and the partners that it is to be compared with.
    """
    limits = least_matches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket, i, j, rows in zip(*(batch[name].to_pylist() for name in ("bucket", "i", "j")), batch["rows"]):
                ids, groups, outside, lefts, rights = (np.array(rows.values.field(name)) for name in ("doc_id", "component", "outside", "left", "right"))
                values = unpacked(rows.values.field("signature").to_pylist())
                a, b = np.flatnonzero(lefts), np.flatnonzero(rights)
                # Two sets outside the largest group meet twice; one time is enough.
                left, right = np.nonzero((groups[a][:, None] != groups[b]) & ~(outside[b] & (ids[a][:, None] > ids[b])))
                left, right = surviving(values, values, a[left], b[right], limits)
                keys = band_keys(values)
                first = np.argmax(keys[left] == keys[right], axis=1) if len(left) else left
                here = keys[left, first] == bucket
                left, right = left[here], right[here]
                order = np.argsort(left, kind="stable")
                others = np.split(ids[right[order]], np.cumsum(np.bincount(left, minlength=len(ids)))[:-1])
                used = np.union1d(left, right)
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array([x] * len(used), kind) for x, kind in ((bucket, pa.int64()), (i, pa.int32()), (j, pa.int32()))),
                     pa.array(ids[used]), pa.array(groups[used]), pa.array([others[x] for x in used.tolist()], pa.list_(pa.int64()))],
                    ["bucket", "i", "j", "doc_id", "component", "others"],
                )

    return met.mapInArrow(run, "bucket long, i int, j int, doc_id long, component long, others array<long>")


def links_between_groups(likely: DataFrame, values: DataFrame) -> DataFrame:
    """The pairs of likely_links() that are similar enough, ``src, dst``; groups that one pair has tied need no other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in batch["rows"]:
                ids, groups = (rows.values.field(name).to_pylist() for name in ("doc_id", "component"))
                sets = {i: np.frombuffer(m.as_buffer(), np.uint64) for i, m in zip(ids, rows.values.field("members"))}
                group, tied, found = dict(zip(ids, groups)), {}, []

                def root(g: int) -> int:
                    while g in tied:
                        g = tied[g]
                    return g

                for i, others in zip(ids, rows.values.field("others").to_pylist()):
                    for j in others:
                        a, b = root(group[i]), root(group[j])
                        if a != b and similar(sets[i], sets[j]):
                            tied[a] = b
                            found.append((i, j))
                src, dst = zip(*found) if found else ((), ())
                yield pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], ["src", "dst"])

    row = F.struct("doc_id", "component", "others", "members")
    full = likely.join(values.select("doc_id", "members"), "doc_id").groupBy("bucket", "i", "j").agg(F.collect_list(row).alias("rows"))
    return full.select("rows").mapInArrow(run, "src long, dst long")


def grouped(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """``id, component`` of all linked documents among ``sets``, no two of which are equal."""
    keys = sets.select(F.explode("buckets").alias("bucket"), "doc_id", "weight")
    shared = keys.groupBy("bucket").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    members = reliable_checkpoint(keys.join(reliable_checkpoint(shared.select("bucket", "first")), "bucket"))
    # A document has no more than one first document for each band.
    leaders = reliable_checkpoint(members.groupBy("doc_id").agg(F.mode(F.when(F.col("first") != F.col("doc_id"), F.col("first")), True).alias("leader")))
    values = reliable_checkpoint(full_sets(docs, sets.select("doc_id", "signature").join(leaders.select("doc_id"), "doc_id")))
    links = reliable_checkpoint(confirmed(leaders.where("leader is not null").select(F.col("leader").alias("src"), F.col("doc_id").alias("dst")), values))

    # Most leaders have no leader themselves, so one more step finds nearly every group's name; a group with two names costs a few comparisons.
    up = links.select(F.col("dst").alias("src"), F.col("src").alias("above"))
    names = links.join(up, "src", "left").select(F.col("dst").alias("doc_id"), F.coalesce("above", "src").alias("name"))
    named = reliable_checkpoint(members.join(names, "doc_id", "left").select("bucket", "doc_id", "weight", F.coalesce("name", "doc_id").alias("component")))
    sizes = named.groupBy("bucket", "component").agg(F.sum("weight").alias("n")).groupBy("bucket")
    top = F.max(F.struct("n", "component"))
    largest = sizes.agg(top["component"].alias("largest"), top["n"].alias("most"), F.sum("n").alias("size")).where("size > most")
    mixed = named.join(largest, "bucket").join(values.select("doc_id", "signature"), "doc_id")
    more = links_between_groups(reliable_checkpoint(likely_links(cells(mixed))), values)
    return component_labels(links.unionByName(more))


def judged(docs: DataFrame) -> DataFrame:
    """near_duplicates() with the ``text_hash`` of every row."""
    rows = reliable_checkpoint(described(docs))
    filled = rows.where("set_key is not null and doc_id is not null").withColumn("weight", (1 + F.floor(F.col("n_shingles") / LONG_SET)).cast("int"))
    same = filled.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.first("weight").alias("weight"), F.first("signature").alias("signature"))
    sets = reliable_checkpoint(with_buckets(same))
    groups = grouped(docs, sets).withColumnRenamed("id", "doc_id")
    known = sets.select("set_key", "doc_id").join(groups, "doc_id", "left").select("set_key", F.coalesce("component", "doc_id").alias("component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (
        rows.select("doc_id", "text_hash", "n_shingles", "set_key")
        .join(known, "set_key", "left")
        .select("doc_id", "text_hash", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The group of every document: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the
    document's own included; ``kept`` marks the document that has it. Empty
    and null texts have no shingles and no links; a row without a ``doc_id``
    stays by itself. Rows that share a ``doc_id`` are judged by their own
    texts. Other columns play no part.
    """
    return judged(docs).drop("text_hash")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without their near duplicates, with all their columns; of equal rows with a ``doc_id`` one stays."""
    rows = reliable_checkpoint(judged(docs).where("doc_id is not null"))
    dropped = rows.where("not kept").select("doc_id", "text_hash").distinct()
    repeated = rows.where("kept").groupBy("doc_id", "text_hash").count().where("count > 1")
    among = lambda other: (docs["doc_id"].cast("long") == other["doc_id"]) & (F.xxhash64(docs["text"]) == other["text_hash"])
    left = docs.join(dropped, among(dropped), "left_anti")
    return left.join(repeated, among(repeated), "left_anti").unionByName(left.join(repeated, among(repeated), "left_semi").distinct())
