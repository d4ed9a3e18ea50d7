"""Document fingerprints: the k smallest hashes of a text's word shingles.

Such a bottom-k sketch is a uniform sample of the distinct shingles. Sketches
of the parts of a text or of a collection merge into the sketch of the whole,
and two sketches estimate how alike two texts are (resemblance), how much of
one is in the other (containment) and how many distinct shingles there are.
A text with at most k distinct shingles is represented exactly.

A fingerprint is stored as text: base64 of its sorted hashes, eight bytes
each, big-endian. No shingles give an empty string.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from pedalflow.llm.text import shingle_sets, text_chunks

SKETCH_SIZE = 128
SHINGLE_WORDS = 5


def sketch(hashes: np.ndarray, k: int = SKETCH_SIZE) -> np.ndarray:
    """The ``k`` smallest of sorted distinct hashes."""
    return hashes[:k]


def encode(hashes: np.ndarray) -> str:
    return base64.b64encode(hashes.astype(">u8").tobytes()).decode()


def decode(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), dtype=">u8").astype(np.uint64)


def merge(a: np.ndarray, b: np.ndarray, k: int = SKETCH_SIZE) -> np.ndarray:
    """The sketch of everything that either sketch has seen."""
    return np.union1d(a, b)[:k]


def distinct_shingles(a: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated number of distinct shingles; exact below ``k``."""
    return float(len(a)) if len(a) < k else (k - 1) / (float(a[k - 1]) / 2.0**64)


def resemblance(a: np.ndarray, b: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated share of common shingles among all of both; 1 for two empty texts."""
    whole = merge(a, b, k)
    if not len(whole):
        return 1.0
    common = np.intersect1d(a, b, assume_unique=True)
    return float(np.searchsorted(common, whole[-1], side="right")) / len(whole)


def containment(a: np.ndarray, b: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated share of the first text's shingles that the second has; 1 for an empty first."""
    if not len(a):
        return 1.0
    common = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return min(1.0, common / distinct_shingles(a, k))


def fingerprints(docs: DataFrame, k: int = SKETCH_SIZE, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` of every document's ``text``; null and empty texts give ``''``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches):
            prints = [encode(sketch(s, k)) for s in shingle_sets(part["text"], words)]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(prints, pa.string())], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint string")


def merge_fingerprints(prints: DataFrame, by: str, k: int = SKETCH_SIZE) -> DataFrame:
    """One ``fingerprint`` for all rows of each ``by``, from ``by, fingerprint`` rows.

    Each task first merges what it has read, so what meets for a group is one
    sketch per task, whatever the group's size.
    """

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict = {}
        for batch in batches:
            for key, text in zip(batch[by].to_pylist(), batch["fingerprint"].to_pylist()):
                own = decode(text or "")
                merged[key] = merge(merged[key], own, k) if key in merged else own
        for key, hashes in merged.items():
            yield pa.RecordBatch.from_pydict({by: [key], "fingerprint": [encode(hashes)]}, schema)

    schema = pa.schema([(by, to_arrow_type(prints.schema[by].dataType)), ("fingerprint", pa.string())])
    ddl = f"`{by}` {prints.schema[by].dataType.simpleString()}, fingerprint string"
    partial = prints.select(by, "fingerprint").mapInArrow(combine, ddl)
    return partial.repartition(by).mapInArrow(combine, ddl)


def with_following(docs: DataFrame, groups: int) -> DataFrame:
    """Deal documents out in runs of ascending ``doc_id`` that also hold the next run's first.

    Returns ``run, borrowed, doc_id, text``, partitioned by run and sorted, so
    that the row after a document is the next document; the last document is
    followed by the first. Runs start at about ``groups`` ids drawn by hash,
    and only these ids pass through the driver. Each text moves once.
    """
    ids = docs.where(F.col("doc_id").isNotNull()).select("doc_id")
    rows, lowest = ids.agg(F.count(F.lit(1)), F.min("doc_id")).first()
    if not rows:
        return docs.select(F.lit(0).alias("run"), F.lit(False).alias("borrowed"), "doc_id", "text").limit(0)
    drawn = ids.where(F.expr(f"pmod(xxhash64(doc_id, 17), {rows}) < {8 * groups}")).distinct().collect()
    starts = np.array(sorted({lowest, *sorted(r[0] for r in drawn)[::8]}), dtype=np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["run", "borrowed", "doc_id", "text"]
        for part in text_chunks(batches):
            ids = part["doc_id"].to_numpy(zero_copy_only=False)
            run = np.searchsorted(starts, ids, side="right") - 1
            yield pa.RecordBatch.from_arrays([pa.array(run, pa.int32()), pa.array(np.zeros(len(run), bool)), part["doc_id"], part["text"]], names)
            lent = np.flatnonzero(starts[run] == ids)
            if len(lent):
                rows = part.take(pa.array(lent))
                before = (run[lent] - 1) % len(starts)
                yield pa.RecordBatch.from_arrays([pa.array(before, pa.int32()), pa.array(np.ones(len(lent), bool)), rows["doc_id"], rows["text"]], names)

    dealt = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull()).mapInArrow(deal, "run int, borrowed boolean, doc_id long, text string")
    return dealt.repartition("run").sortWithinPartitions("run", "borrowed", "doc_id")


#: Columns of edit_resistance().
RESISTANCE = pa.schema(
    [("doc_id", pa.int64()), ("n_chars", pa.int64())]
    + [(c, pa.string()) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")]
    + [(c, pa.float64()) for c in ("near_edited", "near_next", "n_shingles")]
)


def edit_resistance(docs: DataFrame, k: int = SKETCH_SIZE, words: int = SHINGLE_WORDS) -> DataFrame:
    """How fingerprints answer when half of a text is overwritten with the next document's start.

    For every document with a ``doc_id``, in ascending order of it: the last
    ``n_chars // 2`` characters give way to as many (or all) from the start of
    the next document; the last document is followed by the first. Returns
    ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next, n_shingles`` where the ``near`` columns are the
    estimated resemblance to the edited text and to the next document, and
    ``n_shingles`` is the estimated number of distinct shingles. Null counts as
    an empty text; two empty texts resemble each other fully.
    """
    session = docs.sparkSession
    groups = 4 * int(session.conf.get("spark.sql.shuffle.partitions"))

    def compare(rows: list[tuple]) -> pa.RecordBatch:
        """Results for all rows but the last, and for borrowed rows none."""
        texts = [r[3] for r in rows]
        edited = [t[: len(t) - len(t) // 2] + n[: len(t) // 2] for t, n in zip(texts, texts[1:])]
        prints = [sketch(s, k) for s in shingle_sets(pa.array(texts, pa.large_string()), words)]
        changed = [sketch(s, k) for s in shingle_sets(pa.array(edited, pa.large_string()), words)]
        own = [i for i, r in enumerate(rows[:-1]) if not r[1]]
        return pa.RecordBatch.from_pydict(
            {
                "doc_id": [rows[i][2] for i in own],
                "n_chars": [len(texts[i]) for i in own],
                "edited_sha256": [hashlib.sha256(edited[i].encode()).hexdigest() for i in own],
                "fingerprint": [encode(prints[i]) for i in own],
                "edited_fingerprint": [encode(changed[i]) for i in own],
                "near_edited": [resemblance(prints[i], changed[i], k) for i in own],
                "near_next": [resemblance(prints[i], prints[i + 1], k) for i in own],
                "n_shingles": [distinct_shingles(prints[i], k) for i in own],
            },
            RESISTANCE,
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []
        for part in text_chunks(batches):
            columns = (part[c].to_pylist() for c in ("run", "borrowed", "doc_id", "text"))
            waiting += [(r, b, i, t or "") for r, b, i, t in zip(*columns)]
            yield compare(waiting)
            waiting = waiting[-1:]

    return with_following(docs, groups).mapInArrow(run, from_arrow_schema(RESISTANCE))
