"""Removal of long passages that an earlier document already has.

A passage counts as repeated from 50 words on. The texts are read as a sparse
De Bruijn graph: some of their 16-word runs, chosen by hash so that every
50-word window has at least one, are edges, and a text is a path along them.

1. Edges seen in one document only can't be part of a repeated passage.
2. Where an edge has the same neighbours wherever it stands, the path doesn't
   branch: all documents with one of its edges have the whole of it. Joining
   the edges' neighbourhoods back to the texts compacts such paths, and a
   window inside one is decided by the path's earliest document.
3. Windows that touch a branching edge are compared as a whole, 50 words, to
   find the earliest document that has them.

Edges and windows are kept as 64-bit hashes with their document. What is
removed is cut from the text by position.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.text import Words, find_words, range_hashes, text_chunks
from pedalflow.tables import reliable_checkpoint

WINDOW = 50
EDGE = 16
_SPAN = WINDOW - EDGE + 1  # edges that could be chosen in one window
_POSITION = np.uint64((1 << 28) - 1)


def chosen_edges(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the chosen edges among all words of a chunk, their hashes, and their texts.

    Last comes the position of the edge that the window at each word chooses,
    which means nothing where no window begins. In each window the edge with the smallest hash is chosen, the first of
    equal ones; so equal windows choose equal edges.
    """
    n = len(words.hashes)
    none = np.zeros(0, np.int64)
    if n < WINDOW:
        return none, np.zeros(0, np.uint64), none, np.zeros(n, np.int64)
    start = np.arange(n)
    hashes = range_hashes(words.hashes, start, np.minimum(start + EDGE, n))
    least = (hashes & ~_POSITION) | (start.astype(np.uint64) & _POSITION)
    width = 1
    while 2 * width <= _SPAN:
        least[:-width] = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = _SPAN - width
    if rest:
        least[:-rest] = np.minimum(least[:-rest], least[rest:])
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    windows = start + WINDOW <= words.first[1:][text]
    own = (least & _POSITION).astype(np.int64)
    at = np.unique(own[windows])
    return at, hashes[at], text[at], own


def surroundings(words: Words, at: np.ndarray, text: np.ndarray) -> np.ndarray:
    """A hash of all words from the edge before to the edge after, or to the text's ends."""
    first, last = words.first[:-1][text], words.first[1:][text]
    opens = np.append(True, text[1:] != text[:-1])[: len(text)]
    closes = np.append(text[1:] != text[:-1], True)[: len(text)]
    left = np.where(opens, first, np.roll(at, 1))
    right = np.where(closes, last, np.roll(at, -1) + EDGE)
    whole = range_hashes(words.hashes, left, right)
    return whole * np.uint64(4) + opens.astype(np.uint64) * np.uint64(2) + closes.astype(np.uint64)


def edges(docs: DataFrame, context: bool) -> DataFrame:
    """``doc_id, edge, value`` of every chosen edge: value is its surroundings, or else its position in the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches):
            words = find_words(part["text"])
            at, hashes, text, _ = chosen_edges(words)
            value = surroundings(words, at, text).view(np.int64) if context else at - words.first[:-1][text]
            yield pa.RecordBatch.from_arrays([part["doc_id"].take(pa.array(text)), pa.array(hashes.view(np.int64)), pa.array(value)], ["doc_id", "edge", "value"])

    return docs.mapInArrow(run, "doc_id long, edge long, value long")


#: What windows() tells about a document.
FOUND = pa.schema([("doc_id", pa.int64()), ("text", pa.large_string()), ("decided", pa.list_(pa.int32())), ("starts", pa.list_(pa.int32())), ("hashes", pa.list_(pa.int64()))])


def windows(marked: DataFrame) -> DataFrame:
    """Decide the windows of non-branching paths, and list the others that may be repeated.

    ``marked`` has ``doc_id, text`` and ``marks``: for each of the text's
    repeated edges its position, its earliest document and whether its
    surroundings are always the same. ``decided`` and ``starts`` hold first
    words of windows; ``text`` is null if nothing can be removed from it.
    """

    def one(doc: int, hashes: np.ndarray, at: np.ndarray, own: np.ndarray, marks: list[dict]) -> tuple:
        known = {m["value"]: m for m in marks}
        found = [known.get(p) for p in at.tolist()]
        earliest = np.array([doc if m is None else m["earliest"] for m in found], dtype=np.int64)
        repeated = np.array([m is not None for m in found], dtype=bool)
        unsteady = np.concatenate([[0], np.cumsum([m is None or not m["steady"] for m in found])])
        start = np.arange(max(0, len(hashes) - WINDOW + 1))
        edge = np.searchsorted(at, own[: len(start)])
        steady = unsteady[np.searchsorted(at, start)] == unsteady[np.searchsorted(at, start + _SPAN)]
        later = earliest[edge] < doc
        check = start[repeated[edge] & ~steady]
        return later.any(), start[later & steady], check, range_hashes(hashes, check, check + WINDOW).view(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches):
            words = find_words(part["text"])
            at, _, text, own = chosen_edges(words)
            borders = np.searchsorted(text, np.arange(part.num_rows + 1))
            rows = []
            for i, (doc, raw, marks) in enumerate(zip(*(part[c].to_pylist() for c in ("doc_id", "text", "marks")))):
                a, b = words.first[i], words.first[i + 1]
                later, *lists = one(doc, words.hashes[a:b], at[borders[i] : borders[i + 1]] - a, own[a:b] - a, marks)
                rows.append((doc, raw if later else None, *lists))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), FOUND.types)], schema=FOUND)

    return marked.mapInArrow(run, "doc_id long, text string, decided array<int>, starts array<int>, hashes array<long>")


def removable(docs: DataFrame) -> DataFrame:
    """``doc_id, text, starts`` of the documents that lose words: first words of all their repeated windows."""
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
    seen = edges(docs, context=True).groupBy("edge").agg(
        F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"), F.min("value").alias("low"), F.max("value").alias("high")
    )
    repeated = reliable_checkpoint(seen.where("earliest < latest").select("edge", "earliest", (F.col("low") == F.col("high")).alias("steady")))
    marks = edges(docs, context=False).join(repeated, "edge").groupBy("doc_id").agg(F.collect_list(F.struct("value", "earliest", "steady")).alias("marks"))
    found = reliable_checkpoint(windows(docs.join(marks, "doc_id")))
    listed = found.select("doc_id", F.posexplode("hashes").alias("place", "window"))
    earliest = listed.groupBy("window").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")).where("earliest < latest")
    later = listed.join(reliable_checkpoint(earliest.select("window", "earliest")), "window").where("doc_id > earliest")
    places = later.groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    losing = found.where("text is not null").join(places, "doc_id", "left").where("size(decided) > 0 or places is not null")
    more = F.transform(F.coalesce("places", F.array().cast("array<int>")), lambda p: F.get("starts", p))
    return losing.select("doc_id", "text", F.concat("decided", more).alias("starts")).dropDuplicates(["doc_id"])


def kept_words(data: list[bytes], starts: np.ndarray) -> list[bytes]:
    """The words outside the windows that begin at ``starts``."""
    change = np.zeros(len(data) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + WINDOW, len(data)), -1)
    return list(compress(data, (np.cumsum(change[:-1]) == 0).tolist()))


def without_repeats(docs: DataFrame) -> DataFrame:
    """What is left of every document: ``doc_id, n_words, n_removed, kept_sha256``.

    A word goes if it lies in a 50-word window that also stands in a document
    with a smaller ``doc_id``. The digest is that of the kept words joined by
    single blanks. Null and empty texts have no words; rows without a
    ``doc_id`` are left as they are; equal rows are treated alike.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches):
            cut = "starts" in part.schema.names
            rows = []
            for i, text in enumerate(part["text"].to_pylist()):
                data = (text or "").encode().split()
                kept = kept_words(data, part["starts"][i].values.to_numpy()) if cut else data
                rows.append((len(data), len(data) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays([part["doc_id"], *columns], ["doc_id", "n_words", "n_removed", "kept_sha256"])

    result = "doc_id long, n_words long, n_removed long, kept_sha256 string"
    whole = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(digest, result)
    cut = removable(docs).mapInArrow(digest, result).select("doc_id", F.struct("n_removed", "kept_sha256").alias("cut"))
    return whole.join(cut, "doc_id", "left").select(
        "doc_id", "n_words", *(F.coalesce(f"cut.{c}", c).alias(c) for c in ("n_removed", "kept_sha256"))
    )
