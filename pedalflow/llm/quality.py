"""Quality rules: text that is too short, too repetitive or that compresses unlike prose.

Prose shrinks under zstandard by an amount that depends mostly on how long
the text is. Text far below that is repetitive (templates, spam); text far
above it is close to random (encoded binaries, keys, hashes). Both the whole
document and its fixed chunks are measured, so a good start can't hide a bad
rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from pedalflow.llm.text import BYTE_VALUES, find_words, flat_bytes, mix, range_hashes, text_chunks, window_hashes

#: Least and greatest compressed share of a text from so many bytes on. Prose
#: of European languages lies near 0.6 at 500 bytes and 0.4 at 20,000.
LENGTH_LIMITS = ((0, 0.30, 1.00), (512, 0.30, 0.85), (1024, 0.28, 0.75), (4096, 0.25, 0.68), (16384, 0.21, 0.64), (65536, 0.17, 0.62))
CHUNK = 4096
CHUNK_LIMITS = (0.22, 0.74)
#: Greatest share of chunks outside their limits.
BAD_CHUNKS = 0.2
LEVEL = 3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

MEASURES = pa.schema(
    [(c, pa.int64()) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [("base_failed", pa.bool_()), ("kept", pa.bool_()), ("ratio", pa.float64()), ("bad_chunks", pa.float64())]
)


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    out = np.zeros(len(keys), dtype=bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def word_measures(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts of words, their characters, symbols, repeated lines and words in repeated three-word runs."""
    data, offsets = flat_bytes(texts)
    words = find_words(texts)
    n = len(texts)
    per_text = lambda flags: np.array([np.count_nonzero(flags[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())], dtype=np.int64)
    heads = (data & 0xC0) != 0x80  # the first byte of each character
    spaces = np.isin(data, (9, 10, 11, 12, 13, 32))
    out = {"n_words": np.diff(words.first), "word_chars": per_text(heads & ~spaces), "n_symbols": per_text(np.isin(data, list(SYMBOLS)))}

    breaks = np.flatnonzero(data == 10)
    start = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    start = start[start < len(data)]
    stop = np.minimum(np.append(start[1:], len(data)), np.append(breaks, len(data))[np.searchsorted(breaks, start)])
    filled = np.searchsorted(words.start, stop) > np.searchsorted(words.start, start)
    start, stop = start[filled], stop[filled]
    text = np.searchsorted(offsets, start, side="right") - 1
    keys = range_hashes(data, start, stop, BYTE_VALUES) ^ mix(text.astype(np.uint64))
    distinct = np.unique(keys, return_index=True)[1]
    out["n_dup_lines"] = np.bincount(text, minlength=n) - np.bincount(text[distinct], minlength=n)

    runs = window_hashes(words.hashes, 3)
    text = np.repeat(np.arange(n), out["n_words"])
    whole = np.arange(len(runs)) + 3 <= words.first[1:][text]
    twice = np.zeros(len(runs) + 2, dtype=bool)
    twice[np.flatnonzero(whole)] = repeated((runs ^ mix(text.astype(np.uint64)))[whole])
    twice = (twice | np.roll(twice, 1) | np.roll(twice, 2))[: len(runs)]
    out["n_repeat_words"] = np.bincount(text[twice], minlength=n)
    return out


def compression(text: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float, float, bool]:
    """Compressed share of a text, share of its chunks outside their limits, and the verdict."""
    if not text:
        return 1.0, 0.0, False
    ratio = len(compressor.compress(text)) / len(text)
    low, high = next((a, b) for least, a, b in reversed(LENGTH_LIMITS) if len(text) >= least)
    # The last chunk ends with the text and may overlap the one before it.
    starts = [min(i, len(text) - CHUNK) for i in range(0, len(text), CHUNK)] if len(text) > CHUNK else []
    shares = [len(compressor.compress(text[i : i + CHUNK])) / CHUNK for i in starts]
    bad = sum(not CHUNK_LIMITS[0] <= x <= CHUNK_LIMITS[1] for x in shares) / max(1, len(shares))
    return ratio, bad, low <= ratio <= high and bad <= BAD_CHUNKS


def measure(texts: pa.Array) -> pa.RecordBatch:
    """All measures and both verdicts of an array of texts."""
    out = word_measures(texts)
    compressor = zstandard.ZstdCompressor(level=LEVEL)
    data, offsets = flat_bytes(texts)
    raw = data.tobytes()
    ratio, bad, fits = zip(*(compression(raw[a:b], compressor) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())))
    failed = (out["n_words"] < MIN_WORDS) | (100 * out["n_repeat_words"] > MAX_REPEAT_PERCENT * out["n_words"])
    columns = [*out.values(), failed, ~failed & np.array(fits), np.array(ratio), np.array(bad)]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, MEASURES.types)], schema=MEASURES)


def quality(docs: DataFrame) -> DataFrame:
    """Measures and verdict of every document: ``doc_id`` and the columns of ``MEASURES``.

    ``base_failed``: fewer than 50 words, or over half of the words lie in
    three-word runs that the text repeats. ``kept``: passes that and both
    compression limits. A null or empty text has no words and fails.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches):
            found = measure(part["text"])
            yield pa.RecordBatch.from_arrays([part["doc_id"], *found.columns], ["doc_id", *found.schema.names])

    schema = from_arrow_schema(MEASURES)
    schema.fields.insert(0, docs.schema["doc_id"])
    schema.names.insert(0, "doc_id")
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns; no row moves to another task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches):
            yield part.filter(measure(part["text"])["kept"])

    return docs.mapInArrow(run, docs.schema)
