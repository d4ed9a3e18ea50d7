"""Words of many texts at once, as numpy arrays over Arrow's own buffers.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Nothing here loops over words in Python: a chunk of
texts is one byte array, and words are start and end positions in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = (9, 10, 11, 12, 13, 32)
#: Bytes of text handled at once; numpy's arrays take up to 20 times as much.
CHUNK_BYTES = 2 << 20

_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    x = x ^ (x >> _U(33))
    x = x * _U(0xFF51AFD7ED558CCD)
    x = x ^ (x >> _U(33))
    x = x * _U(0xC4CEB9FE1A85EC53)
    return x ^ (x >> _U(33))


_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
#: Values that range_hashes() takes at once, and the powers of the base for their places.
_PIECE = 1 << 16
_POWERS, _INVERSE_POWERS = (np.array([1] + [b] * (_PIECE - 1), dtype=_U).cumprod(dtype=_U) for b in (_BASE, _BASE_INVERSE))
#: A 64-bit value for each byte, as they are and with A-Z in lower case.
BYTE_VALUES = mix(np.arange(1, 257, dtype=_U))
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(SPACES)] = False
_FACTORS = mix(np.arange(1001, 1257, dtype=_U)) | _U(1)


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows with about ``size`` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths)
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + size, side="right")))
            yield batch.slice(at, to - at)
            at = to


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in one array, and each text's offset in it; null is empty."""
    texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, dtype=kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    flat = np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return flat, at - at[0]


@dataclass
class Words:
    """Words of a chunk: byte positions, 64-bit hashes, and where each text's words begin.

    ``first`` has one entry more than there are texts, so text ``i`` has the
    words ``first[i]`` up to ``first[i + 1]``.
    """

    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray, table: np.ndarray | None = None) -> np.ndarray:
    """64-bit hashes of the ranges [start, end) of a sequence of 64-bit values: equal ranges, equal hash.

    ``start`` and ``end`` must ascend. With a ``table``, ``values`` are places
    in it; the sequence is gone through in pieces and never held as a whole.
    """
    at_start, at_end, shift = (np.zeros(len(start), dtype=_U) for _ in range(3))
    before = 0
    for piece in range(0, len(values) + 1, _PIECE):
        part = values[piece : piece + _PIECE]
        sums = np.zeros(len(part) + 1, dtype=_U)
        np.cumsum((part if table is None else table[part]) * _POWERS[: len(part)], out=sums[1:])
        sums = sums * _U(pow(_BASE, piece, 1 << 64)) + _U(before)
        before = int(sums[-1])
        a, b = np.searchsorted(start, (piece, piece + _PIECE))
        at_start[a:b] = sums[start[a:b] - piece]
        shift[a:b] = _INVERSE_POWERS[start[a:b] - piece] * _U(pow(_BASE_INVERSE, piece, 1 << 64))
        a, b = np.searchsorted(end, (piece, piece + _PIECE))
        at_end[a:b] = sums[end[a:b] - piece]
    return mix((at_end - at_start) * shift)


def find_words(texts: pa.Array, lower: bool = False) -> Words:
    """The words of every text; ``lower`` hashes A-Z as a-z."""
    data, offsets = flat_bytes(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(0, _U), np.zeros(len(offsets), np.int64))
    inside = _IS_WORD[data]
    border = np.zeros(len(data) + 1, dtype=bool)
    border[offsets] = True
    start = inside.copy()
    start[1:] &= ~inside[:-1] | border[1:-1]
    end = inside.copy()
    end[:-1] &= ~inside[1:] | border[1:-1]
    start, end = np.flatnonzero(start), np.flatnonzero(end) + 1
    hashes = range_hashes(data, start, end, LOWER_VALUES if lower else BYTE_VALUES)
    return Words(start, end, hashes, np.searchsorted(start, offsets))


def gather_ranges(flat: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The ranges of ``flat`` that begin at ``start`` and have ``size`` items, one after the other."""
    ends = np.cumsum(size)
    return flat[np.repeat(start - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]


def window_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hashes of the runs of ``k`` items that start at each item; the last k-1 runs are cut short."""
    out = np.zeros(len(hashes), dtype=_U)
    for j in range(min(k, len(hashes))):
        out[: len(hashes) - j] += hashes[j:] * _FACTORS[j]
    return mix(out)


def shingle_sets(texts: pa.Array, k: int, lower: bool = True) -> list[np.ndarray]:
    """Each text's distinct shingles of ``k`` words as sorted 64-bit hashes.

    A text with fewer words has its whole sequence as one shingle; a text
    without words, or null, has none.
    """
    words = find_words(texts, lower)
    runs = window_hashes(words.hashes, k)
    out = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= k:
            out.append(np.unique(runs[a : b - k + 1]))
        else:
            out.append(window_hashes(words.hashes[a:b], k)[: min(1, b - a)])
    return out
