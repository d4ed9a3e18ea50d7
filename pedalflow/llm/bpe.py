"""Byte-pair encoding and decoding of whole tables of texts.

The words of a batch that have not been seen before are merged together, as
one flat array of symbols. Each round looks up the rank of every adjacent pair
by binary search in the sorted pair keys, finds each word's lowest rank and
merges that pair wherever it stands in the word, until no pair has a rank. The
rounds needed are those of the hardest word, not the sum over all words.

The vocabulary is a tokenizer file of the byte-level kind: one ``model`` with
``vocab`` and ``merges``, and special tokens that are cut out of a text first.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from pedalflow.llm.text import gather_ranges, mix, range_hashes, text_chunks

#: Words whose tokens are remembered; beyond that the memory is emptied.
REMEMBERED_WORDS = 1_000_000
#: Kinds of characters between which byte-level tokenizers cut words.
LETTER, NUMBER, OTHER, SPACE, SPECIAL = range(5)


def character_kinds() -> np.ndarray:
    """The kind of every Unicode character, by its number."""
    kinds = np.full(0x110000, OTHER, dtype=np.uint8)
    everything = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for run in regex.finditer(pattern, everything):
            kinds[ord(run[0][0]) : ord(run[0][-1]) + 1] = kind
    kinds[0xD800:0xE000] = OTHER
    return kinds


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@dataclass
class Vocabulary:
    """Merge rules as sorted arrays, and each token's bytes."""

    byte_ids: np.ndarray
    pairs: np.ndarray  # left id << 32 | right id, ascending
    ranks: np.ndarray
    merged: np.ndarray
    token_bytes: np.ndarray  # of all tokens, one after the other
    token_at: np.ndarray  # where each token's bytes begin; one more at the end
    special: dict[str, int]
    kinds: np.ndarray

    @staticmethod
    def read(path: str) -> Vocabulary:
        """Read a tokenizer file on the driver."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, letters = spec["model"]["vocab"], byte_letters()
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(keys)
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        token_bytes = [b""] * (1 + max(*vocab.values(), *special.values(), 0))
        for token, i in vocab.items():
            token_bytes[i] = token.encode() if token in special else bytes(letters[c] for c in token)
        for token, i in special.items():
            token_bytes[i] = token.encode()
        return Vocabulary(
            byte_ids=np.array([vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])], dtype=np.int64),
            pairs=keys[order],
            ranks=order.astype(np.int64),
            merged=np.array([vocab[a + b] for a, b in merges], dtype=np.int64)[order],
            token_bytes=np.frombuffer(b"".join(token_bytes), dtype=np.uint8),
            token_at=np.concatenate([[0], np.cumsum([len(t) for t in token_bytes])]),
            special=special,
            kinds=character_kinds(),
        )


def merge_words(words: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of many words in one flat array, and each word's first position in it (one more at the end)."""
    none = np.iinfo(np.int64).max
    sizes = np.array([len(w) for w in words], dtype=np.int64)
    symbols = vocabulary.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
    word = np.repeat(np.arange(len(words)), sizes)
    done_symbols, done_words = [], []
    while len(symbols):
        keys = symbols[:-1] << 32 | symbols[1:]
        at = np.minimum(np.searchsorted(vocabulary.pairs, keys), len(vocabulary.pairs) - 1)
        known = (vocabulary.pairs[at] == keys) & (word[:-1] == word[1:])
        rank = np.append(np.where(known, vocabulary.ranks[at], none), none)
        first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(word))))
        # Words without a rank left are finished and leave the rounds.
        open_ = lowest < none
        done_symbols.append(symbols[~open_])
        done_words.append(word[~open_])
        hit = np.flatnonzero((rank == lowest) & open_)
        # In a row of overlapping hits (aaa), every other one merges, from the left.
        start = np.append(True, np.diff(hit) > 1)[: len(hit)]
        place = np.arange(len(hit))
        hit = hit[(place - np.maximum.accumulate(np.where(start, place, 0))) % 2 == 0]
        symbols[hit] = vocabulary.merged[at[hit]]
        open_[hit + 1] = False
        symbols, word = symbols[open_], word[open_]
    flat, word = np.concatenate([*done_symbols, np.zeros(0, np.int64)]), np.concatenate([*done_words, np.zeros(0, np.int64)])
    order = np.argsort(word, kind="stable")
    return flat[order], np.concatenate([[0], np.cumsum(np.bincount(word, minlength=len(words)))])


def cut_words(codes: np.ndarray, kinds: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Where words begin in a run of texts, given their characters, the kinds of these, and the texts' borders.

    A word is a run of letters, of numbers or of other marks, each with one
    blank before it if there is one. Of white space before a word, the last
    character stands alone unless it is that blank. An apostrophe directly
    after a word takes s, t, m, d, re, ve or ll with it.
    """
    n = len(codes)
    edge = np.zeros(n + 1, dtype=bool)
    edge[borders] = True
    begin = edge[:n].copy()
    begin[1:] |= kinds[1:] != kinds[:-1]
    # The last white space before something else leaves its run, and a blank joins what follows.
    space = kinds == SPACE
    last = np.flatnonzero(space[:-1] & ~space[1:] & ~edge[1:n]) if n else np.zeros(0, np.int64)
    begin[last] = True
    joined = last[codes[last] == 32] + 1
    begin[joined] = False
    # A lone apostrophe that starts a word and is followed by one of the endings.
    quote = np.flatnonzero((codes[:-1] == 39) & begin[:-1] & begin[1:] & (kinds[1:] == LETTER) & ~edge[1:n]) if n else np.zeros(0, np.int64)
    one = codes[quote + 1]
    after = np.minimum(quote + 2, n - 1)
    two = np.where((quote + 2 < n) & ~edge[np.minimum(quote + 2, n)], codes[after], 0)
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    for at, size in ((quote[short], 2), (quote[long], 3)):
        begin[at + 1] = False
        rest = at + size
        rest = rest[rest < n]
        begin[rest] |= kinds[rest] == LETTER
    return np.flatnonzero(begin)


class Encoder:
    """Encodes and decodes texts; words met before are looked up by their 64-bit hash."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        names = sorted(vocabulary.special, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # sorted hashes of words
        self.start = self.size = np.zeros(0, np.int64)  # where each word's tokens are in ``flat``
        self.flat = np.zeros(0, np.uint32)

    def learn(self, hashes: np.ndarray, words: list[str], special: np.ndarray) -> None:
        """Merge new words and remember their tokens; a special one is a token as it stands."""
        flat, first = merge_words([b"" if s else w.encode() for w, s in zip(words, special)], self.vocabulary)
        if special.any():
            own = np.flatnonzero(special)
            flat = np.insert(flat, first[own], [self.vocabulary.special[words[i]] for i in own])
            first = first + np.concatenate([[0], np.cumsum(special)])
        known = np.append(self.known, hashes)
        order = np.argsort(known, kind="stable")
        self.known = known[order]
        self.start = np.append(self.start, first[:-1] + len(self.flat))[order]
        self.size = np.append(self.size, np.diff(first))[order]
        self.flat = np.append(self.flat, flat.astype(np.uint32))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' token ids in one array, and where each text's begin; one more at the end."""
        cut = [self.special.split(t) if self.special and self.special.search(t) else [t] for t in texts]
        pieces = [p for c in cut for p in c]
        whole = "".join(pieces)
        codes = np.frombuffer(whole.encode("utf-32-le"), dtype=np.uint32)
        borders = np.concatenate([[0], np.cumsum([len(p) for p in pieces], dtype=np.int64)])
        kinds = self.vocabulary.kinds[codes]
        is_special = np.array([i % 2 for c in cut for i in range(len(c))], dtype=bool)
        for i in np.flatnonzero(is_special).tolist():
            kinds[borders[i] : borders[i + 1]] = SPECIAL
        start = cut_words(codes, kinds, borders)
        end = np.append(start[1:], len(codes))[: len(start)]
        hashes = range_hashes(mix(codes + np.uint64(1)), start, end) ^ (kinds[start] == SPECIAL)
        distinct, example, row = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > REMEMBERED_WORDS:
            self.forget()
        new = ~np.isin(distinct, self.known, assume_unique=True)
        if new.any():
            at = example[new]
            self.learn(distinct[new], [whole[a:b] for a, b in zip(start[at].tolist(), end[at].tolist())], kinds[start[at]] == SPECIAL)
        place = np.searchsorted(self.known, distinct)
        size = self.size[place][row]
        ids = gather_ranges(self.flat, self.start[place][row], size)
        texts_at = np.searchsorted(start, borders[np.cumsum([0, *map(len, cut)])])
        return ids, np.concatenate([[0], np.cumsum(size)])[texts_at]

    def decode(self, ids: np.ndarray, at: np.ndarray) -> list[str]:
        """The texts of token ids as encode() returns them; bytes that are not UTF-8 become U+FFFD."""
        begin = self.vocabulary.token_at
        size = begin[ids + 1] - begin[ids]
        data = gather_ranges(self.vocabulary.token_bytes, begin[ids], size).tobytes()
        borders = np.concatenate([[0], np.cumsum(size)])[at].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(borders[:-1], borders[1:])]


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """All columns of ``docs`` and ``ids array<int>``, the tokens of ``text``; null is empty.

    If ``docs`` has a column of that name, the tokens are called ``ids_``, with
    one more underscore for each column that has that name too.
    """
    name, taken = "ids", {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for part in text_chunks(batches):
            ids, at = encoder.encode([t or "" for t in part["text"].to_pylist()])
            lists = pa.ListArray.from_arrays(at.astype(np.int32), ids.astype(np.int32))
            yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, name])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(name, ArrayType(IntegerType()))]))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode every text, decode its tokens again, and return a digest of both.

    ``doc_id, n_tokens, ids_sha256`` (of the ids as little-endian 32-bit
    integers) and ``decoded_sha256`` (of the decoded text in UTF-8). A null or
    empty text has no tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        digest = lambda data: hashlib.sha256(data).hexdigest()
        for part in text_chunks(batches):
            ids, at = encoder.encode([t or "" for t in part["text"].to_pylist()])
            packed = ids.astype("<u4")
            columns = [
                part["doc_id"],
                pa.array(np.diff(at), pa.int64()),
                pa.array([digest(packed[a:b].tobytes()) for a, b in zip(at[:-1].tolist(), at[1:].tolist())], pa.string()),
                pa.array([digest(t.encode()) for t in encoder.decode(ids, at)], pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
