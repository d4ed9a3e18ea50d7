"""Clustering, vector compression and packing against plain versions of their rules, with odd rows."""

import hashlib
import math
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from pedalflow.llm import bpe, clustering, packing, vector_codes
from pedalflow.llm.jobs import tokenizer_path

NAN, INF = float("nan"), float("inf")


def _rows(n: int, groups: int) -> list:
    """Vectors around a few centres, with copies, ties, huge and unusable ones."""
    rng = random.Random(groups)
    centres = [[rng.uniform(-1, 1) for _ in range(64)] for _ in range(groups)]
    rows = [(i * 7 % 1009, [x + rng.gauss(0, 0.1) for x in rng.choice(centres)], rng.choice([None, 1, 2]), "x") for i in range(n)]
    rows += [(2000 + i, rows[0][1], 1, "x") for i in range(n // 3)]
    odd = [None, [], [0.5] * 63, [None] + [0.0] * 63, [NAN] + [0.0] * 63, [-INF] + [0.0] * 63, [0.0] * 64, [50_000.0] * 64]
    return rows + [(3000 + i, v, None, None) for i, v in enumerate(odd)] + [(3006, [0.0] * 64, None, None), (None, [0.25] * 64, 2, None)]


SCHEMA = "vec_id long, embedding array<double>, label int, packed string"


def _kept(rows: list) -> list:
    fine = [r for r in rows if r[1] and len(r[1]) == 64 and all(x is not None and math.isfinite(x) for x in r[1])]
    return [(r[0], [math.floor(1024 * x) for x in r[1]], r[2]) for r in fine]


def _nearest(vector: list, centres: list) -> tuple:
    return min((sum((a - b) ** 2 for a, b in zip(vector, c)), i) for i, c in enumerate(centres))


def _moved(centres: list, vectors: list, at: list) -> list:
    groups = [[v for v, a in zip(vectors, at) if a == i] for i in range(len(centres))]
    return [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centres)]


@pytest.mark.parametrize("groups", [3, 12])
def test_clusters_equal_an_exhaustive_search(spark, groups):
    rows = _rows(150, groups)
    kept = _kept(rows)
    order = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"3:{r[0]}".encode()).hexdigest()))
    centres, vectors = [r[1] for r in order[:8]], [r[1] for r in kept]
    for _ in range(10):
        centres = _moved(centres, vectors, [_nearest(v, centres)[1] for v in vectors])
    best = [_nearest(v, centres) for v in vectors]
    total = lambda c: sum(d for d, i in best if i == c)
    digest = lambda c: hashlib.sha256(",".join(map(str, centres[c])).encode()).hexdigest()
    expected = [(r[0], i, d, total(i), sum(d for d, _ in best), digest(i)) for r, (d, i) in zip(kept, best)]
    found = clustering.cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_codes_equal_an_exhaustive_search(spark):
    rows = _rows(90, 4)
    kept = sorted(_kept(rows), key=lambda r: (r[0] is None, r[0] or 0))
    cut = lambda v, p: v[p * 16 : p * 16 + 16]
    books, entries = [], 20
    for p in range(4):
        parts = [cut(r[1], p) for r in kept]
        book = parts[:entries]
        for _ in range(4):
            book = _moved(book, parts, [_nearest(x, book)[1] for x in parts])
        books.append(book)
    best = [[_nearest(cut(r[1], p), books[p]) for p in range(4)] for r in kept]
    expected = [(r[0], r[2], "".join(f"{i:02x}" for _, i in b), sum(d for d, _ in b)) for r, b in zip(kept, best)]
    codes, codebooks = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), entries=entries)
    assert codebooks.tolist() == books
    assert sorted(map(str, map(tuple, codes.collect()))) == sorted(map(str, expected))


def test_label_errors_add_up_codes_of_equal_labels(spark):
    rows = spark.createDataFrame(_rows(300, 9), SCHEMA)
    labels = {r.vec_id: r.label for r in rows.collect()}
    found = vector_codes.code_errors(rows).collect()
    totals = {}
    for r in found:
        totals[labels[r.vec_id]] = totals.get(labels[r.vec_id], 0) + r.error
    assert set(totals) == {None, 1, 2} and all(r.label_error == totals[labels[r.vec_id]] for r in found)


def test_rings_find_the_nearest_entry_from_any_home():
    rng = np.random.default_rng(1)
    for size in (40, 1 << 24):
        parts, entries = rng.integers(-size, size, (500, 16)), rng.integers(-size, size, (64, 16))
        entries[7], parts[:9] = entries[3], entries[:9]
        every = ((parts[:, None] - entries) ** 2).sum(axis=2)
        code, distance = vector_codes.nearest_entries(parts, rng.integers(0, 64, 500), entries)
        assert (code == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_tables_without_usable_vectors(spark):
    for rows in ([], [(1, None, 1, "x"), (2, [1.0], None, None)]):
        docs = spark.createDataFrame(rows, SCHEMA)
        assert clustering.cluster_vectors(docs).collect() == []
        assert vector_codes.code_errors(docs).collect() == []


def test_packed_documents_are_whole_and_unpadded(spark):
    rng = random.Random(2)
    make = lambda n: " ".join(rng.choice(["ride", "the", "bike", "straße", "駅"]) for _ in range(n))
    texts = [None, "", " ", "one", make(1023), make(1023), make(5000), "x<|endoftext|>y", *(make(i) for i in range(60))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, length string").repartition(4)
    library = Tokenizer.from_file(tokenizer_path())
    library.no_truncation()
    library.no_padding()
    packed = packing.pack_documents(docs, bpe.Vocabulary.read(tokenizer_path())).collect()
    assert len({r.sequence_id for r in packed}) == len(packed)
    assert all(r.length.bit_count() == 1 and r.length <= 1024 and r.offset == 0 and len(r.tokens) == 4 * r.length for r in packed)
    by_number = [r.length for r in sorted(packed, key=lambda r: r.sequence_id)]
    assert by_number == sorted(by_number)
    for i, text in enumerate(texts):
        pieces = sorted((r for r in packed if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.tokens for r in pieces), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r.start for r in pieces] == [sum(r.length for r in pieces[:n]) for n in range(len(pieces))]
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    digest = packing.pack_digest(packing.pack_documents(docs, bpe.Vocabulary.read(tokenizer_path()))).collect()
    assert sorted(r.ids_crc32 for r in digest) == sorted(zlib.crc32(r.tokens) for r in packed)


def test_binary_pieces_add_up():
    sizes = np.array([1, 2, 1023, 1024, 1025, 1300, 5000])
    length, doc = packing.binary_pieces(sizes)
    assert np.bincount(doc, length).tolist() == sizes.tolist()
    assert length[doc == 5].tolist() == [1024, 256, 16, 4]
