"""Hashes of words and runs do not depend on how a long text is cut up to compute them."""

import random

import numpy as np
import pyarrow as pa

from pedalflow.llm import text


def test_long_texts_are_hashed_in_pieces(monkeypatch):
    rng = random.Random(2)
    words = ["".join(rng.choices("abCé\n", k=rng.randint(1, 12))) for _ in range(400)]
    texts = pa.array([None, "", " ".join(words), "x" * 300, " ".join(words[50:]), "\t"])
    whole = text.find_words(texts, lower=True)
    runs = text.range_hashes(whole.hashes, np.arange(100), np.arange(100) + 7)
    for size in (1, 7, 64, 300):
        monkeypatch.setattr(text, "_PIECE", size)
        found = text.find_words(texts, lower=True)
        assert (found.hashes == whole.hashes).all() and (found.first == whole.first).all()
        assert (text.range_hashes(whole.hashes, np.arange(100), np.arange(100) + 7) == runs).all()
    assert whole.hashes[whole.first[4]] in whole.hashes[: whole.first[3]]


def test_equal_ranges_have_equal_hashes_wherever_they_stand():
    values = np.tile(text.BYTE_VALUES[:50], 4000)
    start = np.arange(0, len(values) - 50, 50)
    assert len(np.unique(text.range_hashes(values, start, start + 30))) == 1
    assert len(np.unique(text.range_hashes(values, start, start + np.arange(len(start)) % 30))) == 30
