"""Near duplicates in buckets that hold several groups and span several blocks."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from pedalflow.llm import near_dedup


@pytest.fixture
def edited_copies() -> dict[int, str]:
    """One made-up text with one to eleven of its 200 words replaced: some pairs are similar enough, others just not."""
    rng = random.Random(7)
    base = [f"w{i}" for i in range(200)]
    texts = {}
    for doc_id in range(60):
        words = list(base)
        for at in rng.sample(range(200), 1 + doc_id % 11):
            words[at] = f"x{rng.randrange(10**9)}"
        texts[doc_id] = " ".join(words)
    return texts


def _components(texts: dict[int, str]) -> dict[int, int]:
    sets = {}
    for doc_id, text in texts.items():
        words = text.split(" ")
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
    component = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(sorted(texts), 2):
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            old, new = sorted((component[a], component[b]), reverse=True)
            component = {d: new if c == old else c for d, c in component.items()}
    return component


def test_groups_across_blocks(spark, edited_copies, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 4)
    docs = spark.createDataFrame(list(edited_copies.items()), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs).collect()}
    expected = _components(edited_copies)
    assert found == expected
    assert 1 < len(set(expected.values())) < len(expected)
