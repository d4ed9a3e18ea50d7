"""The whole text pipeline on a small table with odd rows and columns named like its own."""

import random

import corpus_pipeline

EXTRA = ["text_hash", "dropped", "loses", "row", "_taken", "taken", "_size", "size", "_copy", "cut", "ids", "set_key", "kept"]


def test_pipeline_keeps_columns_and_drops_repeats(spark, scratch):
    rng = random.Random(11)
    # Made-up prose.
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(600)]
    texts = ["\n".join(" ".join(rng.choices(words, k=15)) for _ in range(20)) for _ in range(12)]
    texts += [texts[0], texts[1].replace(words[0], "changed"), None, "", "too short"]
    rows = [(i, t, "en", "s1", len(t or ""), *(f"{name} {i}" for name in EXTRA)) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars int, " + ", ".join(f"{name} string" for name in EXTRA)
    spark.createDataFrame([*rows, rows[3], rows[14]], schema).write.parquet(f"{scratch}/documents.parquet")
    out = corpus_pipeline.run(spark, scratch)
    assert out.columns == [*(f.name for f in spark.read.parquet(f"{scratch}/documents.parquet").schema), "ids_"]
    found = out.collect()
    assert sorted(r.doc_id for r in found) == list(range(12))
    for r in found:
        assert [r[name] for name in EXTRA] == [f"{name} {r.doc_id}" for name in EXTRA]
        assert r.n_chars == len(r.text) and len(r.ids_) > 0
    assert spark.createDataFrame([], schema).write.parquet(f"{scratch}/none/documents.parquet") is None
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0
