"""Language identification from averaged embeddings of hashed subwords.

Every run of three bytes inside a word, its borders included, is hashed to a
bucket with an embedding. A text is the average of its subwords' embeddings,
and a linear softmax over it gives each language's probability. Embeddings and
weights are learned together by stochastic gradient descent in numpy, from a
bounded sample of labelled texts. Part of the sample is held back to calibrate
the probabilities and to set the one below which a prediction is better
rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.text import flat_bytes, text_chunks

BUCKETS = 4096
DIMENSIONS = 16
#: Labelled texts that training takes of each language, about.
SAMPLE_PER_LANGUAGE = 400
#: Share of the right predictions that calibrated rejection lets through.
ACCEPTED = 0.99
UNKNOWN = "und"
_BLOCK = 256

_LETTERS = np.arange(256, dtype=np.uint32)
_LETTERS[65:91] += 32
_LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 32


def subword_shares(texts: pa.Array) -> np.ndarray:
    """For each text, the share of its subwords that falls into each bucket; float32, texts x buckets."""
    data, offsets = flat_bytes(texts)
    letters = np.concatenate([[32], _LETTERS[data], [32]]).astype(np.uint32)
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    left, middle, right = letters[:-2].copy(), letters[1:-1], letters[2:].copy()
    starts, ends = offsets[:-1][np.diff(offsets) > 0], offsets[1:][np.diff(offsets) > 0] - 1
    left[starts] = 32
    right[ends] = 32
    inside = middle != 32
    bucket = ((left * 961 + middle * 31 + right) * np.uint32(2654435761) >> np.uint32(20)).astype(np.int64)
    counts = np.bincount((text * BUCKETS + bucket)[inside], minlength=len(texts) * BUCKETS).reshape(len(texts), BUCKETS)
    return (counts / np.maximum(1, counts.sum(axis=1, keepdims=True))).astype(np.float32)


@dataclass
class Model:
    """Languages, each bucket's score for each of them, and the calibration."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float
    threshold: float

    def probabilities(self, shares: np.ndarray) -> np.ndarray:
        return softmax((shares @ self.scores + self.bias) / self.temperature)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(shares: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 30, rate: float = 0.5, batch: int = 32) -> Model:
    """Learn embeddings and weights on four fifths of the rows and calibrate on the rest."""
    random = np.random.default_rng(0)
    order = random.permutation(len(labels))
    held = order[: len(order) // 5] if len(order) >= 50 else order
    train = order[len(order) // 5 :] if len(order) >= 50 else order
    scale = np.float32(np.sqrt(BUCKETS) / 4)  # shares are tiny; this brings them near one
    embeddings = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = random.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    truth = np.eye(len(languages), dtype=np.float32)[labels]
    for epoch in range(epochs):
        step = np.float32(rate * (1 - epoch / epochs))
        random.shuffle(train)
        for i in range(0, len(train), batch):
            rows = train[i : i + batch]
            x = shares[rows] * scale
            hidden = x @ embeddings
            error = (softmax(hidden @ weights + bias) - truth[rows]) / len(rows)
            back = error @ weights.T
            weights -= step * hidden.T @ error
            bias -= step * error.sum(axis=0)
            embeddings -= step * x.T @ back
    scores = scale * embeddings @ weights
    raw, right = shares[held] @ scores + bias, labels[held]
    loss = lambda t: -np.log(softmax(raw / t)[np.arange(len(right)), right] + 1e-12).mean()
    temperature = min(np.geomspace(0.1, 10, 41), key=loss)
    sure = softmax(raw / temperature)
    correct = sure.max(axis=1)[sure.argmax(axis=1) == right]
    threshold = float(np.quantile(correct, 1 - ACCEPTED)) if len(correct) else 1.0
    return Model(languages, scores, bias, float(temperature), threshold)


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> Model | None:
    """Fit a model on ``doc_id, text, lang`` rows; None if no row has both a text and a language.

    About ``per_language`` texts of each language, drawn by a hash of their id,
    are turned into shares of buckets on the executors. Only these, of one size
    whatever a text's length, reach the driver.
    """
    usable = labelled.where("lang is not null and text is not null and doc_id is not null").select("doc_id", "text", "lang")
    counts = {r[0]: r[1] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*(x for lang, n in counts.items() for x in (F.lit(lang), F.lit(min(1.0, per_language / n)))))
    drawn = F.pmod(F.xxhash64(F.lit("language"), "doc_id"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches):
            for i in range(0, part.num_rows, _BLOCK):
                rows = part.slice(i, _BLOCK)
                packed = [x.tobytes() for x in subword_shares(rows["text"]).astype(np.float16)]
                yield pa.RecordBatch.from_arrays([rows["doc_id"].cast(pa.string()), rows["lang"], pa.array(packed, pa.binary())], ["id", "lang", "shares"])

    rows = sorted(usable.where(drawn).mapInArrow(run, "id string, lang string, shares binary").collect())
    languages = sorted(counts)
    shares = np.stack([np.frombuffer(r[2], dtype=np.float16) for r in rows]).astype(np.float32) if rows else np.zeros((0, BUCKETS), np.float32)
    return fit(shares, np.array([languages.index(r[1]) for r in rows], dtype=np.int64), languages) if rows else None


def identify(docs: DataFrame, model: Model | None) -> DataFrame:
    """The language of every text: ``doc_id, lang_pred, score, accepted``.

    ``lang_pred`` is ``und`` with a score of 0 if the text is null or has no
    letter, or if there is no model. ``accepted`` is false where the calibrated
    probability ``score`` is too low to rely on.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            for i in range(0, chunk.num_rows, _BLOCK):
                part = chunk.slice(i, _BLOCK)
                known = np.array([model is not None and any(map(str.isalpha, t or "")) for t in part["text"].to_pylist()])
                chances = model.probabilities(subword_shares(part["text"])) if model else np.zeros((part.num_rows, 1))
                score = np.where(known, chances.max(axis=1), 0.0)
                names = [model.languages[k] if ok else UNKNOWN for k, ok in zip(chances.argmax(axis=1).tolist(), known.tolist())]
                accepted = known & (score >= (model.threshold if model else 1.0))
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(names, pa.string()), pa.array(score, pa.float64()), pa.array(accepted)], ["doc_id", "lang_pred", "score", "accepted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double, accepted boolean")
