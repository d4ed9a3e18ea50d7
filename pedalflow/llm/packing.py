"""Training sequences of power-of-two lengths, each from one document.

A document's tokens are cut into the powers of two that add up to their
number, the longest first: 1,300 tokens become 1024, 256, 16 and 4. Every
piece is a sequence by itself, so no sequence mixes documents and none needs
padding. Sequences of one length form a bucket, from which batches are drawn.

All of this happens where the documents lie: no shuffle, and nothing to gather.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.bpe import Encoder, Vocabulary
from pedalflow.llm.text import text_chunks

LONGEST = 1024
END = 0
#: Sequence numbers hold the bucket, then the task, then the place in the task's bucket.
_TASK_BITS, _PLACE_BITS = 26, 33
#: Pieces handed on at once.
_PIECES = 10_000


def binary_pieces(sizes: np.ndarray, longest: int = LONGEST) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of all pieces of documents with ``sizes`` tokens, in order, and each one's document."""
    powers = 1 << np.arange(longest.bit_length() - 1, -1, -1)
    times = (sizes[:, None] // powers) % 2
    times[:, 0] = sizes // longest
    return np.repeat(np.tile(powers, len(sizes)), times.ravel()), np.repeat(np.arange(len(sizes)), times.sum(axis=1))


def pack_documents(docs: DataFrame, vocabulary: Vocabulary, longest: int = LONGEST, end: int = END) -> DataFrame:
    """All sequences: ``doc_id, start, length, tokens, doc_tokens, sequence_id, offset``.

    ``tokens`` are the ids as little-endian 32-bit integers, ``start`` the ids of
    the document before them, of ``doc_tokens`` altogether, with the id ``end``
    after its text. ``longest`` is a power of two. Numbers of sequences with the
    same length follow each other; ``offset`` is 0, as a piece fills its sequence.
    A null or empty text has the one id ``end``. Rows that share a ``doc_id`` are
    documents of their own. Store the result before using it more than once:
    numbers depend on how ``docs`` is partitioned.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = Encoder(vocabulary), TaskContext.get().partitionId()
        numbered = np.zeros(longest.bit_length(), np.int64)
        for part in text_chunks(batches):
            ids, at = encoder.encode([t or "" for t in part["text"].to_pylist()])
            data = np.insert(ids.astype("<u4"), at[1:], end)
            sizes = np.diff(at) + 1
            length, doc = binary_pieces(sizes, longest)
            start = np.cumsum(length) - length
            bucket = np.log2(length).astype(np.int64)
            place = np.zeros(len(length), np.int64)
            for b in np.unique(bucket):
                own = np.flatnonzero(bucket == b)
                place[own] = numbered[b] + np.arange(len(own))
                numbered[b] += len(own)
            number = (bucket << _TASK_BITS | task) << _PLACE_BITS | place
            in_doc = start - (np.cumsum(sizes) - sizes)[doc]
            for a in range(0, len(length), _PIECES):
                some = slice(a, a + _PIECES)
                tokens = pa.array([data[s : s + n].tobytes() for s, n in zip(start[some].tolist(), length[some].tolist())], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(doc[some])), *map(pa.array, (in_doc[some], length[some])), tokens, *map(pa.array, (sizes[doc[some]], number[some]))],
                    ["doc_id", "start", "length", "tokens", "doc_tokens", "sequence_id"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    types = f"doc_id {kind}, start long, length long, tokens binary, doc_tokens long, sequence_id long"
    return docs.select("doc_id", "text").mapInArrow(run, types).withColumn("offset", F.lit(0).cast("long"))


def pack_digest(packed: DataFrame) -> DataFrame:
    """The sequences of pack_documents() with a checksum in place of their tokens."""
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
