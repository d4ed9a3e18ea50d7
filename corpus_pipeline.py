"""From raw documents to training tokens: the stages of the text pipeline.

Each stage takes the documents that the one before it kept, and returns
documents again; the last returns their tokens as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalflow.llm import bpe, jobs, line_dedup, mixing, near_dedup, quality
from pedalflow.tables import read_table, scratch_path


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break the quality rules."""
    return quality.keep_good(docs)


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that an earlier line already says."""
    return line_dedup.without_repeated_lines(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.keep_one_of_each(docs)


def weighted_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take from each source its share, by weight; small sources are repeated."""
    return mixing.mix_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text; ``ids`` holds its tokens."""
    return bpe.encode_documents(docs, bpe.Vocabulary.read(jobs.tokenizer_path()))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", new_lines),
    ("near-duplicate removal", distinct_documents),
    ("source mix", weighted_mix),
    ("byte-pair encoding", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is stored and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
