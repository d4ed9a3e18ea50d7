"""Ready-made jobs ``job(spark, tables_dir)`` over the ``documents`` table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.llm import (
    bpe, clustering, fingerprints, language_id, line_dedup, mixing, near_dedup, packing, quality, secret_scan, substring_dedup, vector_codes,
)
from pedalflow.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document, and test how the fingerprint answers to a half overwritten text."""
    return fingerprints.edit_resistance(documents(spark, tables_dir))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure every document and decide which are fit for training."""
    return quality.quality(documents(spark, tables_dir))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document go into a mix of all sources by weight."""
    plan = mixing.mix_plan(documents(spark, tables_dir))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where passwords, keys and tokens stand in every document."""
    return secret_scan.secret_digest(secret_scan.secrets(documents(spark, tables_dir)))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn languages from two thirds of the labelled documents and predict every document's."""
    docs = documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language_id.train(docs.where(~held_out))
    return language_id.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode it again, and digest both."""
    return bpe.round_trip(documents(spark, tables_dir), bpe.Vocabulary.read(tokenizer_path()))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which lines of every document an earlier line already says."""
    return line_dedup.line_verdicts(documents(spark, tables_dir))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut from every document the long passages that an earlier one has."""
    return substring_dedup.without_repeats(documents(spark, tables_dir))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group near-duplicate documents and keep the first of each group."""
    return near_dedup.near_duplicates(documents(spark, tables_dir))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put every embedding into one of eight clusters."""
    return clustering.cluster_vectors(read_table(spark, tables_dir, "embeddings"))


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compress every embedding to four bytes and measure what is lost."""
    return vector_codes.code_errors(read_table(spark, tables_dir, "embeddings"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut every document into training sequences without padding."""
    return packing.pack_digest(packing.pack_documents(documents(spark, tables_dir), bpe.Vocabulary.read(tokenizer_path())))
