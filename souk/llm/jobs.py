"""Runnable jobs over a folder of tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from souk.llm import (bpe, exact_copies, filter_audit, fingerprints, licences, mixing, near_lines, neighbours, quality,
                      shingle_join, token_files, toxicity)
from souk.sources.tables import read_table


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level BPE file in `folder`, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for quality, learning from the labels table."""
    return quality.score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity, learning from the labels table."""
    scored = toxicity.score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scored.selectExpr("doc_id", "toxicity.flagged as toxic", "toxicity.toxic as toxic_score", "toxicity.junk as junk_score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents so that sources, in turn, weigh 1, 2 and 3."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def token_ids(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode all documents; counts and digests of both."""
    return bpe.encoding_digests(read_table(spark, data_dir, "documents"), tokenizer_file(tokenizers))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents by equal text."""
    return exact_copies.group_copies(read_table(spark, data_dir, "documents"))


def similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents that share 85 % of their four-word shingles."""
    return shingle_join.similar_documents(read_table(spark, data_dir, "documents"), size=4, percent=85)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint all documents, before and after an edit of their second half."""
    return fingerprints.fingerprint_documents(read_table(spark, data_dir, "documents"))


def token_index(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents to token files and index them from there."""
    return token_files.token_file_index(read_table(spark, data_dir, "documents"), tokenizer_file(tokenizers))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name the licences that documents are or state."""
    return licences.scan_licences(read_table(spark, data_dir, "documents"), licences.known_licences(spark))


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that repeat an earlier one."""
    return near_lines.drop_repeated_lines(read_table(spark, data_dir, "documents")).select("doc_id", "text")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all others."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from every source, in all orders."""
    return filter_audit.audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
