"""From raw documents to token ids for training.

Each stage takes the documents that the one before it kept, as written to Parquet, and returns
them with its decisions applied. All but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm import bpe, mixing, near_lines, shingle_join, toxicity
from souk.llm.jobs import tokenizer_file
from souk.llm.storage import settle
from souk.sources.tables import read_table


def _sized(docs: DataFrame) -> DataFrame:
    """The same rows with n_chars, if there is such a column, counted again."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the chain trained on the labels table takes for toxic."""
    rows = docs.select("doc_id", "text", F.struct("*").alias("doc"))  # whatever other columns are called
    return toxicity.score_toxicity(rows, read_table(spark, sf_dir, "labels")).where("not toxicity.flagged").select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that an earlier line repeats; every document stays."""
    return _sized(near_lines.drop_repeated_lines(docs))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates.

    Similar documents share 80 % of their five-word shingles. Documents without words or
    without a doc_id are like no other and stay.
    """
    groups = shingle_join.similar_documents(docs)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights.

    A document that the mix takes twice is in the result as two rows.
    """
    copies = (mixing.mix_sources(docs).groupBy(F.col("doc_id").alias("taken_id")).agg(F.max("copies").alias("taken_copies"))
              .where("taken_copies > 0"))
    taken = docs.select(F.struct("*").alias("doc")).join(copies, F.col("doc.doc_id").eqNullSafe(F.col("taken_id")))
    return taken.select("doc", F.explode(F.sequence(F.lit(1), "taken_copies"))).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    return bpe.encode_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_similar),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = settle(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
