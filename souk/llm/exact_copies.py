"""Exact duplicates by recipes of content-defined chunks.

A text is cut where its content says so: after the end of a sentence, at least MIN_CHUNK
characters on. Each chunk gets an identifier of two hashes, and one pass over the distinct
chunks proves that no two different chunks share one. After that a document is its recipe,
the ordered list of its chunks' identifiers: equal recipes mean equal texts, and long
documents need not be moved to be compared.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_CHUNK, MAX_CHUNK = 256, 2048
CHUNK = rf"(?s).{{{MIN_CHUNK},{MAX_CHUNK}}}?[.!?] |.{{1,{MAX_CHUNK}}}"


def one_spaced(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _chunks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def _identifier(seed: int) -> tuple:
    """Two independent 64-bit hashes of a chunk."""
    return tuple(lambda chunk, s=s: F.xxhash64(F.lit(s), chunk) for s in (2 * seed, 2 * seed + 1))


def _verified_seed(texts: DataFrame) -> int:
    """The first seed under which different chunks of `texts` have different identifiers."""
    chunks = texts.select(F.explode_outer(_chunks(F.col("text"))).alias("chunk"))
    for seed in count():
        one, two = _identifier(seed)
        shared = (chunks.groupBy(one(F.col("chunk")).alias("one"), two(F.col("chunk")).alias("two"))
                  .agg(F.min("chunk").alias("least"), F.max("chunk").alias("most"))
                  .where("least <> most"))
        if shared.isEmpty():
            return seed


def group_copies(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal up to the length of white space.

    Returns one row per input row: doc_id, keep_id (the smallest doc_id of its group, which
    stays), group_size (rows in the group), kept, text_sha256 (lower-case hex of the text
    with single spaces). Null and empty texts are equal. Rows that repeat a doc_id with the
    same text are kept or dropped together.
    """
    texts = docs.select("doc_id", one_spaced(F.col("text")).alias("text"))
    one, two = _identifier(_verified_seed(texts))
    recipes = texts.select(
        "doc_id", F.sha2("text", 256).alias("text_sha256"),
        F.flatten(F.transform(_chunks(F.col("text")), lambda c: F.array(one(c), two(c)))).alias("recipe"))
    groups = recipes.groupBy("recipe").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return (recipes.join(groups, "recipe")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))
