"""How the filters of a cleaning job interact.

Whether a document passes is known for every filter alone, so documents that fail the same
filters are alike: a part of the documents is a table of at most 2^k cells for k filters. What
survives each of the 2^k sets of filters comes from one walk over these sets in Gray-code
order. Each step switches one filter on or off and updates, for every cell, how many active
filters it fails. The effect of a filter at any place of any order is then the difference
between two of the stored states.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.llm.storage import settle

BLANKS = r"[\x20\x09-\x0D]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

REPORT = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
          "unique_fails long, good_lost long, toxic_lost long, shapley long")


def text_failures(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with a boolean column for each text filter, true where the text fails it.

    A: fewer than 50 words. B: under 65 % of the words are distinct. C: over 5 % of the
    characters are capitals A-Z. D: has one of `#$%&*|`. A null text counts as empty.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(whole, BLANKS), "")
    # Generators keep the words from being split again for each use.
    split = docs.select("*", F.explode(F.array(words)).alias("_words"))
    sizes = split.select(*docs.columns, F.explode(F.array(F.struct(
        F.size("_words").alias("all"), F.size(F.array_distinct("_words")).alias("distinct")))).alias("_n"))
    capitals = F.length(whole) - F.length(F.translate(whole, CAPITALS, ""))
    return sizes.select(
        *docs.columns, (F.col("_n.all") < 50).alias("A"),
        (100 * F.col("_n.distinct") < 65 * F.col("_n.all")).alias("B"),
        (100 * capitals > 5 * F.length(whole)).alias("C"), whole.rlike(r"[#$%&*|]").alias("D"))


def failure_cells(docs: DataFrame, labels: DataFrame, filters: str, copies: str) -> DataFrame:
    """(part, mask, n, good, toxic): documents by the filters that they fail.

    `docs` holds doc_id, part, text and a boolean column for each of `filters` but `copies`,
    which a document fails if one with a smaller doc_id has the same text. Bit i of the mask
    stands for filter i.

    Only the texts' digests move. Copies are counted before they meet, so a text that a third
    of all documents share is a few rows, and no join is keyed by text.
    """
    bits = {letter: 1 << i for i, letter in enumerate(filters)}
    mask = reduce(Column.__add__, [F.when(F.col(c), bits[c]).otherwise(0) for c in filters if c != copies], F.lit(0))
    marks = labels.groupBy("doc_id").agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
        F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"))
    rows = docs.select("doc_id", "part", mask.alias("mask"), F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"))
    rows = rows.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    own = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "part", "mask", "good", "toxic")
    texts = rows.groupBy("digest", "part", "mask").agg(
        F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"), F.min(own).alias("first"))
    texts = settle(texts, "distinct-texts")
    # All are counted as copies, and then the first document of each text is taken back.
    failing = F.col("mask") + bits[copies]
    first = texts.groupBy("digest").agg(F.min("first").alias("first")).select("first.*")
    kept = first.select("part", "mask", F.lit(1).alias("n"), "good", "toxic")
    less = first.select("part", failing.alias("mask"), F.lit(-1).alias("n"), -F.col("good"), -F.col("toxic"))
    return (texts.select("part", failing.alias("mask"), "n", "good", "toxic").union(kept).union(less)
            .groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")]).where("n > 0"))


def survivors(masks: np.ndarray, counts: np.ndarray, filters: int) -> np.ndarray:
    """Row s: the counts that survive the set s of filters, for all 2^filters sets.

    `counts` has a row for each cell and any number of columns.
    """
    states = np.empty((1 << filters, counts.shape[1]), np.int64)
    failing, alive, active = np.zeros(len(masks), np.int64), counts.sum(axis=0), 0
    states[0] = alive
    for step in range(1, 1 << filters):
        toggled = step & -step
        touched = (masks & toggled) > 0
        if active & toggled:
            failing[touched] -= 1
            alive = alive + counts[touched & (failing == 0)].sum(axis=0)
        else:
            alive = alive - counts[touched & (failing == 0)].sum(axis=0)
            failing[touched] += 1
        active ^= toggled
        states[active] = alive
    return states


def order_report(part: str, masks: np.ndarray, counts: np.ndarray, filters: str) -> pd.DataFrame:
    """One row per order of the filters and step; `counts` has the columns n, good and toxic."""
    states, k = survivors(masks, counts, len(filters)), len(filters)
    fails = {f: int(counts[(masks >> i & 1) == 1, 0].sum()) for i, f in enumerate(filters)}
    alone = {f: int(counts[masks == 1 << i, 0].sum()) for i, f in enumerate(filters)}
    shapley = dict.fromkeys(filters, 0)
    for i, f in enumerate(filters):
        for before in range(1 << k):
            if not before >> i & 1:
                earlier = before.bit_count()
                orders = factorial(earlier) * factorial(k - 1 - earlier)
                shapley[f] += orders * int(states[before, 0] - states[before | 1 << i, 0])
    rows = []
    for order in permutations(filters):
        before = 0
        for step, f in enumerate(order, 1):
            after = before | 1 << filters.index(f)
            kept, lost = states[after, 0], states[before] - states[after]
            rows.append((part, "".join(order), step, kept, lost[0], fails[f] - lost[0], alone[f], lost[1], lost[2], shapley[f]))
            before = after
    return pd.DataFrame(rows, columns=[c.split()[0] for c in REPORT.split(", ")])


def audit_filters(docs: DataFrame, labels: DataFrame, filters: str = "ABCDE", copies: str = "E") -> DataFrame:
    """What each filter removes at each place of every order, per source.

    The filters are those of `text_failures`, and E: a document with a smaller doc_id has the
    same text, in any source and removed or not. Of rows that share doc_id and text, all but
    one fail E; rows without a doc_id come last. `labels` (doc_id, quality, toxic) tells the
    good and the toxic documents; others count as neither.

    Returns for every part (the source; null is empty), filter_order and step, zeros included:
    kept after the step and removed by it; redundant: failing its filter but removed earlier;
    unique_fails: failing no other filter; good_lost and toxic_lost: removed here; shapley: what
    its filter removes, summed over all orders. Without documents there are no rows.
    """
    named = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), "text")
    cells = failure_cells(text_failures(named), labels, filters, copies)

    def report(group: pd.DataFrame) -> pd.DataFrame:
        return order_report(group.part.iloc[0], group["mask"].to_numpy(), group[["n", "good", "toxic"]].to_numpy(), filters)

    return cells.groupBy("part").applyInPandas(report, REPORT)
