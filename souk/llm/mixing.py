"""Mixing sources to target weights by pivotal dependent rounding.

A source that should give 1.4 times its words asks 1.4 copies of every document. One copy
is certain; the fraction of 0.4 is rounded so that the source's total stays put: two
documents of like size pass words between them, in a random direction whose expectation is
zero, until one of them holds a whole copy or none. The other goes on to the next pair.
Blocks of documents are folded side by side, and what is left of each block meets in the
next, smaller level until one document per source and size band remains. These are rounded
last, with a few documents of every source that waited, to end as near the target as can be.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.llm.storage import settle

BLOCK = 256
#: Documents per source, about, that stay out of the pairing and are rounded last.
WAITING = 32
UNIT = "struct<doc_id:{key},text_hash:bigint,size:bigint,source_size:bigint,target:double,whole:int,part:double>"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_copies: int = 3) -> DataFrame:
    """How many words each source should give, from rows of (source, size).

    Sources in code point order, null last, take the weights in turn and share the total size
    by weight. A target stops at `most_copies` times its source's size, and the excess is
    shared again. Returns (source, n_docs, source_size, target), one row per source.
    """
    every, by_room = Window.partitionBy(), Window.orderBy("room", "place")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    # Sources fill up in order of room per weight. The level, in words per weight, is what
    # is left to share over the weights still open; it is highest where filling ends.
    left = F.sum("source_size").over(every) - F.sum("most").over(by_room) + F.col("most")
    still_open = F.sum("weight").over(every) - F.sum("weight").over(by_room) + F.col("weight")
    return (sizes.groupBy("source").agg(F.count("*").alias("n_docs"), F.sum("size").alias("source_size"))
            .withColumn("place", place)
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") - 1) % len(weights) + 1))
            .withColumn("most", most_copies * F.col("source_size"))
            .withColumn("room", F.col("most") / F.col("weight"))
            .withColumn("level", left / still_open)
            .withColumn("level", F.max("level").over(every))
            .select("source", "n_docs", "source_size",
                    F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")).alias("target")))


def _chance(*parts: Column) -> Column:
    """A number from 0 to 1 that depends on `parts` alone."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 30)) / float(1 << 30)


def _pass_words(state: Column, other: Column) -> Column:
    """Fold one more unit into (carry, done): afterwards one of the two units is settled."""
    carry = state["carry"]
    give = F.least(carry["size"] * carry["part"], other["size"] * (1 - other["part"]))
    take = F.least(other["size"] * other["part"], carry["size"] * (1 - carry["part"]))
    gives = _chance(carry["doc_id"], carry["text_hash"], other["doc_id"], other["text_hash"], F.lit("pair")) * (give + take) < take
    moved = F.when(gives, give).otherwise(-take)
    # Whole numbers are set, not computed, so that rounding errors cannot leave a fraction.
    carry_settles = F.when(gives, carry["size"] * carry["part"] <= other["size"] * (1 - other["part"])).otherwise(
        carry["size"] * (1 - carry["part"]) <= other["size"] * other["part"])
    carry_part = F.when(carry_settles, F.when(gives, 0.0).otherwise(1.0)).otherwise(carry["part"] - moved / carry["size"])
    other_part = F.when(carry_settles, other["part"] + moved / other["size"]).otherwise(F.when(gives, 1.0).otherwise(0.0))
    one, two = carry.withField("part", carry_part), other.withField("part", other_part)
    return F.struct(F.when(carry_settles, two).otherwise(one).alias("carry"),
                    F.concat(state["done"], F.array(F.when(carry_settles, one).otherwise(two))).alias("done"))


def _round_last(state: Column, unit: Column) -> Column:
    """Round a source's last units, largest first, so that its total stays nearest to the target."""
    up, down = state["off"] + unit["size"] * (1 - unit["part"]), state["off"] - unit["size"] * unit["part"]
    rounds_up = F.abs(up) < F.abs(down)
    return F.struct(F.when(rounds_up, up).otherwise(down).alias("off"),
                    F.concat(state["done"], F.array(unit.withField("part", rounds_up.cast("double")))).alias("done"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_copies: int = 3) -> DataFrame:
    """Choose how many copies of each document a mix takes so that sources meet their targets.

    A document's size is its number of words, parted by ASCII white space; a null text has
    none. Targets are those of source_targets(). Returns one row per input row: doc_id, size,
    source_size, target, copies (0 to `most_copies`) and taken (copies * size). Documents
    without words are taken 0 times. The choice depends on doc_ids and texts alone, so runs
    over the same rows agree.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    unit = UNIT.format(key=key)
    sized = settle(docs.select(
        "doc_id", "source", F.xxhash64("text").alias("text_hash"),
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size")), "sizes")
    targets = settle(source_targets(sized, weights, most_copies), "targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (sized.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
            .select("doc_id", "text_hash", "size", "source_size", "target", "n_docs", F.col("t.source").alias("source"), rate.alias("rate"))
            .withColumn("whole", F.floor("rate").cast("int")).withColumn("part", F.col("rate") - F.col("whole")))
    open_rows = (F.col("part") > 0) & (F.col("size") > 0)
    fields = F.struct("doc_id", "text_hash", "size", "source_size", "target", "whole", "part").cast(unit)
    settled = [rows.where(~open_rows).select(fields.alias("unit"))]
    left = rows.where(open_rows).select("source", "n_docs", fields.alias("unit"))
    # The text's hash spreads out rows that share a doc_id or have none.
    waits = F.pmod(F.xxhash64("unit.doc_id", "unit.text_hash", F.lit("wait")), F.col("n_docs")) < WAITING
    waiting, left = left.where(waits), left.where(~waits)
    blocks = targets.agg(F.max("n_docs")).first()[0] or 0
    level = 0
    while blocks > 0:
        level += 1
        blocks = blocks // BLOCK
        block = F.pmod(F.xxhash64("unit.doc_id", "unit.text_hash", F.lit("block")), F.floor(F.col("n_docs") / BLOCK ** level).cast("long") + 1)
        ordered = F.array_sort(F.collect_list("unit"))
        start = F.struct(F.element_at("units", 1).alias("carry"), F.array().cast(f"array<{unit}>").alias("done"))
        folded = settle(left.groupBy("source", "n_docs", F.floor(F.log2("unit.size")).alias("band"), block.alias("block"))
                        .agg(ordered.alias("units"))
                        .select("source", "n_docs", F.aggregate(F.slice("units", F.lit(2), F.size("units")), start, _pass_words).alias("fold")),
                        "fold")
        settled.append(folded.select(F.explode("fold.done").alias("unit")))
        # A unit can become whole while it is carried.
        still = (F.col("unit.part") > 0) & (F.col("unit.part") < 1)
        carried = folded.select("source", "n_docs", F.col("fold.carry").alias("unit"))
        settled.append(carried.where(~still).select("unit"))
        left = carried.where(still)
    start = F.struct(F.lit(0.0).alias("off"), F.array().cast(f"array<{unit}>").alias("done"))
    largest_first = F.reverse(F.array_sort(F.collect_list(F.struct(F.col("unit.size").alias("by"), "unit"))))
    last = (left.union(waiting).groupBy("source").agg(largest_first.alias("units"))
            .select(F.explode(F.aggregate("units", start, lambda s, u: _round_last(s, u["unit"]))["done"]).alias("unit")))
    for more in settled:
        last = last.union(more)
    copies = F.when(F.col("unit.size") > 0, F.col("unit.whole") + F.round("unit.part").cast("int")).otherwise(0)
    return last.select("unit.doc_id", "unit.size", "unit.source_size", "unit.target", copies.alias("copies"),
                       (copies * F.col("unit.size")).alias("taken"))
