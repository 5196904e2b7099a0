"""Grouping the spelling variants of words.

All words are put into a trie, kept as a table of edges (node, label). Every word walks through
it from the middle on, as a state (word, position, node). Where another branch leaves its own
path, it may go on with one letter inserted, deleted or replaced. From there on its letters must
lead to the end of another word: each round joins all open states with the nodes of the trie and
moves them one label further. Words that differ in their first half are found in the same way in
a trie of reversed words. So few states ever open, as common beginnings are skipped.

Each edge also knows, by a few hashed bits, which endings lie behind it, so that most branches
that lead nowhere are not taken. Where a word can leave its path, labels are one letter down to
depth FINE; below, and for words that have left theirs, they reach from each depth of LANDINGS to
the next. So the number of rounds grows with the logarithm of the longest word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.llm.storage import settle

LETTERS = r"[A-Za-zÀ-ÿ]+"
FINE, END = 12, "\0"
LANDINGS = [FINE << i for i in range(27)]
#: Endings behind an edge are hashed to so many times 64 bits.
MASKS = 4


def text_words(docs: DataFrame) -> DataFrame:
    """(doc_id, word): every run of Latin letters in the texts, with A-Z in lower case."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))).alias("word"))


def _after(depth: Column) -> Column:
    """The depth at which the next label begins."""
    return depth + F.when(depth < FINE, 1).otherwise(depth)


def _node(signs: str, depth: Column) -> Column:
    return F.xxhash64("back", F.substring(signs, F.lit(1), depth))


def _rest(signs: str, position: Column) -> Column:
    return F.substring(signs, position + 1, F.length(signs))


def _places(ways: DataFrame, least: Column) -> DataFrame:
    """`ways` (signs, back) with the node at each depth whose label reaches beyond letter `least`."""
    depths = F.filter(F.array(*map(F.lit, [*range(FINE), *LANDINGS])), lambda d: (d < F.length("signs")) & (_after(d) > least))
    return (ways.select("*", F.explode(depths).alias("depth"))
            .select("*", _node("signs", F.col("depth")).alias("node"),
                    F.substring("signs", F.col("depth") + 1, _after(F.col("depth")) - F.col("depth")).alias("label")))


def _place_of_ending(ending: Column) -> Column:
    return F.pmod(F.xxhash64(ending), F.lit(64 * MASKS)).cast("int")


def _edges(ways: DataFrame) -> DataFrame:
    """(node, label, endings): the edges of all nodes with several."""
    rows = _places(ways, F.floor((F.length("signs") - 2) / 2)).select(
        "node", "label", _place_of_ending(_rest("signs", F.col("depth") + F.length("label"))).alias("place"))
    bits = [F.bit_or(F.when(F.floor(F.col("place") / 64) == i, F.call_function("shiftleft", F.lit(1).cast("long"), F.col("place") % 64))
                     .otherwise(0)).alias(f"bits{i}") for i in range(MASKS)]
    edges = rows.groupBy("node", "label").agg(*bits).withColumn("labels", F.count("*").over(Window.partitionBy("node")))
    return edges.where("labels > 1").select("node", "label", F.array(*(f"bits{i}" for i in range(MASKS))).alias("endings"))


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for all pairs of words that one inserted, deleted or replaced letter parts.

    Each pair is returned both ways. `words` holds distinct words and a number n for each.
    """
    ways = reduce(DataFrame.union, [words.select(F.concat(sign, F.lit(END)).alias("signs"), F.lit(back).alias("back"))
                                    for sign, back in ((F.col("word"), False), (F.reverse("word"), True))])
    own = _places(ways, F.floor((F.length("signs") - 1 + F.col("back").cast("int")) / 2)).withColumnRenamed("label", "own")
    # Where another label leaves the own path, the edit is within this label.
    left = (own.join(_edges(ways), "node").where("own <> label")
            .select("*", F.explode(F.array(*map(F.lit, (-1, 0, 1)))).alias("change"))
            .withColumn("position", F.col("depth") + F.length("label") + F.col("change")))
    place = _place_of_ending(_rest("signs", F.col("position")))
    leads_on = F.call_function("getbit", F.get("endings", F.floor(place / 64).cast("int")), place % 64) == 1
    whole = F.endswith("label", F.lit(END)) == (F.col("position") == F.length("signs"))
    piece = F.substring("signs", F.col("depth") + 1, F.col("position") - F.col("depth"))
    states = settle(left.where(whole & leads_on & (F.levenshtein("label", piece, 1) == 1)).select(
        "signs", "back", F.concat(F.substring("signs", F.lit(1), F.col("depth")), "label", _rest("signs", F.col("position"))).alias("path"),
        (F.col("depth") + F.length("label")).alias("depth")), "trie-states")
    # The states land on the nodes along their path, until only the last label is left.
    landing = F.element_at(F.filter(F.array(*map(F.lit, LANDINGS)), lambda d: d > F.col("depth")), 1)
    arrived = []
    while True:
        placed = states.withColumn("landing", landing)
        arrived.append(placed.where(F.col("landing") >= F.length("path")).select("signs", "back", "path"))
        opened = placed.where(F.col("landing") < F.length("path"))
        if opened.isEmpty():
            break
        nodes = (ways.select("*", F.explode(F.filter(F.array(*map(F.lit, LANDINGS)), lambda d: d < F.length("signs"))).alias("landing"))
                 .select(_node("signs", F.col("landing")).alias("node")).distinct())
        states = settle(opened.withColumn("node", _node("path", F.col("landing"))).join(nodes, "node", "left_semi")
                        .select("signs", "back", "path", F.col("landing").alias("depth")), "trie-states")
    word = lambda signs: F.when(F.col("back"), F.reverse(F.rtrim(signs, F.lit(END)))).otherwise(F.rtrim(signs, F.lit(END)))
    found = reduce(DataFrame.union, arrived).select(word(F.col("signs")).alias("word"), word(F.col("path")).alias("near"))
    return found.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").select("word", "near", "near_n").distinct()


def _last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): the form that following forms ends with.

    Each round doubles the number of forms that are followed.
    """
    links = settle(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if links.join(onward, "root", "left_semi").isEmpty():
            return links
        links = settle(links.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "forms")


def group_variants(occurrences: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """The likely right form of every word that occurs in `occurrences` (a row each, column word).

    Words need `min_length` letters and `min_count` occurrences. Two words are near if one
    inserted, deleted or replaced letter parts them. A word's form is its most frequent near word,
    the first in code-point order of several, if that is at least `ratio` times as frequent.

    Returns one row per word: word, form (or null), root (the last form that forms lead to, or the
    word), n (occurrences), n_near (near words) and form_n. Null words do not count.
    """
    counts = settle(occurrences.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
                    .where(F.col("n") >= min_count), "word-counts")
    best = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    enough = -F.col("best.less") >= ratio * F.col("n")
    judged = settle(counts.join(best, "word", "left").select(
        "word", F.when(enough, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(enough, -F.col("best.less")).alias("form_n")), "word-forms")
    roots = _last_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
