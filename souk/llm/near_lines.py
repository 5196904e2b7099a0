"""Removing lines that repeat an earlier line, exactly or up to one word.

Two lines are within one edit when they share a text after deleting at most one word from
each, so lines are indexed under the texts that one deletion leaves. Lines that differ in
the word at one place meet under (rest of the line, place); a line and its copy with a word
more meet under the shorter one. Each meeting keeps its earliest line. No pairs are formed:
the earliest line of a key is an aggregate, however many lines meet there.

Deletions are only tried where they can lead to another line. Lines within one edit agree in
their first or in their second half. For those that do, the place of the edit is narrowed down:
each round parts the span where a line may differ, and keeps the parts outside which another
line is equal. So the work grows with the length of a line, not with its square.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.llm.storage import settle

#: Shorter lines go only as exact repeats: one word of five is a fifth of the line.
MIN_WORDS = 5
#: A span of words that holds an edit is cut into so many parts in each round.
PARTS = 8
#: Rows of 64 bits in the table that tells most lines without a chance before they are moved.
SIEVE_ROWS = 1 << 18


def _single_spaced(line: Column) -> Column:
    """The words of a line with one space between them."""
    odd = F.contains(line, F.lit("  "))
    for blank in "\t\x0b\x0c\r":
        odd |= F.contains(line, F.lit(blank))
    return F.trim(F.when(odd, F.regexp_replace(line, r"[\x20\x09-\x0D]+", " ")).otherwise(line))


def _spaces(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))


def _once(value: Column) -> Column:
    """The value as the output of a generator, so that later uses do not compute it again."""
    return F.explode_outer(F.array(value))


def _halves(line: Column, n: Column) -> Column:
    """Keys of which lines within one edit share at least one; `n` is the number of words.

    They are the first and the last half of the line, and that half which the line would have
    with one word less.
    """
    even, half = n % 2 == 0, F.floor(n / 2).cast("int")
    part = lambda count: F.call_function("substring_index", line, F.lit(" "), count)
    return F.array(F.xxhash64(F.lit(True), part(half)), F.xxhash64(F.lit(False), part(half - n)),
                   F.xxhash64(even, part(F.when(even, half - 1).otherwise(-half))))


def _without(words: Column, place: Column) -> Column:
    return F.concat(F.slice(words, 1, place - 1), F.slice(words, place + 1, F.size(words)))


def _within_one_edit(one: Column, other: Column) -> Column:
    """Whether a word inserted, deleted or replaced turns one list of words into the other."""
    longer, shorter = F.greatest(F.size(one), F.size(other)), F.least(F.size(one), F.size(other))
    first_off = F.coalesce(F.array_position(F.zip_with(one, other, lambda a, b: ~a.eqNullSafe(b)), F.lit(True)).cast("int"), longer)
    same_size = F.size(one) == F.size(other)
    drop = lambda words: F.when(same_size | (F.size(words) == longer), _without(words, first_off)).otherwise(words)
    return (longer - shorter <= 1) & (drop(one) == drop(other))


def _part_of_line(line: str, count: Column) -> Column:
    """The first `count` words of a line, or the last ones if negative."""
    return F.call_function("substring_index", line, F.lit(" "), count)


def _edit_places(hopeful: DataFrame) -> DataFrame:
    """(first, line, n, place): the words whose deletion may give another line less a word.

    A span (size, start, stop) says that other lines of `size` words, or of one more, are equal
    before word `start` and after word `stop`. It is parted until it holds a single word.
    """
    widest = hopeful.agg(F.max("n")).first()[0] or 0
    spans = hopeful.select("first", F.explode(F.array("n", F.col("n") - 1)).alias("size")).select(
        "first", "size", F.lit(0).alias("start"), F.col("size").alias("stop"))
    while widest > 1:
        widest = -(-widest // PARTS)
        edge = lambda k: (F.col("start") + F.floor(k * (F.col("stop") - F.col("start")) / PARTS)).cast("int")
        parts = (spans.select("*", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("k"))
                 .select("first", "size", edge(F.col("k")).alias("start"), edge(F.col("k") + 1).alias("stop")).where("start < stop"))
        outside = F.xxhash64("size", "start", "stop", _part_of_line("line", F.col("start")), _part_of_line("line", F.col("stop") - F.col("size")))
        keyed = settle(parts.join(hopeful, "first").select("first", "size", "start", "stop", outside.alias("outside")), "line-spans")
        shared = keyed.groupBy("outside").agg(F.min("first").alias("least"), F.max("first").alias("most")).where("least < most")
        spans = settle(keyed.join(shared.select("outside"), "outside", "left_semi").drop("outside"), "shared-spans")
    # A line with one word more than `size` has two words in the span.
    places = F.sequence(F.col("start") + 1, F.col("stop") + F.col("n") - F.col("size"))
    return spans.join(hopeful, "first").select("first", "line", "n", F.explode(places).alias("place")).distinct()


def _near_earlier(hopeful: DataFrame) -> DataFrame:
    """The lines of `hopeful` (first, line, n words) that are one edit away from an earlier one: (first)."""
    whole = hopeful.select("first", F.xxhash64("line").alias("rest"))
    rest = F.trim(F.concat(_part_of_line("line", F.col("place") - 1), F.lit(" "), _part_of_line("line", F.col("place") - F.col("n"))))
    cut = settle(_edit_places(hopeful).select("first", "place", F.xxhash64(rest).alias("rest")), "cut-lines")
    earliest = F.min("first").alias("earliest")
    meetings = [
        cut.join(cut.groupBy("rest", "place").agg(earliest), ["rest", "place"]),  # another word at one place
        cut.join(whole.groupBy("rest").agg(earliest), "rest"),  # one word more than an earlier line
        whole.join(cut.groupBy("rest").agg(earliest), "rest"),  # one word less
    ]
    one_less, one_more, other = (met.where("earliest < first").select("first", "earliest") for met in meetings)
    return (one_less.union(one_more).union(other).distinct()
            .join(hopeful.select("first", F.split("line", " ").alias("words")), "first")
            .join(hopeful.select(F.col("first").alias("earliest"), F.split("line", " ").alias("other")), "earliest")
            .where(_within_one_edit(F.col("words"), F.col("other"))).select("first").distinct())


def _may_be_among(rows: DataFrame, places: DataFrame) -> DataFrame:
    """The `rows` (doc_id, pos, ...) whose place is in `places`, and few others.

    The places are hashed to the bits of at most SIEVE_ROWS rows, which are small enough for every
    task. So lines that are not wanted need not be moved to find that out.
    """
    hashed = F.xxhash64("doc_id", "pos")
    slot, bit = F.pmod(hashed, F.lit(SIEVE_ROWS)), F.pmod(F.shiftright(hashed, 40), F.lit(64)).cast("int")
    sieve = places.select(slot.alias("slot"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("bits")).groupBy("slot").agg(
        F.bit_or("bits").alias("bits"))
    met = rows.withColumn("slot", slot).join(F.broadcast(sieve), "slot")
    return met.where(F.call_function("getbit", "bits", bit) == 1).select(*rows.columns)


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Remove from every text the lines that repeat an earlier line of any document.

    A line repeats another if their words are equal or one word inserted, deleted or replaced
    makes them so; lines of fewer than MIN_WORDS words must be equal. Documents are ordered by
    doc_id, and lines by their place. Blank lines stay, and so do null and empty texts and
    those without a doc_id.
    Returns the rows and columns of `docs` with the remaining lines as `text`; a document
    whose lines all repeat is left with an empty text. Rows that share a doc_id must be equal.
    """
    raw = docs.where("doc_id is not null").select("doc_id", F.posexplode_outer(F.split("text", "\n")).alias("pos", "line"))
    # Two independent hashes stand for a line, so that its text is moved only where it is needed.
    lines = settle(raw.select("doc_id", "pos", _once(_single_spaced(F.col("line"))).alias("line"))
                   .select("doc_id", "pos", "line", _once(_spaces(F.col("line")) + 1).alias("n")).where("line <> ''")
                   .select(F.struct("doc_id", "pos").alias("at"), F.xxhash64("line").alias("one"), F.xxhash64(F.lit("again"), "line").alias("two"),
                           F.when(F.col("n") >= MIN_WORDS, _halves(F.col("line"), F.col("n"))).alias("halves")), "lines")
    firsts = settle(lines.groupBy("one", "two").agg(F.min("at").alias("first"), F.count("*").alias("times")), "first-lines")
    halves = lines.select("one", F.explode("halves").alias("half"))
    shared = (halves.groupBy("half").agg(F.min("one").alias("least"), F.max("one").alias("most"))
              .where("least < most").select("half"))
    chosen = settle(firsts.join(halves.join(shared, "half", "left_semi").select("one").distinct(), "one", "left_semi")
                    .select("first.doc_id", "first.pos", F.col("first")), "hopeful-places")
    hopeful = settle(_may_be_among(raw, chosen).join(chosen, ["doc_id", "pos"]).select("first", _once(_single_spaced(F.col("line"))).alias("line"))
                     .withColumn("n", _spaces(F.col("line")) + 1).dropDuplicates(["first"]), "hopeful-lines")
    copies = lines.join(firsts.where("times > 1").select("one", "two", "first"), ["one", "two"]).where("at <> first").select("at")
    near = _near_earlier(hopeful).select(F.col("first").alias("at"))
    dropped = copies.union(near).groupBy(F.col("at.doc_id").alias("dropped_from")).agg(F.collect_set("at.pos").alias("dropped"))
    split = F.when(F.col("dropped").isNotNull(), F.split("doc.text", "\n"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("parts") - 1), F.col("dropped"))
    text = F.when(F.col("dropped").isNull(), F.col("doc.text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get("parts", i)), "\n"))
    return (docs.select(F.struct("*").alias("doc")).join(dropped, F.col("doc.doc_id") == F.col("dropped_from"), "left")
            .select("doc", "dropped", _once(split).alias("parts"))
            .select(*[(text if c == "text" else F.col("doc").getField(c)).alias(c) for c in docs.columns]))
