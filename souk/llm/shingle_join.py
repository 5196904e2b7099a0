"""Linking documents whose word shingles are nearly the same sets.

The join is exact: every pair with a Jaccard similarity of `percent` or more ends in one
component. It goes in steps that each leave far fewer documents to the next:

1. Documents without a chance. Equal sets are told by a digest, and one document stands for
   all that have the same. A shingle that occurs in one set only is missing from every other;
   a set with too many of these is like no other. A share of all shingles, chosen by hash, is
   enough to tell most of them, so only hopeful sets are ever stored.
2. Segments. Sets are put in bands by size, and the shingle universe of a band is parted by
   hash into segments. Two similar sets differ in few shingles, so by the pigeonhole principle
   they agree in a segment, or differ by one shingle in a segment that is also indexed with
   each shingle left out. Segments where that costs least get these one-deletion
   neighbourhoods, which allows for fewer segments.
3. Meetings. Under each key, all sets are compared with one of them, the most common. Only
   keys whose sets do not turn out to be one component need other pairs compared, and of
   these only pairs whose parity bits leave room for the similarity.

Sets are compared exactly, on 64-bit hashes of their shingles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.llm.batches import text_bytes, text_slices
from souk.llm.components import connected_components
from souk.llm.storage import settle
from souk.llm.words import lower, mixed, word_bounds, word_hashes


#: Segments are counted in so many parts when the cost of their neighbourhoods is compared.
PARTS = 64

#: Bits of the map that tells tasks which documents to read: 8 MB, however many documents there are.
ID_BITS = 1 << 26


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's `size`-word shingles.

    A text with fewer words has one shingle of all its words; one without words has none.
    """
    raw, ends = text_bytes(texts)
    starts, _, rows = word_bounds(raw, ends)
    words = word_hashes(lower(raw), starts)
    factors = [np.uint64(pow(0x9E3779B97F4A7C15, 2 * k + 1, 1 << 64)) for k in range(size)]
    padded = np.append(words, np.zeros(size, np.uint64))
    shingles = np.zeros(len(words), np.uint64)
    for k, factor in enumerate(factors):
        shingles += padded[k:k + len(words)] * factor
    shingles = mixed(shingles).view(np.int64)
    bounds, sets = np.searchsorted(rows, np.arange(len(texts) + 1)), []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= size:
            own = np.sort(shingles[a:b - size + 1])
            sets.append(own[np.append(True, own[1:] != own[:-1])])
        else:
            with np.errstate(over="ignore"):
                short = sum((w * f for w, f in zip(words[a:b], factors)), np.uint64(b - a))
            sets.append(mixed(np.array([short] if b > a else [], np.uint64)).view(np.int64))
    return sets


def _lists(sets: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0] + [len(s) for s in sets])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(sets or [[]]).astype(np.int64)))


def _id_map(ids: DataFrame) -> np.ndarray:
    """A bit for every remainder that an id leaves when divided by ID_BITS, in 64-bit words."""
    places = ids.select(F.pmod("doc", F.lit(ID_BITS)).alias("place"))
    words = (places.groupBy(F.shiftright("place", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits")).toArrow())
    found = np.zeros(ID_BITS // 64, np.int64)
    found[words["word"].to_numpy()] = words["bits"].to_numpy()
    return found


def _from_sets(docs: DataFrame, size: int, schema: str, columns: Callable[[pa.Array, list[np.ndarray]], list],
               among: np.ndarray | None = None) -> DataFrame:
    """What `columns` makes of the ids and shingle sets of (doc, text), a slice of texts at a time.

    With a map of ids, other documents are passed over where they are read, so texts need no
    shuffle. Ids that leave the same remainder as one of the map's pass as well.
    """
    names = [field.split()[0] for field in schema.split(", ")]

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if among is not None:
                places = batch.column(0).to_numpy() % ID_BITS
                batch = batch.filter(pa.array((among[places >> 6] >> (places & 63) & 1).astype(bool)))
            for start, stop in text_slices(batch.column(1)):
                part = batch.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays(columns(part.column(0), shingle_sets(part.column(1), size)), names)

    return docs.select("doc", "text").mapInArrow(emit, schema)


def _digests(docs: DataFrame, size: int) -> DataFrame:
    """(doc, n, digest): the size of every document's set, and a 128-bit hash that tells equal sets."""
    return _from_sets(docs, size, "doc long, n long, digest binary", lambda ids, sets: [
        ids, pa.array([len(s) for s in sets], pa.int64()), pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary())])


def _chosen_shingles(docs: DataFrame, size: int, one_in: int) -> DataFrame:
    """(doc, shingle) for the shingles whose hash is divisible by `one_in`."""
    def columns(ids: pa.Array, sets: list[np.ndarray]) -> list:
        few = [s[s % one_in == 0] for s in sets]
        return [pa.array(np.repeat(ids.to_numpy(), [len(s) for s in few])), pa.array(np.concatenate(few))]

    return _from_sets(docs, size, "doc long, shingle long", columns)


def _with_chance(sets: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """(doc, n, own) of the sets that do not have too many of these shingles for themselves."""
    own = (shingles.groupBy("shingle").agg(F.count("*").alias("sets"), F.min("doc").alias("doc"))
           .where("sets = 1").groupBy("doc").agg(F.count("*").alias("own")))
    return (sets.select("doc", "n").join(own, "doc", "left").withColumn("own", F.coalesce("own", F.lit(0)))
            .where(F.col("own") * 100 <= (100 - percent) * F.col("n")))


def _parities(shingles: np.ndarray) -> np.ndarray:
    """For each of 512 classes of shingles, whether the set has an odd number of them, as bits."""
    return np.packbits(np.bincount(shingles & 511, minlength=512).astype(np.uint8) & 1).view(np.int64)


def _sets(docs: DataFrame, size: int, among: np.ndarray) -> DataFrame:
    """(doc, shingles, bits): the sets of the documents in the map, and their parities."""
    return _from_sets(docs, size, "doc long, shingles array<long>, bits array<long>", lambda ids, sets: [
        ids, _lists(sets), _lists([_parities(s) for s in sets])], among)


def size_bands(largest: int, percent: int) -> list[int]:
    """Upper ends of bands such that similar sets lie in one band or in neighbouring ones."""
    ends = [1]
    while ends[-1] < largest:
        ends.append((ends[-1] + 1) * 100 // percent)
    return ends


def most_differences(largest: int, percent: int) -> int:
    """How many shingles may be in only one of two similar sets of at most `largest` each."""
    return 2 * largest * (100 - percent) // (100 + percent)


def _segment_keys(sets: DataFrame, bands: list[int], percent: int, costs: dict[int, list[int]] | None) -> DataFrame:
    """(key, cut, band, part, doc, n, own): every set's segments, in its band and the next.

    `cut` marks the keys of one-deletion neighbours, and `part` is the segment's number modulo
    PARTS. `costs` lists each band's parts by rising cost; without it no neighbours are made.
    """
    names = ["key", "cut", "band", "part", "doc", "n", "own"]

    def keys_of(hashes: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        needed = most_differences(bands[min(band, len(bands) - 1)], percent) + 1
        segments = segment_count(needed)
        at = ((hashes >> np.uint64(20)) % np.uint64(segments)).astype(np.int64)
        numbers = np.arange(segments)
        sums = mixed(numbers.astype(np.uint64) + np.uint64(band << 32))
        np.add.at(sums, at, hashes)
        if costs is None:
            return sums, np.zeros(segments, bool), numbers % PARTS
        rank = np.argsort(costs.get(band, range(PARTS)))
        doubled = np.zeros(segments, bool)
        doubled[np.argsort(rank[numbers % PARTS], kind="stable")[:needed - segments]] = True
        inside = doubled[at]
        return (np.append(sums, sums[at[inside]] - hashes[inside]), np.arange(segments + inside.sum()) >= segments,
                np.append(numbers, at[inside]) % PARTS)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [[np.zeros(0, kind)] for kind in (np.int64, bool, *[np.int64] * 5)]
            for doc, n, own, shingles in zip(*(c.to_numpy(zero_copy_only=False) for c in batch.columns)):
                first = int(np.searchsorted(bands, n))
                for band in (first, first + 1):
                    keys, cut, part = keys_of(mixed(shingles.view(np.uint64)), band)
                    values = keys.view(np.int64), cut, np.full(len(cut), band), part, *(np.full(len(cut), x) for x in (doc, n, own))
                    for column, value in zip(columns, values):
                        column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns], names)

    return sets.select("doc", "n", "own", "shingles").mapInArrow(
        emit, "key long, cut boolean, band long, part long, doc long, n long, own long")


def _costs(keys: DataFrame) -> dict[int, list[int]]:
    """Each band's parts by how many sets meet in them: PARTS numbers for each band."""
    crowds = keys.groupBy("band", "part", "key").count().groupBy("band", "part").agg(F.sum(F.col("count") * F.col("count")).alias("cost"))
    costs: dict[int, list[int]] = {}
    for row in crowds.orderBy("band", "cost", "part").collect():
        costs.setdefault(row.band, []).append(row.part)
    return {band: parts + [p for p in range(PARTS) if p not in parts] for band, parts in costs.items()}


def segment_count(needed: int) -> int:
    """Segments for a band whose sets differ in fewer than `needed` shingles.

    A segment counts once, or twice with its neighbourhood; the counts must add up to `needed`.
    A neighbourhood has a key for each of a segment's shingles and replaces one segment, so only
    one in sixteen is saved that way: the segments in which the fewest sets meet.
    """
    return max(1, -(-needed * 15 // 16))


def _may_link(percent: int) -> Column:
    """Whether sizes and own shingles of sets x and y leave room for the similarity."""
    common = F.least(F.col("x.n") - F.col("x.own"), F.col("y.n") - F.col("y.own"))
    return 100 * common >= percent * (F.col("x.n") + F.col("y.n") - common)


def _few_odd(percent: int) -> Column:
    """Whether the parities of x and y differ in no more classes than similar sets have differences."""
    odd = sum((F.bit_count(F.get("x_bits", F.lit(k)).bitwiseXOR(F.get("y_bits", F.lit(k)))) for k in range(8)), F.lit(0))
    return odd * (100 + percent) <= (100 - percent) * (F.col("x.n") + F.col("y.n"))


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar."""
    one, other = (sets.select(F.col("doc").alias(k), F.col("shingles").alias(f"{k}_set")) for k in "ab")
    common = F.size(F.array_intersect("a_set", "b_set"))
    return (pairs.join(one, "a").join(other, "b")
            .where(100 * common >= percent * (F.size("a_set") + F.size("b_set") - common)).select("a", "b"))


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Join documents whose sets of `size`-word shingles have a similarity of `percent` or more.

    Words are parted by ASCII white space, and A-Z count as a-z. Returns (doc_id long,
    n_shingles, component_id), one row per input row: the size of its set, and the smallest
    doc_id that it reaches over links, itself included. Null, empty and blank texts have no
    shingles and no links. Rows that share a doc_id must be equal. A row without a doc_id has
    no links and no component.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc"), "text")
    # 1. One document for each set, and of these the ones that may be like another.
    digests = settle(_digests(texts, size), "digests")
    classes = settle(digests.where("doc is not null and n > 0").groupBy("digest").agg(F.min("doc").alias("doc"), F.first("n").alias("n")), "classes")
    copies = (digests.join(classes.select("digest", F.col("doc").alias("class")), "digest").where("doc <> class")
              .select(F.col("doc").alias("a"), F.col("class").alias("b")))
    one_in = max(1, 500 // (8 * max(1, 100 - percent)))
    named = texts.where("doc is not null")
    hopeful = settle(_with_chance(classes, _chosen_shingles(named, size, one_in), percent).select("doc", "n"), "hopeful")
    sets = settle(_sets(named, size, _id_map(hopeful)), "sets")
    left = _with_chance(hopeful, sets.select("doc", F.explode("shingles").alias("shingle")), percent)
    left = settle(sets.join(left, "doc"), "hopeful-sets")
    # 2. Keys of segments and their neighbourhoods.
    bands = size_bands(left.agg(F.max("n")).first()[0] or 1, percent)
    keys = settle(_segment_keys(left, bands, percent, _costs(_segment_keys(left, bands, percent, None)))
                  .select("key", "cut", "doc", "n", "own"), "segment-keys")
    # 3. All sets of a key against the one with the fewest own shingles.
    x, y = (F.struct("doc", "n", "own").alias(k) for k in "xy")
    centres = (keys.groupBy("key").agg(F.min(F.when(~F.col("cut"), F.struct("own", "doc", "n"))).alias("c"), F.count("*").alias("sets"))
               .where("sets > 1 and c is not null").select("key", F.struct("c.doc", "c.n", "c.own").alias("x")))
    pair = F.least("x.doc", "y.doc").alias("a"), F.greatest("x.doc", "y.doc").alias("b")
    # Most keys hold a single set; only the others are looked at again.
    keys = settle(keys.join(centres, "key"), "met-keys")
    found = keys.select("x", y).where((F.col("x.doc") != F.col("y.doc")) & _may_link(percent)).select(*pair).distinct()
    links = settle(_links(found, left, percent), "centre-links")
    # Other pairs matter only where a key still holds several components.
    parts = settle(connected_components(links), "parts")
    label = F.coalesce("component", "doc")
    labelled = keys.join(parts.withColumnRenamed("node", "doc"), "doc", "left").withColumn("label", label)
    mixed_keys = (labelled.groupBy("key").agg(F.min("label").alias("least"), F.max("label").alias("most"), F.min("cut").alias("cut"))
                  .where("least <> most and not cut").select("key"))
    open_keys = settle(labelled.join(mixed_keys, "key").select("key", "cut", "doc", "n", "own", "label")
                       .join(left.select("doc", "bits"), "doc"), "open-keys")
    rest = (open_keys.where("not cut").select("key", x, F.col("label").alias("x_label"), F.col("bits").alias("x_bits"))
            .join(open_keys.select("key", y, F.col("label").alias("y_label"), F.col("bits").alias("y_bits")), "key")
            .where((F.col("x_label") != F.col("y_label")) & _may_link(percent) & _few_odd(percent)).select(*pair).distinct())
    every = connected_components(links.union(_links(rest, left, percent)).union(copies))
    return (digests.join(every.withColumnRenamed("node", "doc"), "doc", "left")
            .select(F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id")))
