"""Document fingerprints from prefix polynomial hashes.

The prefix array of a text holds, for every position i, the sum of c[k] * B**k over k < i,
modulo a prime. Two of its entries give the hash of the span between them, so any two spans
compare in constant time and the longest common extension of two positions is a binary
search. A fingerprint keeps the smallest hashes among all spans of a fixed width: the share
that two fingerprints have in common estimates how much text they have in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.llm.storage import settle

PRIME = (1 << 31) - 1
BASES = (911_382_323, 972_663_749)
WIDTH, KEPT = 16, 64
FIELDS = ("n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double, common_start long")


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    """base**k modulo PRIME for k < size, doubling the known part each time."""
    powers = np.ones(1, np.uint64)
    while len(powers) < size:
        step = np.uint64(pow(base, len(powers), PRIME))
        powers = np.concatenate([powers, powers * step % np.uint64(PRIME)])
    return powers


def _upto(base: int, size: int) -> np.ndarray:
    return _powers(base, 1 << max(16, size.bit_length()))[:size]


class PrefixHashes:
    """The prefix arrays of one text, one per base."""

    def __init__(self, text: str):
        chars = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.size = len(chars)
        self.sums = []
        for base in BASES:
            terms = chars * _upto(base, self.size) % np.uint64(PRIME)
            self.sums.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms) % np.uint64(PRIME)]))

    def span(self, start: int, stop: int) -> tuple[int, ...]:
        """The hash of text[start:stop]; equal spans have equal hashes wherever they stand."""
        return tuple((int(s[stop]) - int(s[start])) * pow(base, -start, PRIME) % PRIME
                     for base, s in zip(BASES, self.sums))

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many characters agree from text[start] and other[other_start] on."""
        low, high = 0, min(self.size - start, other.size - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, start + middle) == other.span(other_start, other_start + middle):
                low = middle
            else:
                high = middle - 1
        return low

    def fingerprint(self) -> str:
        """Hex of the whole text's hash, then of the smallest span hashes in order."""
        whole = "".join(f"{h:08x}" for h in self.span(0, self.size))
        width, sums, base = min(WIDTH, self.size), self.sums[0], BASES[0]
        if not width:
            return whole
        spans = sums[width:] + np.uint64(PRIME) - sums[:-width]
        spans = spans % np.uint64(PRIME) * _upto(pow(base, -1, PRIME), len(spans)) % np.uint64(PRIME)
        spans = (spans * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)  # so that small ones are spread evenly
        if len(spans) > 8 * KEPT:  # nearly always holds enough distinct ones
            few = np.unique(np.partition(spans, 4 * KEPT)[:4 * KEPT])
            spans = few if len(few) >= KEPT else spans
        return whole + np.unique(spans)[:KEPT].astype(">u4").tobytes().hex()


def likeness(one: str, other: str) -> float:
    """Estimated share of their spans that two fingerprinted texts have in common, 0 to 1."""
    if one == other:
        return 1.0
    a, b = ({f[i:i + 8] for i in range(16, len(f), 8)} for f in (one, other))
    smallest = sorted(a | b)[:max(len(a), len(b))]
    common = sum(x in a and x in b for x in smallest)  # of the spans of both together
    return 2 * common / (len(smallest) + common)


def _compare(text: str, hashes: PrefixHashes, mark: str, following: str, next_mark: str) -> tuple:
    """The values of FIELDS for a text and the one after it."""
    half = len(text) // 2
    edited = text[:len(text) - half] + following[:half]
    edited_hashes = PrefixHashes(edited)
    edited_mark = edited_hashes.fingerprint()
    return (len(text), hashlib.sha256(edited.encode()).hexdigest(), mark, edited_mark, likeness(mark, edited_mark),
            likeness(mark, next_mark), hashes.common_extension(0, edited_hashes, 0))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every whole text, and the text after an edit of its second half.

    The edit replaces the last floor(n_chars / 2) characters by as many from the start of
    the next document, or all it has. Documents follow each other by falling doc_id, and
    the first one follows the last. Returns one row per input row: doc_id and FIELDS, where
    near_edited and near_next are the likeness of the text's fingerprint to those of the
    edited text and of the next document, and common_start is how far text and edited text
    agree. A null text counts as empty; two empty texts are alike (1), an empty text is
    unlike any other (0).

    Each task walks through a range of documents. Where a range ends, the document waits
    for the first text of the next range: one row per task, joined afterwards.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", *(f.split()[0] for f in FIELDS.split(", ")), "part", "first_text", "last_text"]
    schema = f"doc_id {key}, {FIELDS}, part int, first_text string, last_text string"

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), None
        blank, first = (None,) * 7, None
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                hashes = PrefixHashes(text := text or "")
                mark = hashes.fingerprint()
                if before:
                    rows.append((before[0], *_compare(*before[1:], text, mark), None, None, None))
                else:
                    first = text
                before = doc_id, text, hashes, mark
            yield _batch(rows)
        if before:
            yield _batch([(before[0], *blank, part, first, before[1])])

    arrow_schema = pa.schema(dict(zip(names, [
        pa.int64() if key == "bigint" else pa.string() if key == "string" else pa.int32(), pa.int64(), pa.string(), pa.string(),
        pa.string(), pa.float64(), pa.float64(), pa.int64(), pa.int32(), pa.string(), pa.string()])))

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow_schema)], schema=arrow_schema)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, following in zip(*(c.to_pylist() for c in batch.columns)):
                hashes = PrefixHashes(text)
                rows.append((doc_id, *_compare(text, hashes, hashes.fingerprint(), following,
                                               PrefixHashes(following).fingerprint()), None, None, None))
            yield _batch(rows)

    order = F.col("doc_id").desc_nulls_last()
    walked = settle(docs.select("doc_id", "text").repartitionByRange(order).sortWithinPartitions(order)
                    .mapInArrow(walk, schema), "fingerprints")
    ends = walked.where("part is not null")
    parts = ends.select("part")  # one row per task, without texts
    after = parts.select(F.col("part").alias("before"), F.coalesce(
        F.lead("part").over(Window.orderBy("part")), F.min("part").over(Window.partitionBy())).alias("after"))
    last = (ends.select("doc_id", "last_text", F.col("part").alias("before")).join(after, "before")
            .join(ends.select(F.col("part").alias("after"), "first_text"), "after")
            .select("doc_id", "last_text", "first_text").mapInArrow(finish, schema))
    return walked.where("part is null").union(last).drop("part", "first_text", "last_text")
