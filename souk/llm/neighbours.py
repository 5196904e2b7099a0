"""Approximate nearest neighbours by a forest of random-projection trees.

Every tree halves the vectors level by level along random directions. A query looks through all
trees with one priority queue, which holds the branches not yet taken by how likely they lead
to a near neighbour: a neighbour of known similarity lies near the query on every direction, in
a normal distribution. The search ends when the leaves taken so far hold a neighbour with the
wanted probability. So queries in dense regions look at few leaves, and those without near
neighbours at many. The vectors in these leaves are then ranked by their exact similarity.

The forest is fitted to a bounded sample, which also tells how similar a query's neighbours are
at least. Every vector is in the index.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from math import erfc, exp, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.llm.storage import settle

TREES = 8
#: Trees grow until a leaf holds about so many vectors, or LEAF_SAMPLE of the sample.
LEAF_ROWS, LEAF_SAMPLE = 500, 16
#: A larger leaf is dealt to several tasks, this many vectors to each.
BLOCK_ROWS = 20_000


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1)[:, None]


@dataclass
class Forest:
    """Trees of one depth: a random direction per tree and level, a threshold per node.

    Nodes of a level are numbered from 0; the children of node n are 2n (below the threshold)
    and 2n + 1.
    """

    directions: np.ndarray  # dimensions x (trees * depth)
    thresholds: list[list[np.ndarray]]  # by tree and level
    sample: np.ndarray

    @property
    def depth(self) -> int:
        return len(self.thresholds[0])

    def leaves(self, units: np.ndarray) -> np.ndarray:
        """The leaf of every vector in every tree."""
        places = (units @ self.directions).reshape(len(units), len(self.thresholds), self.depth)
        found = np.zeros((len(units), len(self.thresholds)), np.int64)
        for t, levels in enumerate(self.thresholds):
            for level, thresholds in enumerate(levels):
                found[:, t] = 2 * found[:, t] + (places[:, t, level] >= thresholds[found[:, t]])
        return found

    def search(self, query: np.ndarray, similarity: float, recall: float) -> list[tuple[int, int]]:
        """The leaves (tree, leaf) that hold a neighbour of this similarity with probability `recall`."""
        similarity = min(max(similarity, 0.0), 0.9999)
        places = (query @ self.directions).reshape(len(self.thresholds), self.depth) * similarity
        spread = sqrt((1 - similarity * similarity) * 2)
        queue = [(0.0, tree, 0, 0) for tree in range(len(self.thresholds))]  # by -log(probability)
        missing, found = [1.0] * len(queue), []
        while queue and np.prod(missing) > 1 - recall:
            cost, tree, level, node = heapq.heappop(queue)
            if level == self.depth:
                missing[tree] = max(0.0, missing[tree] - exp(-cost))
                found.append((tree, node))
                continue
            above = erfc((self.thresholds[tree][level][node] - places[tree, level]) / spread) / 2
            for share, child in ((1 - above, 2 * node), (above, 2 * node + 1)):
                if share > 1e-12:
                    heapq.heappush(queue, (cost - log(share), tree, level + 1, child))
        return found


def grow_forest(sample: np.ndarray, rows: int, trees: int = TREES, seed: int = 3) -> Forest:
    """A forest for `rows` vectors, with thresholds at the medians of the sample of unit vectors."""
    depth = 0
    while rows >> depth > LEAF_ROWS and len(sample) >> depth > LEAF_SAMPLE:
        depth += 1
    # Directions of this length give unit spread to the part of a neighbour that is random.
    directions = np.random.default_rng(seed).normal(size=(sample.shape[1], trees * depth))
    directions *= sqrt(sample.shape[1]) / np.linalg.norm(directions, axis=0)
    forest = Forest(directions, [[] for _ in range(trees)], sample)
    places = (sample @ directions).reshape(len(sample), trees, depth)
    for t in range(trees):
        nodes = np.zeros(len(sample), np.int64)
        for level in range(depth):
            along = places[:, t, level]
            order = np.lexsort((along, nodes))
            bounds = np.searchsorted(nodes[order], np.arange((1 << level) + 1))
            middle = np.minimum((bounds[:-1] + bounds[1:]) // 2, len(sample) - 1)
            forest.thresholds[t].append(along[order][middle])
            nodes = 2 * nodes + (along >= forest.thresholds[t][level][nodes])
    return forest


def _matrix(lists: pa.ListArray) -> np.ndarray:
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(lists), -1) if len(lists) else np.zeros((0, 1))


def _usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector, digest) of the vectors that can be compared; equal vectors share a digest."""
    limit = F.lit(float("inf"))
    fine = (F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit)) & F.exists("embedding", lambda x: x != 0))
    return vectors.where(F.col("vec_id").isNotNull() & F.coalesce(fine, F.lit(False))).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"),
        F.concat(F.hex(F.xxhash64("embedding")), F.lit("-"), F.hex(F.xxhash64(F.lit(7), "embedding"))).alias("digest"))


def _keyed(batch: pa.RecordBatch, rows: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    """The chosen rows of a batch, each with its key in front."""
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), *(c.take(pa.array(rows)) for c in batch.columns)],
                                      ["key", *batch.schema.names])


def _rank(asked: pa.Table, held: pa.Table, k: int) -> pa.Table:
    """(digest, vec_id, score): the k best classes of `held` for every row of `asked`, and ties."""
    if not len(asked) or not len(held):
        return pa.table({"digest": pa.array([], pa.string()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
    names, ids = asked["digest"].to_numpy(), held["ids"].to_pylist()
    queries, vectors = (_matrix(t["vector"].combine_chunks()) for t in (asked, held))
    lengths, units, found = np.linalg.norm(vectors, axis=1), unit(vectors), [[], [], []]
    for start in range(0, len(queries), 256):
        part = queries[start:start + 256]
        near = unit(part) @ units.T
        least = np.partition(near, max(0, near.shape[1] - k), axis=1)[:, max(0, near.shape[1] - k)]
        at, of = np.nonzero(near >= least[:, None] - 1e-12)
        # The sum of one row does not depend on the others here, as it may in a matrix product.
        scores = np.einsum("ij,ij->i", part[at], vectors[of]) / (np.linalg.norm(part, axis=1)[at] * lengths[of])
        for query, one, score in zip(at, of, scores):
            for vec_id in ids[one]:
                for column, value in zip(found, (names[start + query], vec_id, score)):
                    column.append(value)
    return pa.table({"digest": pa.array(found[0], pa.string()), "vec_id": pa.array(found[1], pa.int64()),
                     "score": pa.array(found[2], pa.float64())})


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 5, recall: float = 0.97, sample_rows: int = 20_000) -> DataFrame:
    """The k vectors of largest cosine to every query, nearest first.

    Both tables hold vec_id and embedding (an array of numbers); a vector is no neighbour of the
    query with its own vec_id. `recall` is the share of true neighbours that the search aims
    for. The forest is fitted to about `sample_rows` vectors.

    Returns (query_id, rank from 1, vec_id, score), fewer than k rows only where there are fewer
    other vectors. Ties go to the smaller vec_id. Vectors take no part if they are null, empty or
    zero, hold a null or a non-finite number, or have another length than most. Rows that share a
    vec_id must be equal.
    """
    spark, result = vectors.sparkSession, "query_id long, rank int, vec_id long, score double"
    usable = _usable(vectors)
    common = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if common is None:
        return spark.createDataFrame([], result)
    usable, asked = (t.where(F.size("vector") == common["size"]) for t in (usable, _usable(queries)))
    # Of equal vectors, only those with the k + 1 smallest ids can be among the k nearest.
    place = F.dense_rank().over(Window.partitionBy("digest").orderBy("vec_id"))
    classes = settle(usable.withColumn("place", place).where(F.col("place") <= k + 1).groupBy("digest")
                     .agg(F.collect_set("vec_id").alias("ids"), F.first("vector").alias("vector")), "vectors")
    rows = classes.count()
    chosen = F.pmod(F.xxhash64("digest"), F.lit(1 << 30)) < int(min(1.0, sample_rows / rows) * (1 << 30))
    sample = classes.where(chosen).select("vector").limit(2 * sample_rows).toArrow()
    if not len(sample):
        sample = classes.select("vector").limit(1).toArrow()
    forest = grow_forest(unit(_matrix(sample["vector"].combine_chunks())), rows)
    width = 1 << forest.depth

    def leaf_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = forest.leaves(unit(_matrix(batch.column(0)))) + width * np.arange(TREES)
            numbers, counts = np.unique(found, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(counts)], ["leaf", "rows"])

    # TREES * width numbers. Large leaves are dealt to several tasks.
    sizes = classes.select("vector").mapInArrow(leaf_numbers, "leaf long, rows long").groupBy("leaf").agg(F.sum("rows").alias("rows"))
    blocks = np.ones(TREES * width, np.int64)
    for leaf, held in sizes.collect():
        blocks[leaf] = -(-held // BLOCK_ROWS)
    first = np.cumsum(blocks) - blocks  # the number of each leaf's first block

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = forest.leaves(unit(_matrix(batch.column(2)))) + width * np.arange(TREES)
            dealt = np.array([ids[0].as_py() for ids in batch.column(1)])[:, None] % blocks[found]
            yield _keyed(batch, np.repeat(np.arange(len(batch)), TREES), (first[found] + dealt).ravel())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = unit(_matrix(batch.column(1)))
            for start in range(0, len(units), 256):
                part = units[start:start + 256]
                near = part @ forest.sample.T
                near[near > 1 - 1e-9] = 0  # the query itself
                near = np.partition(near, max(0, near.shape[1] - k), axis=1)[:, max(0, near.shape[1] - k)]
                places, keys = [], []
                for i, (query, similarity) in enumerate(zip(part, near), start):
                    for tree, leaf in forest.search(query, similarity, recall):
                        leaf += tree * width
                        keys.extend(range(first[leaf], first[leaf] + blocks[leaf]))
                    places.extend([i] * (len(keys) - len(places)))
                yield _keyed(batch, np.array(places, np.int64), np.array(keys, np.int64))

    held = classes.select("digest", "ids", "vector").mapInArrow(index, "key long, digest string, ids array<long>, vector array<double>")
    sought = (asked.groupBy("digest").agg(F.first("vector").alias("vector"))
              .mapInArrow(search, "key long, digest string, vector array<double>"))
    pairs = sought.groupBy("key").cogroup(held.groupBy("key")).applyInArrow(
        lambda one, other: _rank(one, other, k + 1), "digest string, vec_id long, score double")
    best = F.row_number().over(Window.partitionBy("digest").orderBy(F.desc("score"), "vec_id"))
    lists = (pairs.dropDuplicates(["digest", "vec_id"]).withColumn("place", best).where(F.col("place") <= k + 1)
             .groupBy("digest").agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("found")))
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return (asked.select(F.col("vec_id").alias("query_id"), "digest").distinct().join(lists, "digest")
            .select("query_id", F.posexplode(others).alias("rank", "one"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "one.vec_id", "one.score"))
