"""Bounded samples of labelled documents for training, and a small logistic regression."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out() -> Column:
    """The fifth of all documents that never trains a model, told by doc_id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0


#: Of a longer text, a sample holds this many pieces of PIECE characters, from start to end.
PIECES, PIECE = 32, 2_000


def evenly_cut(text: Column) -> Column:
    """The text, or pieces that lie evenly over the whole of one longer than PIECES * PIECE."""
    starts = F.transform(F.sequence(F.lit(0), F.lit(PIECES - 1)), lambda i: F.substring(
        text, (1 + F.floor(i * (F.length(text) - PIECE) / (PIECES - 1))).cast("int"), F.lit(PIECE)))
    return F.when(F.length(text) <= PIECES * PIECE, text).otherwise(F.array_join(starts, " "))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> pd.DataFrame:
    """About `per_class` labelled texts of each class, outside the held-out fifth.

    The rows are those with the smallest hashes of their doc_id, so that runs agree. Returns
    all columns of `labels` and text, very long ones as `evenly_cut` leaves them. At most
    1.2 * per_class + 50 rows of a class are taken.
    """
    usable = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out()).dropDuplicates(["doc_id"])
    counts = {row[0]: row[1] for row in usable.groupBy(label).count().collect()}
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col(label) == value, min(1.0, per_class / n)).otherwise(share)
    chosen = usable.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) < share * (1 << 20))
    texts = docs.where("text is not null").select("doc_id", evenly_cut(F.col("text")).alias("text"))
    found = texts.join(F.broadcast(chosen), "doc_id")  # a few thousand rows by construction
    return found.limit(len(counts) * int(1.2 * per_class + 50)).toPandas().sort_values("doc_id", ignore_index=True)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0, steps: int = 25) -> np.ndarray:
    """Weights and, last, the intercept of a ridge logistic regression, by Newton's method."""
    x = np.column_stack([features, np.ones(len(features))]).astype(np.float64)
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ weights)
        curve = x.T @ (x * np.maximum(p * (1 - p), 1e-6)[:, None]) + np.diag(penalty)
        step = np.linalg.solve(curve, x.T @ (labels - p) - penalty * weights)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return weights
