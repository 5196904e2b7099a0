"""Toxicity by a chain of linear classifiers.

The labelled categories are predicted one after the other. Each model sees the words of a
text and the probabilities of the categories before it. In training these probabilities come
from models that did not see the text (out-of-fold), as they will in use.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.batches import text_bytes, text_slices
from souk.llm.samples import fit_logistic, labelled_sample, sigmoid
from souk.llm.words import lower, piece_hashes, word_bounds, word_hashes

#: Features are whole words and their beginnings and endings of so many bytes.
BEGINNINGS, ENDINGS = (3, 4, 5, 6), (2, 3)
BITS, CHOSEN, FOLDS = 22, 300, 4
#: The features of so many bytes of text are held at a time; they take about 33 times as much.
SLICE_BYTES = 1 << 20


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) for every feature at every word, with repetitions."""
    raw, ends = text_bytes(texts)
    starts, stops, rows = word_bounds(raw, ends)
    lowered = lower(raw)
    found = [(rows, word_hashes(lowered, starts))]
    for sizes, edge in ((BEGINNINGS, lambda k, long: starts[long]), (ENDINGS, lambda k, long: stops[long] - k)):
        for k in sizes:
            long = stops - starts >= k
            found.append((rows[long], piece_hashes(lowered, edge(k, long), k) ^ np.uint64(k + 10 * (sizes is ENDINGS))))
    return np.concatenate([r for r, _ in found]), (np.concatenate([h for _, h in found]) >> np.uint64(64 - BITS)).astype(np.int32)


@dataclass
class ToxicityChain:
    """Per category the chosen features and the weights of these, earlier categories and intercept."""

    categories: list[str]
    chosen: np.ndarray
    weights: list[np.ndarray]

    def presence(self, texts: pa.Array) -> np.ndarray:
        """Which of the chosen features each text has."""
        place = np.full(1 << BITS, -1, np.int32)
        place[self.chosen] = np.arange(len(self.chosen))
        present = np.zeros((len(texts), len(self.chosen)), np.float32)
        for start, stop in text_slices(texts, SLICE_BYTES):
            rows, features = text_features(texts.slice(start, stop - start))
            known = place[features]
            present[rows[known >= 0] + start, known[known >= 0]] = 1
        return present

    def probabilities(self, present: np.ndarray) -> np.ndarray:
        """One column per category, each fed to the later ones."""
        out = np.zeros((len(present), 0))
        for weights in self.weights:
            out = np.column_stack([out, sigmoid(np.column_stack([present, out, np.ones(len(present))]) @ weights)])
        return out


def _telling_features(texts: pa.Array, labels: np.ndarray, count: int) -> np.ndarray:
    """The features whose share of texts differs most between the classes, by log odds and spread."""
    rates = np.zeros((2, 1 << BITS), np.float32)
    for start, stop in text_slices(texts, SLICE_BYTES):
        rows, features = text_features(texts.slice(start, stop - start))
        once = np.unique(rows.astype(np.int64) << BITS | features)
        for label in (0, 1):
            of = once[labels[(once >> BITS) + start] == label]
            rates[label] += np.bincount(of & ((1 << BITS) - 1), minlength=1 << BITS)
    n0, n1 = max(1, (labels == 0).sum()), max(1, (labels == 1).sum())
    seen = np.flatnonzero(rates.any(axis=0))
    p0, p1 = rates[0, seen] / n0, rates[1, seen] / n1
    spread = np.sqrt((p0 * (1 - p0) + 1 / n0) / n0 + (p1 * (1 - p1) + 1 / n1) / n1)
    return seen[np.argsort(-np.abs(p1 - p0) / spread, kind="stable")[:count]]


def train_chain(sample: pd.DataFrame, categories: list[str]) -> ToxicityChain:
    """Fit a chain to rows of text and one 0/1 column per category, in this order."""
    texts = pa.array(sample.text, pa.string())
    chosen = np.unique(np.concatenate([_telling_features(texts, sample[c].to_numpy(), CHOSEN) for c in categories]))
    chain = ToxicityChain(categories, chosen, [])
    present = chain.presence(texts)
    fold, earlier = np.arange(len(sample)) % FOLDS, np.zeros((len(sample), 0))
    for category in categories:
        x, y = np.column_stack([present, earlier]), sample[category].to_numpy(float)
        chain.weights.append(fit_logistic(x, y))
        unseen = np.zeros(len(sample))
        for k in range(FOLDS):
            w = fit_logistic(x[fold != k], y[fold != k])
            unseen[fold == k] = sigmoid(np.column_stack([x[fold == k], np.ones((fold == k).sum())]) @ w)
        earlier = np.column_stack([earlier, unseen])
    return chain


def score_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 2500, threshold: float = 0.5) -> DataFrame:
    """Score every whole text with a chain trained on labels (doc_id, quality, toxic).

    The labels name two categories, predicted in this order: junk (quality 0) and toxic. The
    chain is fitted to at most about `per_class` toxic and as many other texts. Returns the
    rows and columns of `docs` and a struct `toxicity` (junk double, toxic double, flagged
    boolean: toxic from `threshold` on). A null text counts as empty.
    """
    marks = labels.select("doc_id", "toxic", (1 - F.coalesce("quality", F.lit(1))).alias("junk"))
    chain = train_chain(labelled_sample(docs, marks, "toxic", per_class), ["junk", "toxic"])

    @F.pandas_udf("junk double, toxic double, flagged boolean")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in parts:
            junk, toxic = chain.probabilities(chain.presence(pa.array(texts, pa.string()))).T
            yield pd.DataFrame({"junk": junk, "toxic": toxic, "flagged": toxic >= threshold})

    return docs.withColumn("toxicity", score("text"))
