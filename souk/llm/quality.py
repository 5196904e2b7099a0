"""Text quality by compression.

Two zstandard dictionaries are built, one from good and one from bad texts. A text that
compresses better with the good one reads like good text. The difference of the two
compressed sizes, over the text's size, becomes a probability by logistic calibration on
labelled texts that built neither dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from souk.llm.samples import fit_logistic, held_out, labelled_sample, sigmoid

#: Dictionaries help at the start of a text, so it is compressed in pieces of this size.
PIECE, PIECES_PER_TEXT, DICTIONARY_SIZE, LEVEL = 2048, 4, 112 << 10, 3


def _pieces(text: str | None) -> list[bytes]:
    raw = (text or "").encode()
    return [raw[i:i + PIECE] for i in range(0, len(raw), PIECE)]


@dataclass
class QualityModel:
    """Dictionaries of good and bad text, and the calibration of their difference."""

    good: bytes
    bad: bytes
    slope: float = 1.0
    intercept: float = 0.0
    _compressors: list = field(default_factory=list, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_compressors": []}

    def difference(self, text: str | None) -> float:
        """How many bytes the good dictionary saves per byte of text, compared with the bad one."""
        if not self._compressors:
            for raw in (self.good, self.bad):
                dictionary = zstandard.ZstdCompressionDict(raw)
                dictionary.precompute_compress(level=LEVEL)
                self._compressors.append(zstandard.ZstdCompressor(
                    level=LEVEL, dict_data=dictionary, write_content_size=False, write_dict_id=False))
        pieces = _pieces(text)
        good, bad = (sum(len(c.compress(p)) for p in pieces) for c in self._compressors)
        return (bad - good) / max(1, sum(map(len, pieces)))

    def score(self, texts: list[str | None]) -> np.ndarray:
        return sigmoid(self.slope * np.array([self.difference(t) for t in texts]) + self.intercept)


def _spread(pieces: list[bytes]) -> list[bytes]:
    """At most PIECES_PER_TEXT pieces, from all over the text."""
    chosen = np.linspace(0, len(pieces) - 1, min(len(pieces), PIECES_PER_TEXT))
    return [pieces[i] for i in chosen.round().astype(int)]


def _dictionary(pieces: list[bytes]) -> bytes:
    """A trained dictionary, or the pieces themselves where they are too few to train one."""
    if len(pieces) < 100:
        return b"\n".join(pieces).ljust(8)
    return zstandard.train_dictionary(min(DICTIONARY_SIZE, sum(map(len, pieces)) // 4), pieces).as_bytes()


def train_quality(sample: pd.DataFrame) -> QualityModel:
    """Fit a model to rows (text, quality 0 or 1): two thirds build dictionaries, one calibrates.

    Without any labels every text scores 0.5.
    """
    builds = np.arange(len(sample)) % 3 > 0
    parts = [[p for t in sample.text[builds & (sample.quality == label)] for p in _spread(_pieces(t))] for label in (1, 0)]
    model = QualityModel(*map(_dictionary, parts))
    rest = sample[~builds]
    x = np.array([model.difference(t) for t in rest.text])
    scale = x.std() if len(x) > 1 and x.std() > 0 else 1.0
    slope, model.intercept = fit_logistic(x[:, None] / scale, rest.quality.to_numpy(float), ridge=0.1)
    model.slope = slope / scale
    return model


def score_quality(docs: DataFrame, labels: DataFrame, per_class: int = 2000, threshold: float = 0.3) -> DataFrame:
    """Score every whole text for quality, learning from labels (doc_id, quality 0 or 1).

    The model is fitted to at most about `per_class` texts of each class, never to the held-out
    fifth. Returns one row per input row: doc_id, held_out, score (0 to 1, higher is better)
    and predicted (1 from `threshold` on). Null and empty texts get the score of a text on
    which both dictionaries agree.
    """
    model = train_quality(labelled_sample(docs, labels.select("doc_id", "quality"), "quality", per_class))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(batch.column(2).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                ["doc_id", "held_out", "score", "predicted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", held_out().alias("held_out"), "text").mapInArrow(
        score, f"doc_id {kind}, held_out boolean, score double, predicted int")
