"""Quality scores from compression.

Two zstandard dictionaries are built, from texts labelled good and bad. A text
that resembles one side compresses better with that side's dictionary; the
difference of the two compressed sizes, normalised by their sum, is calibrated
to a probability. How far the text compresses at all is the second input of
the calibration, since text that repeats itself shrinks with either dictionary.

Whole texts are scored, in blocks of equal length, so that the dictionaries
weigh as much at the end of a long text as at its start.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.llm.learning import fit_logistic, labelled_texts, sigmoid
from hirescope.llm.text import utf8

BLOCK = 2048


@dataclass
class CompressionModel:
    """Dictionaries and calibration; without both classes, a constant score."""

    good: bytes
    bad: bytes
    weights: np.ndarray | None
    constant: float

    def _sides(self):
        return [zstandard.ZstdCompressor(level=3, write_content_size=False, dict_data=zstandard.ZstdCompressionDict(d))
                for d in (self.good, self.bad)]

    def features(self, texts) -> np.ndarray:
        good, bad = self._sides()
        rows = np.zeros((len(texts), 4))
        for i, text in enumerate(texts):
            data = utf8(text)
            if not data:
                continue
            a = b = 0
            for at in range(0, len(data), BLOCK):
                block = data[at:at + BLOCK]
                a += len(good.compress(block))
                b += len(bad.compress(block))
            difference, ratio = 10 * (b - a) / (a + b), (a + b) / (2 * len(data))
            rows[i] = difference, ratio, min(ratio, 0.3), 10 / (10 + len(data))
        return rows

    def scores(self, texts) -> np.ndarray:
        if self.weights is None:
            return np.full(len(texts), self.constant)
        return sigmoid(self.features(texts) @ self.weights[:-1] + self.weights[-1])


def train_quality(docs: DataFrame, labels: DataFrame, held: Column, label: str = "quality",
                  per_class: int = 1500, max_chars: int = 20_000, dictionary_bytes: int = 64 << 10) -> CompressionModel:
    """Fit the model on at most about ``per_class`` texts a class, of up to ``max_chars`` characters.

    Half of the sample builds the dictionaries, the other half calibrates the
    score; the only text of a class does both. If a class has no texts, every
    score is 0.5.
    """
    sample = labelled_texts(docs, labels, label, held, per_class, max_chars).orderBy(F.xxhash64("text")).toPandas()
    y = sample["label"].to_numpy(dtype=float)
    if not y.sum() or not (1 - y).sum():
        return CompressionModel(b"", b"", None, 0.5)
    builds, calibrates = np.zeros(len(y), bool), np.zeros(len(y), bool)
    for side in (0, 1):
        own = np.flatnonzero(y == side)
        builds[own[::2]] = True
        calibrates[own[1::2] if len(own) > 1 else own] = True

    def dictionary(side: int) -> bytes:
        own = [utf8(t) for t in sample["text"][builds & (y == side)]]
        blocks = [t[at:at + BLOCK] for t in own for at in range(0, len(t), BLOCK)]
        try:
            return zstandard.train_dictionary(min(dictionary_bytes, max(1024, sum(map(len, blocks)) // 8)), blocks).as_bytes()
        except zstandard.ZstdError:  # too few blocks to choose from: they are the dictionary
            return b"".join(blocks)[:dictionary_bytes]

    model = CompressionModel(dictionary(1), dictionary(0), None, 0.5)
    x = model.features(list(sample["text"][calibrates]))
    model.weights = fit_logistic(x, y[calibrates], ridge=0.1)
    return model


def quality_score(model: CompressionModel, text: Column) -> Column:
    """Score from 0 to 1 of each whole text; null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts), dtype="float64")

    return score(text)
