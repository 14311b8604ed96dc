"""Toxic passages by maximum-scoring segment search.

Every word has a log-odds weight: how much likelier it is in toxic than in
other text, smoothed by a Dirichlet prior that follows the overall word counts.
Only weights that stand out from chance are kept; all other words cost a small
amount. One scan over a text finds every maximal segment, that is, every
passage that no extension or cut makes score higher.

A long text reaches a given score by chance more easily than a short one. The
extreme-value distribution of segment scores turns a score and a text length
into a chance of occurrence, and the least likely passages decide about the
document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.llm.learning import fit_logistic, labelled_texts, sigmoid
from hirescope.llm.text import plain_words

# What a word without a weight of its own takes from a passage's score.
STEP = 0.15


def maximal_segments(scores: dict[int, float]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (first, past the last, score).

    ``scores`` holds positions that gain, in order; every other position costs
    ``STEP``. Candidates are kept with the running sums at both ends, and each
    new gain merges the candidates it makes worth joining. Every candidate
    knows the nearest one before it that starts at a lower sum; following these
    links keeps the scan linear.
    """
    found: list[tuple[int, int, float, float, int]] = []  # first, end, sum before first, sum at end, lower one
    total, last = 0.0, 0
    for at, gain in scores.items():
        total -= STEP * (at - last)
        first, before = at, total
        total, last = total + gain, at + 1
        k = len(found) - 1
        while k >= 0:
            if found[k][2] >= before:
                k = found[k][4]
            elif found[k][3] < total:
                first, _, before, _, lower = found[k]
                del found[k:]
                k = lower
            else:
                break
        found.append((first, last, before, total, k))
    return [(a, b, after - before) for a, b, before, after, _ in found]


@dataclass
class ToxicityModel:
    weights: dict[bytes, float] = field(default_factory=dict)
    decay: float = 1.0
    scale: float = 0.1
    calibration: np.ndarray | None = None
    constant: float = 0.0

    def passages(self, text: str | None) -> tuple[int, list[tuple[int, int, float]]]:
        """The number of words, and the passages by words."""
        words = plain_words(text)
        known = {i: self.weights[w] for i, w in enumerate(words) if w in self.weights} \
            if not self.weights.keys().isdisjoint(words) else {}
        return len(words), maximal_segments(known)

    def evidence(self, n_words: int, passages: list[tuple[int, int, float]]) -> float:
        """Minus the log of the chance that clean text of this length holds such passages, summed over them."""
        chance = np.log(self.scale * max(n_words, 1))
        return float(sum(max(0.0, self.decay * s - chance) for _, _, s in passages))

    def inputs(self, texts) -> np.ndarray:
        rows = np.zeros((len(texts), 2))
        for i, text in enumerate(texts):
            n, found = self.passages(text)
            if found:
                rows[i] = np.log1p(self.evidence(n, found)), min(max(s for _, _, s in found), 10)
        return rows

    def scores(self, texts) -> np.ndarray:
        if self.calibration is None:
            return np.full(len(texts), self.constant)
        return sigmoid(self.inputs(texts) @ self.calibration[:-1] + self.calibration[-1])


def word_counts(sample: DataFrame) -> DataFrame:
    """How many texts of each class hold a word."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            by_word: Counter = Counter()
            for text, label in zip(batch["text"], batch["label"], strict=True):
                by_word.update((w, label) for w in set(plain_words(text)))
            yield pd.DataFrame([(w, n if y else 0, 0 if y else n) for (w, y), n in by_word.items()],
                               columns=["word", "toxic", "clean"])

    return (sample.mapInPandas(count, "word binary, toxic long, clean long")
            .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def train_toxicity(docs: DataFrame, labels: DataFrame, held: Column, label: str = "toxic", per_class: int = 3000,
                   max_chars: int = 20_000, prior: float = 500.0, least_z: float = 4.0,
                   least_weight: float = 1.5, max_words: int = 50_000) -> ToxicityModel:
    """Fit weights, extreme-value parameters and calibration.

    Learns from at most about ``per_class`` texts a class, of up to
    ``max_chars`` characters, and keeps the ``max_words`` most telling words among
    those at least ``exp(least_weight)`` times likelier in toxic text.
    ``prior`` is the weight of the prior in texts, at most the size of the
    smaller class. If a class has no texts, or no word tells them apart, no
    passage is toxic and every score is 0.
    """
    sample = labelled_texts(docs, labels, label, held, per_class, max_chars)
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel()
    prior = min(prior, toxic, clean)
    both = F.col("toxic") + F.col("clean")
    expected = both * prior / (toxic + clean)

    def odds(count: str, size: int) -> Column:
        return (F.col(count) + expected) / (size + prior - F.col(count) - expected + 1)

    counted = (word_counts(sample).where(both >= 5)
               .withColumn("weight", F.log(odds("toxic", toxic) / odds("clean", clean)))
               .withColumn("z", F.col("weight") / F.sqrt(1 / (F.col("toxic") + expected) + 1 / (F.col("clean") + expected)))
               .where((F.col("z") >= least_z) & (F.col("weight") >= least_weight)).orderBy(F.desc("z"), "word").limit(max_words).collect())
    model = ToxicityModel({bytes(r["word"]): r["weight"] for r in counted})
    if not model.weights:
        return model
    texts = sample.orderBy(F.xxhash64("text")).toPandas()
    y = texts["label"].to_numpy(dtype=float)
    _fit_chance(model, texts["text"][y == 0])
    model.calibration = fit_logistic(model.inputs(list(texts["text"])), y, ridge=0.1)
    return model


def _fit_chance(model: ToxicityModel, clean: pd.Series) -> None:
    """Extreme-value parameters from clean texts.

    Segments above a score s are taken to occur ``scale * n * exp(-decay * s)``
    times in n words: the mean excess gives the decay, the count the scale.
    """
    words, scores = 0, []
    for text in clean:
        n, found = model.passages(text)
        words += n
        scores += [s for _, _, s in found]
    if scores:
        least = min(scores)
        model.decay = min(2.0, 1 / max(np.mean(scores) - least, 0.5))
        model.scale = max(len(scores) / max(words, 1) * np.exp(model.decay * least), 1e-6)
    else:
        model.scale = 1 / max(words, 1)


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """Score from 0 to 1 and toxic passages (first word, word after the last, score) of each whole text.

    Null and empty texts have no passages.
    """

    @F.pandas_udf("score double, passages array<struct<first:long, past:long, score:double>>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        found = [[{"first": a, "past": b, "score": s} for a, b, s in model.passages(t)[1]] for t in texts]
        return pd.DataFrame({"score": model.scores(texts), "passages": found})

    return scan(text)
