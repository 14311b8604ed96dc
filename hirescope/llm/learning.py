"""Bounded training samples and small linear models."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 29


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(folds)) == fold, F.lit(False))


def bounded_sample(rows: DataFrame, label: str, key: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of every class, chosen by a hash of ``key``.

    Classes with fewer rows are taken whole. Only the number of rows in each
    class reaches the driver; rows without a label are left out.
    """
    rows = rows.where(F.col(label).isNotNull())
    sizes = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}
    place = F.pmod(F.xxhash64(F.lit(SEED), F.col(key)), F.lit(1_000_003)) / 1_000_003.0
    chosen = F.lit(False)
    for value, size in sizes.items():
        chosen = chosen | ((F.col(label) == F.lit(value)) & (place < per_class / size))
    return rows.where(chosen)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, held: Column, per_class: int,
                   max_chars: int, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """A bounded sample of (text, label 0 or 1) from rows that are not held out.

    Only documents of up to ``max_chars`` characters are learned from, so the
    sample has a size bound; the sampled ids are few enough to broadcast.
    """
    known = (labels.where(~held & F.col(label).isin(0, 1)).groupBy(doc_id).agg(F.max(label).alias("label")))
    ids = bounded_sample(known, "label", doc_id, per_class)
    short = docs.where(F.length(text) <= max_chars).select(doc_id, F.col(text).alias("text"))
    # A text that occurs often counts once.
    return short.join(F.broadcast(ids), doc_id).groupBy("text").agg(F.max("label").alias("label"))


def sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40, 40)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights (bias last) of a ridge-regularised logistic regression, by Newton's method.

    Both classes weigh the same, whatever their shares in the sample.
    """
    x = np.column_stack([x, np.ones(len(x))])
    share = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1)) * len(y)
    penalty = np.diag([ridge] * (x.shape[1] - 1) + [1e-6])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ w)
        slope = x.T @ (share * (p - y)) + penalty @ w
        bend = (x * (share * p * (1 - p) + 1e-9)[:, None]).T @ x + penalty
        step = np.linalg.solve(bend, slope)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w
