"""Language identification with error-correcting output codes.

Every language has a codeword of bits. One binary classifier per bit, over
hashed character n-grams, tells on which side of a split of the languages a
text lies. The nearest codeword wins, where each bit's disagreement counts as a
logistic loss weighted by how reliable its classifier was on the sample; a
single wrong bit does not change the answer. If the runner-up is almost as
near, the text is flagged as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.llm.learning import bounded_sample

BINS_LOG2 = 12
UNKNOWN = "und"
LETTERS = np.array([c | 32 if chr(c).isalpha() else 32 for c in range(128)], np.uint32)
MULTIPLIERS = np.array([2654435761, 2246822519, 3266489917], np.uint32)


def ngram_features(text: str) -> np.ndarray:
    """Share of each hashed 1- to 3-gram of characters in the whole text, as a unit vector.

    ASCII letters lose their case; other ASCII characters count as a blank.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(codes < 128, LETTERS[np.minimum(codes, 127)], codes)
    counts = np.zeros(1 << BINS_LOG2, np.float32)
    shift = np.uint32(32 - BINS_LOG2)
    with np.errstate(over="ignore"):
        hashed = codes * MULTIPLIERS[0]
        for n in range(3):
            if n:
                hashed = (hashed[:-1] ^ (hashed[:-1] >> np.uint32(15))) * MULTIPLIERS[n] + codes[n:] * MULTIPLIERS[0]
            if len(hashed):
                counts += np.bincount(hashed >> shift, minlength=1 << BINS_LOG2)
    counts = np.sqrt(counts)
    return counts / max(float(np.linalg.norm(counts)), 1e-9)


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """A row of +1 and -1 for each of ``n`` languages.

    Columns are distinct splits of the languages into two sides: all of them
    for few languages, otherwise random ones, ten for each doubling of ``n``.
    """
    if n < 2:
        return np.ones((n, 0))
    if n <= 6:
        splits = [[1 if i == 0 or (s >> (i - 1)) & 1 else -1 for i in range(n)] for s in range((1 << (n - 1)) - 1)]
        return np.array(splits).T
    rng = np.random.default_rng(seed)
    columns: dict[tuple, None] = {}
    while len(columns) < 10 * int(np.ceil(np.log2(n))):
        split = np.ones(n, int)
        split[rng.permutation(n)[:n // 2]] = -1
        columns[tuple(split * split[0])] = None
    return np.array(list(columns)).T


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray
    least_gap: float = 0.2

    def identify(self, text: str | None) -> tuple[str, float, bool]:
        """The language, a score from 0 to 1, and whether another is almost as near."""
        if not text or not any(map(str.isalpha, text)) or not self.languages:
            return UNKNOWN, 0.0, False
        if len(self.languages) == 1:
            return self.languages[0], 1.0, False
        margins = ngram_features(text) @ self.weights[:-1] + self.weights[-1]
        losses = (np.logaddexp(0, -self.code * margins) * self.reliability).sum(axis=1)
        chance = np.exp(losses.min() - losses)
        chance /= chance.sum()
        order = np.argsort(-chance, kind="stable")
        return self.languages[order[0]], float(chance[order[0]]), bool(chance[order[0]] - chance[order[1]] < self.least_gap)


def fit_bits(x: np.ndarray, bits: np.ndarray, steps: int = 150, rate: float = 8.0, ridge: float = 1e-4) -> np.ndarray:
    """Logistic regressions for all bits at once, by accelerated gradient descent (bias last)."""
    x = np.column_stack([x, np.ones(len(x), np.float32)])
    w = ahead = np.zeros((x.shape[1], bits.shape[1]), np.float32)
    for step in range(steps):
        slope = x.T @ (-bits / (1 + np.exp(np.clip(bits * (x @ ahead), -40, 40)))) / len(x) + ridge * ahead
        following = ahead - rate * slope.astype(np.float32)
        ahead = following + step / (step + 3) * (following - w)
        w = following
    return w


def train_language(docs: DataFrame, held: Column, text: str = "text", language: str = "lang", doc_id: str = "doc_id",
                   per_language: int = 500, max_chars: int = 20_000) -> LanguageModel:
    """Learn from about ``per_language`` texts of each language that are not held out, of up to ``max_chars`` characters."""
    known = docs.where(~held & F.col(language).isNotNull() & (F.length(text) <= max_chars) & F.col(text).rlike("\\p{L}"))
    sample = (bounded_sample(known.select(doc_id, text, language), language, doc_id, per_language)
              .orderBy(F.xxhash64(text), language).toPandas())
    languages = sorted(sample[language].unique())
    code = codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(languages, code, np.zeros((1, 0)), np.zeros(0))
    x = np.stack([ngram_features(t) for t in sample[text]])
    bits = code[np.searchsorted(languages, sample[language])].astype(np.float32)
    weights = fit_bits(x, bits)
    right = ((x @ weights[:-1] + weights[-1]) * bits > 0).mean(axis=0)
    return LanguageModel(languages, code, weights, np.maximum(2 * right - 1, 0.05))


def language_of(model: LanguageModel, text: Column) -> Column:
    """``lang_pred``, ``score`` and ``ambiguous`` of each whole text.

    Null texts and texts without any letter are ``und`` with score 0.
    """

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.identify(t) for t in texts], columns=["lang_pred", "score", "ambiguous"])

    return identify(text)
