"""Words, letters and hashes of text, for Spark expressions and Python workers."""

from __future__ import annotations

import numpy as np

# Words between ASCII white space.
SPACED_WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
# Words of letters and digits; every character beyond ASCII counts as a letter.
PLAIN_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NOT_PLAIN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Byte table for the same words: A-Z in lower case, other ASCII but letters and digits as a blank.
PLAIN_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                    for b in range(256))


def utf8(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def plain_words(text: str | None) -> list[bytes]:
    """Lower-case words of letters and digits, as UTF-8."""
    return utf8(text).translate(PLAIN_BYTES).split()


def spaced_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space with A-Z in lower case, as UTF-8."""
    return utf8(text).lower().split()


class ShingleHasher:
    """64-bit hashes of all runs of ``width`` consecutive words of a text.

    A run's hash is a polynomial over its bytes, so it depends on the words
    alone and all runs come from one running sum. Texts with fewer words give
    one hash of the whole sequence, texts without words none.
    """

    BASE = 0x9E3779B97F4A7C15

    def __init__(self, width: int):
        self.width = width
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _reserve(self, size: int) -> None:
        if len(self.powers) < size:
            size = max(size, 1 << 16, 2 * len(self.powers))
            with np.errstate(over="ignore"):
                for name, base in (("powers", self.BASE), ("inverses", pow(self.BASE, -1, 1 << 64))):
                    steps = np.full(size, base, np.uint64)
                    steps[0] = 1
                    setattr(self, name, np.cumprod(steps, dtype=np.uint64))

    def all(self, text: str | None) -> np.ndarray:
        words = spaced_words(text)
        if not words:
            return np.empty(0, np.uint64)
        data = np.frombuffer(b" ".join(words), np.uint8)
        self._reserve(len(data) + 1)
        with np.errstate(over="ignore"):
            sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.powers[:len(data)], out=sums[1:])
            gaps = np.flatnonzero(data == 32)
            starts, ends = np.append(0, gaps + 1), np.append(gaps, len(data))
            k = min(self.width, len(words)) - 1
            starts, ends = starts[:len(starts) - k], ends[k:]
            return mixed_bits((sums[ends] - sums[starts]) * self.inverses[starts])

    def distinct(self, text: str | None) -> np.ndarray:
        return np.unique(self.all(text))


def mixed_bits(h: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all bits."""
    with np.errstate(over="ignore"):
        h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return h ^ (h >> np.uint64(31))
