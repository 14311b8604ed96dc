"""Token counts of whole documents, attributed to their sections.

A tokenizer gives other tokens for a section alone than for the document around
it, so each document is encoded once, whole. Byte-level tokens spell out the
text, so the running sum of their lengths gives every token's place, and one
merge of token ends with section ends counts the tokens of each section. A
token that crosses a boundary goes to the section with most of its bytes, the
earlier one if they are equal.
"""

import base64
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from hirescope.llm.text import utf8

# How text is split before merging; the vocabulary was made with it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space too long for the pattern's search. All but its last character is one piece, whatever follows.
LONG_SPACE = re.compile(
    r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}"
    r"(?:(?=[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000])|\Z)")


def section_tokens(lengths: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Tokens per section, from token lengths and the sections' end offsets, both in bytes."""
    ends = np.cumsum(lengths)
    # A token's middle lies in the section with most of its bytes; doubled to stay whole.
    middles = 2 * ends - lengths
    owners = np.searchsorted(2 * bounds, middles, side="left")
    return np.bincount(owners, minlength=len(bounds))


class TokenCounter:
    def __init__(self, ranks: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={})
        self.one_piece = tiktoken.Encoding("one_piece", pat_str=r"(?s:.+)", mergeable_ranks=self.ranks, special_tokens={})
        self.lengths = np.zeros(max(self.ranks.values()) + 1, np.int64)
        for token, rank in self.ranks.items():
            self.lengths[rank] = len(token)

    def encode(self, text: str) -> np.ndarray:
        """Tokens of a whole text."""
        parts, at = [], 0
        for space in LONG_SPACE.finditer(text):
            parts += [self.encoding.encode_ordinary(text[at:space.start()]), self.one_piece.encode_ordinary(space[0])]
            at = space.end()
        return np.concatenate([np.asarray(p, np.int64) for p in [*parts, self.encoding.encode_ordinary(text[at:])]])

    def count(self, text: str | None, separator: bytes = b"\n") -> np.ndarray:
        """Tokens of each section; a separator belongs to the section it ends."""
        data = utf8(text)
        if not data:
            return np.zeros(0, np.int64)
        tokens = self.encode(data.decode("utf-8", "replace"))
        cuts = np.flatnonzero(np.frombuffer(data, np.uint8) == separator[0]) + 1
        bounds = cuts if len(cuts) and cuts[-1] == len(data) else np.append(cuts, len(data))
        return section_tokens(self.lengths[tokens], bounds)


def tokens_by_section(text: Column, vocabulary: str) -> Column:
    """``n_tokens`` of each whole text and ``sections``, the tokens of each of its lines in order.

    ``vocabulary`` is the path of a byte-level rank file on the driver, which
    sends it to the workers. The sections add up to the whole. Null and empty
    texts have no tokens and no sections.
    """
    with open(vocabulary, "rb") as f:
        ranks = f.read()

    @F.pandas_udf("n_tokens long, sections array<long>")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = TokenCounter(ranks)
        for texts in batches:
            sections = [counter.count(t) for t in texts]
            yield pd.DataFrame({"n_tokens": [int(s.sum()) for s in sections], "sections": sections})

    return count(text)
