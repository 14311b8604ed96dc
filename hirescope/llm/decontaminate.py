"""Benchmark decontamination with one FM-index per training shard.

Test items are cut into windows of ten words. A shard of training documents is
indexed once, and backward search finds how often each window occurs in it,
whatever the shard's size; sampled suffix positions tell where. Overlapping
places are merged into spans, which can be removed from the text.

Words that no window holds can't be part of an occurrence, so only runs of
window words as long as the shortest window enter the index, with a separator
between them. Nothing that could match is left out.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.llm.storage import written
from hirescope.llm.text import PLAIN_BYTES, plain_words, utf8

WINDOW = 10
SAMPLE_EVERY = 8


class WaveletMatrix:
    """Counts of a symbol before a position, for many symbols and positions at once."""

    def __init__(self, symbols: np.ndarray, size: int):
        self.bits = list(range(max(1, int(size - 1).bit_length()) - 1, -1, -1))
        self.ones, self.zeros = [], []
        for bit in self.bits:
            high = (symbols >> bit & 1).astype(bool)
            self.ones.append(np.concatenate([[0], np.cumsum(high)]).astype(np.int32))
            self.zeros.append(len(symbols) - int(self.ones[-1][-1]))
            symbols = np.concatenate([symbols[~high], symbols[high]])

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        start = np.zeros_like(position)
        for bit, ones, zeros in zip(self.bits, self.ones, self.zeros, strict=True):
            high = (symbol >> bit & 1).astype(bool)
            position = np.where(high, zeros + ones[position], position - ones[position])
            start = np.where(high, zeros + ones[start], start - ones[start])
        return position - start


class FMIndex:
    """Index over runs of word numbers (from 1); 0 separates runs and ends the text."""

    def __init__(self, text: np.ndarray, size: int):
        n = len(text)
        breaks = text == 0
        # Every separator sorts as a symbol of its own, so no comparison passes the end of a run.
        order_of = np.where(breaks, np.cumsum(breaks) - 1, text.astype(np.int64) + int(breaks.sum()))
        suffixes = np.argsort(order_of, kind="stable")
        ranks, width = self._ranked(order_of, suffixes), 1
        while ranks.max() < n - 1:
            follow = np.zeros(n, np.int64)
            follow[:-width] = ranks[width:] + 1
            keys = ranks * (n + 1) + follow
            suffixes = np.argsort(keys, kind="stable")
            ranks, width = self._ranked(keys, suffixes), 2 * width
        before = text[suffixes - 1]
        self.last = before
        self.tree = WaveletMatrix(before.astype(np.int64), size)
        counts = np.bincount(text, minlength=size)
        self.first = np.concatenate([[0], np.cumsum(counts)[:-1]])
        # Kept positions: every eighth, and the start of each run, where a walk to the left ends.
        self.sampled = (suffixes % SAMPLE_EVERY == 0) | (before == 0)
        self.sample_of = np.cumsum(self.sampled) - 1
        self.samples = suffixes[self.sampled]

    @staticmethod
    def _ranked(keys: np.ndarray, order: np.ndarray) -> np.ndarray:
        ordered = keys[order]
        ranks = np.empty(len(keys), np.int64)
        ranks[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        return ranks

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row of ``phrases`` and place of every occurrence of phrases of one length."""
        alive = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last), np.int64)
        for column in range(phrases.shape[1] - 1, -1, -1):
            symbol = phrases[alive, column].astype(np.int64)
            low = self.first[symbol] + self.tree.rank(symbol, low)
            high = self.first[symbol] + self.tree.rank(symbol, high)
            found = low < high
            alive, low, high = alive[found], low[found], high[found]
        counts = high - low
        rows = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return np.repeat(alive, counts), self._locate(rows)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        rows, places = rows.copy(), np.zeros(len(rows), np.int64)
        open_ = np.arange(len(rows))
        steps = 0
        while len(open_):
            done = self.sampled[rows[open_]]
            places[open_[done]] = self.samples[self.sample_of[rows[open_[done]]]] + steps
            open_ = open_[~done]
            symbol = self.last[rows[open_]].astype(np.int64)
            rows[open_] = self.first[symbol] + self.tree.rank(symbol, rows[open_])
            steps += 1
        return places


def merged(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Overlapping or touching intervals as one."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    first = np.concatenate([[True], starts[1:] > reach[:-1]])
    last = np.concatenate([first[1:], [True]])
    return list(zip(starts[first].tolist(), reach[last].tolist(), strict=True))


class TestPhrases:
    """All windows of a set of test items, by length, with the items that hold each."""

    __test__ = False

    def __init__(self, items: Iterator[tuple[int | None, str | None]], shard_words: int = 250_000):
        self.shard_words = shard_words
        self.vocabulary: dict[bytes, int] = {}
        holders: dict[tuple, set] = defaultdict(set)
        for item, text in items:
            words = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in plain_words(text)]
            for at in range(max(1, len(words) - WINDOW + 1) if words else 0):
                holders[tuple(words[at:at + WINDOW])].add(item)
        by_length = defaultdict(list)
        for window in holders:
            by_length[len(window)].append(window)
        self.windows = {n: np.array(own, np.int32) for n, own in by_length.items()}
        self.items = {n: [sorted(i for i in holders[w] if i is not None) for w in own] for n, own in by_length.items()}
        self.shortest = min(by_length, default=0)

    def _runs(self, words: list[bytes]) -> list[tuple[int, np.ndarray]]:
        """Start and word numbers of the runs that can hold a window."""
        if len(words) < self.shortest:
            return []
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int32, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate([[0], ids > 0, [0]])))
        starts, ends = edges[::2], edges[1::2]
        long = ends - starts >= self.shortest
        return [(s, ids[s:e]) for s, e in zip(starts[long].tolist(), ends[long].tolist(), strict=True)]

    def find(self, texts) -> list[tuple[int, list[tuple[int, int]], list[int]]]:
        """For each text its number of words, merged spans of words, and the items found."""
        found: list = []
        shard: list[tuple[int, int, np.ndarray]] = []
        held = 0
        for number, text in enumerate(texts):
            words = plain_words(text)
            found.append((len(words), [], []))
            if self.shortest:
                for start, ids in self._runs(words):
                    shard.append((number, start, ids))
                    held += len(ids) + 1
            if held >= self.shard_words:
                self._search(shard, found)
                shard, held = [], 0
        if shard:
            self._search(shard, found)
        return found

    def _search(self, shard: list[tuple[int, int, np.ndarray]], found: list) -> None:
        lengths = np.array([len(ids) + 1 for _, _, ids in shard])
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        text = np.zeros(offsets[-1], np.int32)
        for at, (_, _, ids) in zip(offsets, shard, strict=False):
            text[at:at + len(ids)] = ids
        index = FMIndex(text, len(self.vocabulary) + 1)
        owners, starts = np.array([s[0] for s in shard]), np.array([s[1] for s in shard])
        hits = []
        for length, windows in self.windows.items():
            which, places = index.search(windows)
            run = np.searchsorted(offsets, places, side="right") - 1
            first = places - offsets[run] + starts[run]
            hits.append((owners[run], first, first + length, which, np.full(len(which), length)))
        owner, first, past, which, length = map(np.concatenate, zip(*hits, strict=True))
        order = np.argsort(owner, kind="stable")
        bounds = np.flatnonzero(np.diff(owner[order], prepend=-1))
        for rows in np.split(order, bounds[1:]) if len(order) else []:
            own = {i for n, w in set(zip(length[rows].tolist(), which[rows].tolist(), strict=True)) for i in self.items[n][w]}
            found[owner[rows[0]]] = (found[owner[rows[0]]][0], merged(first[rows], past[rows]), sorted(own))

    def cleaned(self, texts: list[str | None]) -> list[str | None]:
        """The texts without their spans, searched again until nothing is found."""
        texts = list(texts)
        pending = list(range(len(texts)))
        while pending:
            spans = [s for _, s, _ in self.find([texts[i] for i in pending])]
            pending = [i for i, s in zip(pending, spans, strict=True) if s]
            for i, own in zip(pending, filter(None, spans), strict=True):
                texts[i] = without_spans(texts[i], own)
        return texts


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """Cut spans of words out of a text; what stands around them stays."""
    data = utf8(text)
    words = [m.span() for m in re.finditer(rb"[^ ]+", data.translate(PLAIN_BYTES))]
    kept, at = [], 0
    for first, past in spans:
        kept.append(data[at:words[first][0]])
        at = words[past - 1][1]
    return b"".join([*kept, data[at:]]).decode("utf-8", "surrogatepass")


# Characters of test items that are searched for at once.
BLOCK_CHARS = 4_000_000
SPANS = "array<struct<first:long, past:long>>"


def phrase_blocks(items: DataFrame, text: str = "text", item_id: str = "item_id",
                  block_chars: int = BLOCK_CHARS) -> tuple[int, Iterator[TestPhrases]]:
    """The test items in blocks of about ``block_chars`` characters: how many, and each block when it is asked for."""
    chars = items.agg(F.sum(F.length(text))).first()[0] or 0
    blocks = max(1, math.ceil(chars / block_chars))
    block = F.pmod(F.xxhash64(item_id, text), F.lit(blocks))

    def read(number: int) -> TestPhrases:
        return TestPhrases((r[0], r[1]) for r in items.where(block == number).select(item_id, text).toLocalIterator())

    return blocks, map(read, range(blocks))


def _finder(phrases: TestPhrases, text: Column) -> Column:
    @F.pandas_udf(f"n_words long, spans {SPANS}, items array<long>")
    def find(texts: pd.Series) -> pd.DataFrame:
        found = phrases.find(texts)
        return pd.DataFrame({"n_words": [n for n, _, _ in found],
                             "spans": [[{"first": a, "past": b} for a, b in s] for _, s, _ in found],
                             "items": [i for _, _, i in found]})

    return find(text)


def contamination(docs: DataFrame, items: DataFrame, keep: tuple[str, ...] = ("doc_id",), text: str = "text",
                  block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Words (``n_words``), merged ``spans`` of test words and found ``items`` of each whole text, beside ``keep``.

    A text without words, or null, has none of them; so has every text when
    there are no test items. Items without an id mark words but aren't listed.
    Rows stay apart even if they repeat. Many test items are searched for block
    by block, each in a Spark job that writes what it found, so neither the
    driver nor a worker holds more than one block.
    """
    blocks, phrases = phrase_blocks(items, block_chars=block_chars)
    kept = F.struct(*[F.col(c).alias(f"kept_{i}") for i, c in enumerate(keep)]).alias("kept")
    own = [F.col(f"kept.kept_{i}").alias(c) for i, c in enumerate(keep)]
    if blocks == 1:
        return docs.select(kept, _finder(next(phrases), F.col(text)).alias("found")).select(*own, "found.*")

    @F.pandas_udf(SPANS)
    def united(spans: pd.Series) -> pd.Series:
        return pd.Series([[{"first": a, "past": b} for a, b in merged(*np.array(
            [(x["first"], x["past"]) for x in own]).T)] if len(own) else [] for own in spans])

    rows = written(docs.select(kept, F.col(text).alias("text"), F.monotonically_increasing_id().alias("row")), "searched-texts")
    parts = None
    for block in phrases:
        found = rows.select("row", "kept", _finder(block, F.col("text")).alias("found")).select("row", "kept", "found.*")
        # The first part holds every row, the others those with something to add.
        if parts is None:
            parts = written(found, "passages")
        else:
            parts = parts.unionByName(written(found.where(F.size("spans") > 0), "passages"))
    together = parts.groupBy("row").agg(
        F.any_value("kept", True).alias("kept"), F.max("n_words").alias("n_words"),
        F.flatten(F.collect_list("spans")).alias("spans"), F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
    return together.select(*own, "n_words", united("spans").alias("spans"), "items")


def decontaminated(docs: DataFrame, items: DataFrame, text: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` without the passages that their texts share with test items; null texts stay null.

    The search is marked as not repeatable, so that a filter on the result
    reads it instead of searching every text a second time. With several blocks
    of test items, the texts are written after each.
    """
    blocks, phrases = phrase_blocks(items, block_chars=block_chars)
    for block in phrases:
        def remover(block: TestPhrases = block):
            @F.pandas_udf("string")
            def clean(texts: pd.Series) -> pd.Series:
                return pd.Series(block.cleaned(list(texts)), dtype="object")

            return clean

        docs = docs.withColumn(text, remover().asNondeterministic()(F.col(text)))
        if blocks > 1:
            docs = written(docs, "cleaned-texts")
    return docs
