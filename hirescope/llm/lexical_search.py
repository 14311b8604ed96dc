"""Ranked search for texts by their words, exact to the last place.

Documents are read once into packs of posting lists. In a pack, the lists of a
query's rare words are summed up first, term at a time. The sums then act as
one more list with known bounds, next to the long lists of common words, and
documents are gone through in order: a window of documents whose bounds add up
to less than the lowest score still wanted is skipped, and so is every single
document in it that cannot get there.

Queries come in blocks, so that neither the driver nor a worker holds more than
one block's words.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from hirescope.llm.storage import written
from hirescope.llm.text import plain_words

# A pack ends with either number.
PACK_DOCS = 4096
PACK_POSTINGS = 500_000
WINDOW_DOCS = 64
# Lists that hold at least one of this many documents of a pack are long.
LONG_LIST = 8

PACKS = ("doc_id array<long>, size array<long>, term array<int>, df array<int>, doc array<int>, tf array<int>, "
         "filled long, terms long")
FOUND = "item_id long, doc_id long, score long"


def posting_lists(docs: DataFrame, vocabulary: dict[bytes, int], text: str, doc_id: str) -> DataFrame:
    """Packs of documents with the posting lists of the words in ``vocabulary``.

    A pack holds ids and sizes of its documents, the words found with their
    document counts, and the lists (document's place in the pack, occurrences)
    one after the other.
    """
    def packed(ids: list, sizes: list, found: list) -> pd.DataFrame:
        held = np.repeat(np.arange(len(ids)), [len(terms) for terms, _ in found])
        terms, counts = (np.concatenate([f[i] for f in found]) for i in (0, 1))
        order = np.argsort(terms, kind="stable")
        names, df = np.unique(terms, return_counts=True)
        return pd.DataFrame([{
            "doc_id": ids, "size": sizes, "term": names, "df": df, "doc": held[order], "tf": counts[order],
            "filled": sum(n > 0 for n in sizes), "terms": sum(sizes)}])

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, sizes, found, postings = [], [], [], 0
        for batch in batches:
            for key, content in zip(batch["doc_id"].tolist(), batch["text"], strict=True):
                words = plain_words(content)
                numbers = np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int64, len(words))
                ids.append(None if pd.isna(key) else int(key))
                sizes.append(len(words))
                found.append(np.unique(numbers[numbers >= 0], return_counts=True))
                postings += len(found[-1][0])
                if len(ids) == PACK_DOCS or postings >= PACK_POSTINGS:
                    yield packed(ids, sizes, found)
                    ids, sizes, found, postings = [], [], [], 0
        if ids:
            yield packed(ids, sizes, found)

    narrow = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    return written(narrow.mapInPandas(pack, PACKS), "posting-lists")


class Best:
    """The ``k`` highest scores so far; of equal ones, those of the smallest ids."""

    def __init__(self, k: int):
        self.k = k
        self.scores = self.ids = np.empty(0, np.int64)
        self.least = 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        high = scores >= self.least
        if high.any():
            scores, ids = np.append(self.scores, scores[high]), np.append(self.ids, ids[high])
            first = np.lexsort([ids, -scores])[:self.k]
            self.scores, self.ids = scores[first], ids[first]
            if len(first) == self.k:
                self.least = int(self.scores[-1])


class Pack:
    """Scored posting lists of one pack: short ones as they are, long ones spread over all documents."""

    def __init__(self, pack, weights: np.ndarray, documents: int, terms: int):
        self.ids = np.array([-1 if i is None or i != i else i for i in pack.doc_id], np.int64)
        n = len(self.ids)
        room = 100 - 90 + 90 * np.asarray(pack.size, np.int64) * documents // terms
        names, df, doc, tf = (np.asarray(c, np.int64) for c in (pack.term, pack.df, pack.doc, pack.tf))
        scores = np.repeat(weights[names], df) * (10 ** 9 * tf // (1000 * tf + 8 * room[doc]))
        ends = np.cumsum(df)
        long = df * LONG_LIST >= n
        self.padded = -(-n // WINDOW_DOCS) * WINDOW_DOCS
        self.spread = np.zeros((long.sum(), self.padded), np.int64)
        self.short, self.long = {}, {}
        for name, is_long, start, end in zip(names.tolist(), long.tolist(), (ends - df).tolist(), ends.tolist(), strict=True):
            if is_long:
                self.long[name] = len(self.long)
                self.spread[self.long[name], doc[start:end]] = scores[start:end]
            else:
                self.short[name] = doc[start:end], scores[start:end]
        self.tops = self.spread.reshape(len(self.spread), self.padded // WINDOW_DOCS, WINDOW_DOCS).max(axis=2)

    def search(self, terms: list[int], best: Best) -> None:
        """Add this pack's documents to the best ones for a query."""
        summed = np.zeros(self.padded, np.int64)
        for term in terms:
            if term in self.short:
                docs, scores = self.short[term]
                summed[docs] += scores
        long = [self.long[t] for t in terms if t in self.long]
        left = self.tops[long].sum(axis=0)
        bounds = summed.reshape(-1, WINDOW_DOCS).max(axis=1) + left
        for window in np.flatnonzero(bounds >= best.least).tolist():
            if bounds[window] < best.least:
                continue
            start = window * WINDOW_DOCS
            own = summed[start:start + WINDOW_DOCS]
            docs = start + np.flatnonzero(own + left[window] >= best.least)
            scores = summed[docs] + self.spread[np.ix_(long, docs)].sum(axis=0)
            hit = scores > 0
            best.add(scores[hit], self.ids[docs[hit]])


def _query_blocks(items: DataFrame, text: str, item_id: str, block_chars: int) -> Iterator[dict[int | None, set[bytes]]]:
    """Words of each item, for about ``block_chars`` characters of items at a time."""
    chars = items.agg(F.sum(F.length(text))).first()[0] or 0
    blocks = max(1, math.ceil(chars / block_chars))
    for number in range(blocks):
        words = defaultdict(set)
        own = items.where(F.pmod(F.xxhash64(item_id), F.lit(blocks)) == number)
        for row in own.select(item_id, text).toLocalIterator():
            words[row[0]].update(plain_words(row[1]))
        yield words


def _search_block(docs: DataFrame, queries: dict[int | None, set[bytes]], k: int, text: str, doc_id: str) -> DataFrame:
    vocabulary = {word: i for i, word in enumerate(sorted(set().union(*queries.values())))}
    packs = posting_lists(docs, vocabulary, text, doc_id)
    documents, terms = (n or 0 for n in packs.agg(F.sum("filled"), F.sum("terms")).first())
    weights = np.zeros(len(vocabulary), np.int64)
    counted = packs.select(F.explode(F.arrays_zip("term", "df")).alias("t")).groupBy("t.term").agg(F.sum("t.df"))
    for term, df in counted.toLocalIterator():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
    wanted = [(item, [vocabulary[w] for w in words]) for item, words in queries.items()]

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [Best(k) for _ in wanted]
        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.terms:
                    pack = Pack(row, weights, documents, terms)
                    for own, (_, names) in zip(best, wanted, strict=True):
                        pack.search(names, own)
        for own, (item, _) in zip(best, wanted, strict=True):
            if len(own.ids):
                yield pd.DataFrame({"item_id": pd.array([item] * len(own.ids), "Int64"), "doc_id": own.ids,
                                    "score": own.scores})

    return packs.mapInPandas(find, FOUND)


def search(docs: DataFrame, items: DataFrame, k: int = 10, text: str = "text", doc_id: str = "doc_id",
           item_text: str = "text", item_id: str = "item_id", block_chars: int = 4_000_000) -> DataFrame:
    """The ``k`` best documents for every item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    A word weighs more the fewer documents hold it; its occurrences count less
    and less, and less in long documents. Each of an item's words counts once.
    Only scores above 0 are listed, equal ones by ascending ``doc_id``.

    Null and empty texts hold no words and neither find nor are found. Texts
    of items that share an id are one item, and so are those without an id.
    Repeated documents are ranked each. Without documents or items there are no
    rows. Documents need ids of their own, from 0 on; those without get -1.
    """
    found = reduce(DataFrame.unionByName, [_search_block(docs, queries, k, text, doc_id)
                                           for queries in _query_blocks(items, item_text, item_id, block_chars)])
    order = W.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")
