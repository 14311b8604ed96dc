"""Ranked search against scores computed pair by pair, on small texts made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from hirescope.llm import lexical_search

SCHEMA = "doc_id long, text string, score string, rank string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def plainly(docs, items, k):
    held = [(i, Counter(words(t))) for i, t, *_ in docs]
    sizes = [sum(c.values()) for _, c in held]
    documents, terms = sum(n > 0 for n in sizes), sum(sizes)
    holders = Counter(w for _, c in held for w in c)
    ranked = []
    for item, text in items:
        scores = []
        for (doc_id, counts), n in zip(held, sizes, strict=True):
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holders[w] + 1)))
                        * (10 ** 9 * counts[w] // (1000 * counts[w] + 8 * (10 + 90 * n * documents // terms)))
                        for w in set(words(text)) if counts[w])
            scores.append((-score, doc_id))
        ranked += [(item, r + 1, d, -s) for r, (s, d) in enumerate(sorted(x for x in scores if x[0] < 0)[:k])]
    return sorted(ranked)


def found(spark, docs, items, **settings):
    items = spark.createDataFrame(items, "item_id long, text string")
    rows = lexical_search.search(spark.createDataFrame(docs, SCHEMA), items, **settings).collect()
    return sorted(tuple(r) for r in rows)


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(400)]
    weights = [1 / (i + 1) for i in range(400)]
    texts = [" ".join(rng.choices(vocabulary, weights, k=rng.randrange(1, 90))) for _ in range(700)]
    texts += [None, "", "...", "Straße W1 w1 w2 STRASSE", texts[3], texts[3], " ".join(rng.choices(vocabulary, k=30_000))]
    return [(i, t, "a", "b") for i, t in enumerate(texts)]


ITEMS = [(1, "w1 w2 w399"), (2, "W350, w351; w352 w1 w1"), (3, None), (4, ""), (5, "nowhere"), (6, "straße w7"),
         (7, " ".join(f"w{i}" for i in range(0, 400, 7)))]


@pytest.mark.parametrize("pack_docs,k", [(4096, 10), (100, 3), (7, 40)])
def test_ranks_equal_scores_of_all_pairs(spark, docs, monkeypatch, pack_docs, k):
    monkeypatch.setattr(lexical_search, "PACK_DOCS", pack_docs)
    assert found(spark, docs, ITEMS, k=k) == plainly(docs, ITEMS, k)


def test_blocks_of_items_give_the_same_ranks(spark, docs):
    assert found(spark, docs, ITEMS, block_chars=60) == plainly(docs, ITEMS, 10)


def test_shared_and_missing_ids(spark):
    docs = [(0, "red apple", "a", "b"), (1, "green pear", "a", "b"), (2, "blue plum", "a", "b"), (2, "blue plum", "a", "b")]
    got = found(spark, docs, [(1, "apple"), (1, "pear"), (1, "apple")])
    assert [(r[0], r[1], r[2]) for r in got] == [(1, 1, 0), (1, 2, 1)]
    assert [r[1:3] for r in found(spark, docs, [(None, "plum")])] == [(1, 2), (2, 2)]


def test_no_documents_or_items(spark, docs):
    assert found(spark, [], ITEMS) == []
    assert found(spark, docs[:5], []) == []
