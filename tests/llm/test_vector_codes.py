"""Vector codes against plain clustering over all distances, on small vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirescope.llm import vector_codes

SCHEMA = "id long, v array<float>, row string, code string"


def plainly(vectors, parts, entries, rounds):
    """Codes, errors and codebooks with every distance computed."""
    whole = np.floor(np.array(vectors, float) * 256).astype(np.int64)
    cut = whole.reshape(len(whole), parts, -1).transpose(1, 0, 2)
    books = cut[:, :entries].copy()

    def nearest():
        gaps = ((cut[:, :, None] - books[:, None]) ** 2).sum(-1)
        return gaps.argmin(-1), gaps.min(-1)

    for _ in range(rounds):
        found, _ = nearest()
        for p in range(parts):
            for e in range(books.shape[1]):
                own = cut[p][found[p] == e]
                if len(own):
                    books[p, e] = own.sum(0) // len(own)
    found, gaps = nearest()
    return [bytes(c.tolist()) for c in found.T], gaps.sum(0).tolist(), books


@pytest.mark.parametrize("n,width,spread", [(900, 12, 0.2), (300, 4, 0.01), (5, 8, 1.0), (2000, 4, 300.0)])
def test_codes_equal_plain_clustering(spark, n, width, spread):
    rng = np.random.default_rng(n)
    vectors = (rng.normal(0, spread, (n, width)) + rng.integers(0, 3, (n, 1)) * spread * 3).astype(np.float32)
    vectors[n // 2:n // 2 + n // 4] = vectors[0]
    rows = [(i, v.tolist(), "x", "y") for i, v in enumerate(vectors)]
    coded, books = vector_codes.compressed(spark.createDataFrame(rows, SCHEMA), "v", "id", parts=4, entries=16, rounds=3)
    got = sorted((r["row"]["id"], bytes(r["code"]), r["error"]) for r in coded.collect())
    codes, errors, expected = plainly(vectors, 4, 16, 3)
    assert [g[1] for g in got] == codes
    assert [g[2] for g in got] == errors
    assert np.array_equal(books, expected)


def test_odd_vectors(spark):
    """Incomplete vectors are left out, short ones padded, huge components bounded."""
    rows = [(1, None, "a", "b"), (2, [0.5, None], "a", "b"), (3, [float("nan"), 1.0], "a", "b"),
            (4, [float("inf"), 1.0], "a", "b"), (5, [], "a", "b"), (6, [0.5], "a", "b"), (7, [0.5, 0.0], "a", None),
            (7, [0.5, 0.0], "a", None), (None, [3e38, -3e38], "a", "b")]
    coded, books = vector_codes.compressed(spark.createDataFrame(rows, SCHEMA), "v", "id", parts=2, entries=4)
    got = {(r["row"]["id"], r["error"]) for r in coded.collect()}
    assert {i for i, _ in got} == {None, 5, 6, 7}
    assert all(error == 0 for _, error in got)
    assert coded.count() == 5
    assert abs(books).max() == vector_codes.LARGEST


def test_no_vectors(spark):
    coded, books = vector_codes.compressed(spark.createDataFrame([], SCHEMA), "v", "id")
    assert coded.collect() == []
    assert books.shape[:2] == (16, 0)


def test_hilbert_neighbours_are_adjacent():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    # The curve is finer than these cells; its order still visits adjacent cells one after the other.
    along = cells[np.argsort(vector_codes.hilbert_keys(cells * 1023 // 7 * 1), kind="stable")]
    assert (np.abs(np.diff(along, axis=0)).sum(axis=1) == 1).mean() > 0.9


def test_short_lists_keep_the_nearest_entry():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-50, 50, (400, 6))
    blocks = vector_codes.Blocks.packed(vectors, 2)
    entries = rng.integers(-50, 50, (20, 3))
    every = np.ones((blocks.count, 20), bool)
    listed = blocks.short_lists(0, entries)
    assert listed.sum() < every.sum()
    for a, b in zip(blocks.nearest(0, entries, listed), blocks.nearest(0, entries, every), strict=True):
        assert np.array_equal(a, b)


def test_equal_distances_take_the_first_entry(spark):
    rows = [(1, [0.0], "a", "b"), (2, [2 / 256], "a", "b"), (3, [1 / 256], "a", "b")]
    coded, _ = vector_codes.compressed(spark.createDataFrame(rows, SCHEMA), "v", "id", parts=1, entries=2, rounds=0)
    assert {r["row"]["id"]: r["code"][0] for r in coded.select("row", F.col("code")).collect()} == {1: 0, 2: 1, 3: 0}
