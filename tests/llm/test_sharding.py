"""Shards of small corpora, made up for the tests, against plain prefix sums."""

import random

import pytest
from pyspark.sql import functions as F

from hirescope.llm import sharding

SCHEMA = "doc_id long, text string, shard string, size string, key string"


def placed(spark, rows, shards):
    docs = spark.createDataFrame(rows, SCHEMA)
    df = sharding.balanced_shards(docs, sharding.stored_bytes(F.col("text")), [F.col("doc_id"), F.crc32("text")], shards)
    return df.select("row.doc_id", "row.text", "size", "shard", "slot").collect()


def test_shards_follow_prefix_sums_of_bytes(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice([None, "", "é" * rng.randrange(9), "x" * rng.randrange(300)]), "a", "b", "c") for i in range(500)]
    rng.shuffle(rows)
    got = sorted(placed(spark, rows, 7))
    sizes = {i: len((text or "").encode()) + 1 for i, text, *_ in rows}
    total, ahead, filled = sum(sizes.values()), 0, {}
    assert len(got) == len(rows)
    for doc_id, _, size, shard, slot in got:
        assert size == sizes[doc_id]
        assert shard == (2 * ahead + size) // -(-2 * total // 7)
        assert slot == filled.get(shard, 0)
        filled[shard] = slot + 1
        ahead += size
    assert sorted(filled) == list(range(7))


def test_repeated_rows_and_missing_ids_are_spread(spark):
    rows = [(None, "same text", "a", "b", "c")] * 400 + [(7, "other", "a", "b", "c")] * 200
    got = placed(spark, rows, 4)
    by_shard = [[r for r in got if r["shard"] == s] for s in range(4)]
    assert all(sorted(r["slot"] for r in own) == list(range(len(own))) for own in by_shard)
    held = [sum(r["size"] for r in own) for own in by_shard]
    assert max(held) - min(held) <= 20
    assert {r["doc_id"] for r in by_shard[0]} == {None}


def test_few_and_no_rows(spark):
    assert placed(spark, [], 16) == []
    assert [(r["slot"], 0 <= r["shard"] < 16) for r in placed(spark, [(1, None, "a", "b", "c")], 16)] == [(0, True)]


def test_written_shards_hold_every_document_in_order(spark, tmp_path):
    rows = [(i, f"text {i}" * (i % 5), "old", "b", "c") for i in range(200)]
    path = str(tmp_path / "shards")
    sharding.write_shards(spark.createDataFrame(rows, SCHEMA), path, shards=3)
    back = spark.read.parquet(path)
    assert sorted(back.select("doc_id", "text", "size").collect()) == [(i, t, "b") for i, t, *_ in rows]
    assert [r[0] for r in back.select("shard").distinct().orderBy("shard").collect()] == [0, 1, 2]
    with pytest.raises(Exception, match="(?i)exists"):
        sharding.write_shards(spark.createDataFrame(rows, SCHEMA), path, shards=3)
