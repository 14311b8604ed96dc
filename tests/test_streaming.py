"""Streaming deduplication over stops, restarts and a hot ad; the postings are made up for the test."""

import random

import pytest

from hirescope.operators.postings import unique_postings
from hirescope.sources.tables import SCHEMAS
from hirescope.streaming.dedup import dedup_stream, unique_postings_so_far


def ads(spark, first, n, rng):
    """Rows of which a third are one ad."""
    rows = [(i, "feed", "gb", "Hot ad" if rng.random() < 0.34 else f"Ad {rng.randrange(400)}", "Made-up Ltd", None, None, None,
             "text", None, None, "{}") for i in range(first, first + n)]
    return spark.createDataFrame(rows, SCHEMAS["job_postings"])


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_each_ad_is_kept_once_over_restarts(spark, tmp_path, files_per_batch):
    rng = random.Random(3)
    landing, out, checkpoint = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))
    arrived = None
    for start in range(0, 3000, 600):
        batch = ads(spark, start, 600, rng)
        batch.coalesce(1).write.mode("append").parquet(landing)
        arrived = batch if arrived is None else arrived.unionByName(batch)
        if start % 1200 == 0:
            dedup_stream(spark, landing, out, checkpoint, files_per_batch).awaitTermination()
            got = {r["dedup_hash"] for r in unique_postings_so_far(spark, out).collect()}
            assert len(got) == unique_postings_so_far(spark, out).count()
    expected = unique_postings(spark.read.parquet(landing)).select("dedup_hash", "country")
    kept = unique_postings_so_far(spark, out)
    assert sorted(kept.select("dedup_hash", "country").collect()) == sorted(expected.collect())
    if files_per_batch == 1:
        assert sorted(r["id"] for r in kept.collect()) == sorted(r["id"] for r in unique_postings(arrived).collect())


def test_no_python_worker_takes_part(spark, tmp_path):
    landing, out = str(tmp_path / "in"), str(tmp_path / "out")
    ads(spark, 0, 50, random.Random(1)).write.parquet(landing)
    query = dedup_stream(spark, landing, out, str(tmp_path / "checkpoint"))
    query.awaitTermination()
    assert "Python" not in query._jsq.explainInternal(False)


def test_a_lost_checkpoint_adds_nothing_twice(spark, tmp_path):
    landing, out = str(tmp_path / "in"), str(tmp_path / "out")
    ads(spark, 0, 200, random.Random(2)).coalesce(1).write.parquet(landing)
    dedup_stream(spark, landing, out, str(tmp_path / "one")).awaitTermination()
    before = sorted(unique_postings_so_far(spark, out).collect())
    dedup_stream(spark, landing, out, str(tmp_path / "two")).awaitTermination()
    assert sorted(unique_postings_so_far(spark, out).collect()) == before
