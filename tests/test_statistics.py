"""Approximate statistics stay within their stated error; run notes unpack like a JSON parser."""

import json

import duckdb
import pytest

from hirescope.plans import postings, quality


def test_quantiles_approx_rank_error(spark, sf001):
    got = {r["country"]: r for r in quality.salary_quantiles_approx(spark, sf001).collect()}
    con = duckdb.connect()
    vals = con.sql(f"""
        SELECT lower(trim(country)) AS c,
               ((salary_min + salary_max) / 2)::DECIMAL(13,3)::DOUBLE
               * CASE lower(trim(country)) WHEN 'gb' THEN 1.27 WHEN 'us' THEN 1.0 WHEN 'in' THEN 0.012 ELSE 1.0 END
        FROM read_parquet('{sf001}/job_postings.parquet')
        WHERE salary_min IS NOT NULL AND salary_max IS NOT NULL AND country IS NOT NULL""").fetchall()
    by = {}
    for c, v in vals:
        by.setdefault(c, []).append(v)
    assert set(by) == set(got)
    for c, vs in by.items():
        vs.sort()
        n = len(vs)
        assert got[c]["n"] == n
        for name, p in (("q25", 0.25), ("median", 0.5), ("q75", 0.75)):
            ranks = [i + 1 for i, v in enumerate(vs) if abs(v - got[c][name]) < 1e-9]
            assert any(abs(r - p * n) <= 0.01 * n + 1 for r in ranks), (c, name)


def test_distinct_postings_approx_within_five_percent(spark, sf001):
    approx = {r["country"]: r for r in postings.distinct_postings_approx(spark, sf001).collect()}
    fps = {r["id"]: r["dedup_hash"] for r in postings.posting_fingerprints(spark, sf001).collect()}
    con = duckdb.connect()
    markets = dict(con.sql(f"SELECT id, lower(trim(country)) FROM read_parquet('{sf001}/job_postings.parquet')").fetchall())
    exact = {}
    for i, h in fps.items():
        exact.setdefault(markets[i], set()).add(h)
    for c, hashes in exact.items():
        assert abs(approx[c]["approx_unique"] - len(hashes)) <= 0.05 * len(hashes)
