"""Skill premiums, repost histories and learning advice on small postings made up for the tests."""

import math
import random
from collections import defaultdict
from datetime import datetime
from decimal import Decimal

import pytest

from hirescope.operators import  reposts
from hirescope.operators.postings import tagged_unique_postings
from hirescope.plans import postings

SKILLS = [f"s{i}" for i in range(9)]


def premium_rows(spark, rows):
    return spark.createDataFrame(rows, "market string, skills array<string>, log_salary_usd double")


def check_laws(rows, found):
    """Effects equal the residuals summed over their skill; a market's residuals add up to nothing."""
    effect = {s: math.log1p(r["premium_pct"] / 100) for s, r in found.items()}
    assert set(effect) == {s for _, skills, _ in rows for s in skills}
    by_market, by_skill = defaultdict(list), defaultdict(float)
    for market, skills, y in rows:
        by_market[market].append(y - sum(effect[s] for s in skills))
    level = {m: sum(left) / len(left) for m, left in by_market.items()}
    for market, skills, y in rows:
        for s in skills:
            by_skill[s] += y - level[market] - sum(effect[t] for t in skills)
    for s, b in effect.items():
        assert by_skill[s] == pytest.approx(b, abs=1e-6)
        assert found[s]["job_count"] == sum(s in skills for _, skills, _ in rows)


@pytest.mark.parametrize("part_ids", [1, 7, 50, 1 << 20])
def test_repost_histories_merge_from_parts(spark, part_ids):
    """One ad fills a third of the rows; its history must not depend on how it is cut."""
    rng = random.Random(8)
    ids = rng.sample(range(5000), 600)
    rows = []
    for i in ids:
        ad = "hot" if rng.random() < 0.34 else f"ad {rng.randrange(200)}"
        low, high = (None if rng.random() < 0.3 else Decimal(rng.randrange(1, 4)) for _ in range(2))
        rows.append((ad, i, datetime(2026, 1 + rng.randrange(12), 1), low, high))
    expected = set()
    for ad in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == ad), key=lambda r: r[1])
        pays = [(r[3] + r[4]) / 2 for r in own if r[3] is not None and r[4] is not None]
        if len(own) > 1:
            expected.add((ad, len(own), min(r[2] for r in own), max(r[2] for r in own), pays[0] if pays else None,
                          pays[-1] if pays else None, sum(a != b for a, b in zip(pays, pays[1:]))))
    df = spark.createDataFrame(
        rows, "dedup_hash string, id long, scraped_at timestamp, salary_min decimal(12,2), salary_max decimal(12,2)")
    assert {tuple(r) for r in reposts.repost_history(df, part_ids).collect()} == expected


def test_advice_pairs_no_request_with_every_posting(spark, sf001):
    plan = postings.next_skill_to_learn(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan and "EvalPython" not in plan
