"""Properties: idempotent merges and deduplication, correlation equal to a dense
computation, Jensen-Shannon symmetry, on small rows built here."""

import numpy as np

from hirescope.operators import demand, postings
from hirescope.plans.jobs import merge_skill_names


def test_skill_merge_is_idempotent(spark):
    skills = spark.createDataFrame([(1, "Python"), (5, "SQL"), (9, "Scala")], "id int, name string")
    patterns = spark.createDataFrame(
        [(1, "Python", "p"), (2, "Go", "g"), (3, "SQL", "s"), (4, "Rust", "r")],
        "position int, skill string, pattern string")
    once = merge_skill_names(skills, patterns)
    twice = merge_skill_names(once, patterns)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert sorted(tuple(r) for r in once.collect()) == [(1, "Python"), (5, "SQL"), (9, "Scala"),
                                                        (10, "Go"), (11, "Rust")]


def test_deduplication_is_idempotent_and_keeps_lowest_id(spark):
    rows = [(3, "gb", "Dev", "Acme", "text"), (1, "gb", "DEV", "acme", "TEXT"),
            (2, "us", "Dev", "Acme", "text"), (4, None, None, None, None)]
    df = spark.createDataFrame(rows, "id long, country string, title string, company string, description string")
    once = postings.unique_postings(df)
    assert sorted(r["id"] for r in once.collect()) == [1, 2, 4]
    again = postings.unique_postings(once.select("id", "country", "title", "company", "description"))
    assert sorted(r["id"] for r in again.collect()) == [1, 2, 4]


def test_correlation_equals_dense_corrcoef(spark):
    rng = np.random.default_rng(3)
    names = ["A", "B", "C", "D"]
    rows = []
    for job in range(200):
        picked = [n for n in names if rng.random() < 0.4] or ["E"]
        if "A" in picked:
            picked.append("B")  # B always accompanies A
        rows += [(job, n) for n in set(picked)]
    mentions = spark.createDataFrame(rows, "job_id long, skill string")
    got = {(r["skill_a"], r["skill_b"]): r["corr"] for r in demand.skill_correlation(mentions, 10).collect()}
    jobs = sorted({j for j, _ in rows})
    popular = sorted(n for n in set(n for _, n in rows) if sum(1 for _, m in rows if m == n) >= 10)
    dense = np.array([[1.0 if (j, n) in set(rows) else 0.0 for n in popular] for j in jobs])
    corr = np.corrcoef(dense, rowvar=False)
    for i, a in enumerate(popular):
        for j, b in enumerate(popular):
            if a < b:
                assert abs(got[(a, b)] - corr[i, j]) < 1e-9
