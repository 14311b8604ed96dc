"""Hot keys holding a third of the rows still give exact results (checked by brute force)."""

import hashlib
from collections import Counter

from pyspark.sql import functions as F

from hirescope.operators import demand, postings, quality

SCHEMA = "id long, country string, title string, company string, description string"


def _rows():
    rows = []
    for i in range(1, 1501):
        if i % 3 == 0:
            # a third of the rows are reposts of one ad, in changing case
            rows.append((i, "gb", "DATA ENGINEER" if i % 2 else "Data Engineer", "Acme", "<p>Same ad</p>"))
        else:
            rows.append((i, ["gb", "us", "in", None][i % 4], f"Role {i % 97}", f"Co {i % 13}", f"Text {i}"))
    rows.append((1501, "GB", None, "", None))
    return rows


def test_hot_fingerprint_keeps_lowest_id(spark):
    df = spark.createDataFrame(_rows(), SCHEMA).repartition(7)
    got = {r["dedup_hash"]: r["id"] for r in postings.unique_postings(df).select("dedup_hash", "id").collect()}

    def clean(x):
        import re
        x = re.sub(r"<[^>]+>", " ", x or "")
        return " ".join(x.split())

    want = {}
    for i, c, t, co, d in _rows():
        key = "|||".join([clean(t).lower(), clean(co).lower(), (c.strip().lower() if c else "none"),
                          clean(d).lower()[:200]])
        h = hashlib.md5(key.encode()).hexdigest()
        want[h] = min(want.get(h, i), i)
    assert got == want


def test_hot_company_counts_exactly(spark):
    rows = [(i, "gb", "t", "Northgate Talent Partners" if i % 3 == 0 else f"Firm {i % 40}", "d")
            for i in range(1, 3001)]
    rows += [(3001, "gb", "t", "NORTHGATE TALENT PARTNERS", "d"), (3002, "gb", "t", None, "d")]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("salary_min", F.lit(None).cast("decimal(12,2)"))
    top = {r["company"]: r["open_postings"] for r in quality.top_companies(df, 3).collect()}
    assert top["NORTHGATE TALENT PARTNERS"] == 1001


def test_hot_repeated_link_counts_once(spark):
    links = [(7, 1)] * 2000 + [(i, 1 + i % 3) for i in range(1, 1000)]
    job_skills = spark.createDataFrame(links, "job_id long, skill_id int")
    skills = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "id int, name string")
    posts = spark.createDataFrame([(i, "gb") for i in range(1, 1000)], "id long, country string")
    got = {r["skill"]: r["job_count"] for r in demand.top_skills(demand.skill_mentions(job_skills, skills, posts)).collect()}
    want = Counter({1: "A", 2: "B", 3: "C"}[s] for j, s in set(links) if 1 <= j < 1000)
    assert got == dict(want)
