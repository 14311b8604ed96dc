"""Skill combinations, pay ranges and missing pay, on small postings made up for the tests and on stored ones."""

import random
from collections import Counter
from datetime import datetime
from itertools import combinations as choose

import pytest
from pyspark.sql import functions as F
from hirescope.operators import combinations, market_days, missing_pay, pay_ranges
from hirescope.operators.features import split_train_test
from hirescope.operators.postings import tagged_unique_postings
from hirescope.plans import model


def told(spark, jobs, names, **limits):
    rows = spark.createDataFrame(jobs, "country string, skills array<string>")
    return {(r["country"], r["skills"]): (r["size"], r["job_count"], r["lift"])
            for r in combinations.skill_combinations(rows, names, **limits).collect()}


def by_brute_force(jobs, names, least_jobs, pct):
    expected = {}
    for country in {c for c, _ in jobs if c}:
        sets = [set(s) for c, s in jobs if c == country]
        single = Counter(x for s in sets for x in s)
        for size in range(2, len(names) + 1):
            for wanted in choose(sorted(names), size):
                holders = [s for s in sets if s.issuperset(wanted)]
                if len(holders) >= least_jobs and 100 * len(holders) >= pct * len(sets) and set.intersection(*holders) == set(wanted):
                    lift = len(holders) / len(sets)
                    for x in wanted:
                        lift /= single[x] / len(sets)
                    expected[country, " + ".join(wanted)] = (size, len(holders), pytest.approx(lift))
    return expected


def test_combinations_match_brute_force(spark):
    rng = random.Random(8)
    names = [f"s{i}" for i in range(8)]
    jobs = [(rng.choice(["gb", "us", None]), sorted(set(rng.choices(names, weights=range(1, 9), k=rng.randrange(8))))) for _ in range(400)]
    jobs += [("in", ["s0", "s1", "s2"])] * 12 + [("fr", ["s1", "s2"])] * 3
    expected = by_brute_force(jobs, names, 10, 5)
    assert expected["in", "s0 + s1 + s2"][:2] == (3, 12) and max(size for size, *_ in expected.values()) > 3
    assert told(spark, jobs, names, least_share_pct=5) == expected


def test_long_combinations_are_told_once_and_not_by_their_parts(spark):
    # More names than fit into one number, and sets with more parts than could be listed.
    names = [f"n{i:03}" for i in range(130)]
    jobs = [("us", names[20:110])] * 15 + [("us", names[:70])] * 11 + [("us", [])] * 4
    got = told(spark, jobs, names)
    assert {(k[1].split(" + ")[0], v[0], v[1]) for k, v in got.items()} == {("n020", 90, 15), ("n000", 70, 11), ("n020", 50, 26)}
    assert told(spark, [], names) == {} and told(spark, [("us", [])] * 20, []) == {}


def test_chi_square_tail_matches_known_values():
    # Upper five and one percent points of the distribution.
    for freedom, point, chance in [(1, 3.841459, 0.05), (2, 5.991465, 0.05), (5, 15.086272, 0.01), (10, 18.307038, 0.05), (100, 124.342113, 0.05)]:
        assert missing_pay.chi_square_tail(point, freedom) == pytest.approx(chance, abs=1e-6)
    assert missing_pay.chi_square_tail(0.0, 4) == 1.0
    assert missing_pay.chi_square_tail(5000.0, 3000) < 1e-6 < 0.4 < missing_pay.chi_square_tail(3000.0, 3000) < 0.6


def test_chi_square_tail_is_the_same_in_spark(spark):
    points = [(x, n) for x in (0.0, 0.3, 3.84, 70.0, 119.0, 121.0, 900.0) for n in (1, 2, 3, 8, 101, 900)]
    rows = spark.createDataFrame(points, "x double, n long").select("x", "n", missing_pay.tail_column(F.col("x"), F.col("n")).alias("tail"))
    for x, n, tail in rows.collect():
        assert tail == pytest.approx(missing_pay.chi_square_tail(x, n), abs=1e-10)


def test_pay_that_depends_on_the_company_is_told_from_chance(spark):
    rows = [("GB ", f"firm {i % 4}", f"job {i % 5}", 1 if i % 4 < 2 else None) for i in range(400)] + [("us", "a", "b", None)] * 9
    unique = spark.createDataFrame(rows, "country string, company_clean string, title_clean string, salary_min int")
    got = {(r["country"], r["factor"]): r for r in missing_pay.missing_pay_bias(unique).collect()}
    assert got["gb", "company"]["strength"] == pytest.approx(1) and got["gb", "company"]["p_value"] == 0
    assert got["gb", "title"]["strength"] == pytest.approx(0, abs=1e-9) and got["gb", "title"]["p_value"] == 1
    assert got["us", "title"]["groups"] == 1 and got["us", "title"]["statistic"] is None and got["us", "title"]["p_value"] is None


def test_open_ads_add_up_over_quiet_days(spark):
    rows = [("a", "gb", datetime(2026, 1, d, 12)) for d in (1, 4, 4)] + [("b", " GB", datetime(2026, 1, 2)), ("c", "gb", datetime(2026, 1, 9))]
    rows += [("d", None, datetime(2026, 1, 5))]
    ads = spark.createDataFrame(rows, "dedup_hash string, country string, scraped_at timestamp")
    got = [tuple(r)[2:] for r in market_days.open_ads_by_day(ads).orderBy("day").collect()]
    assert got == [(1, 0, 1), (1, 1, 2), (0, 0, 1), (0, 1, 1), (0, 0, 0), (0, 0, 0), (0, 0, 0), (0, 0, 0), (1, 1, 1)]


def test_pay_ranges_of_unknown_markets_and_without_jobs(spark):
    kinds = spark.createDataFrame([("gb", ["x"]), ("fr", [])], "country string, skills array<string>")
    paid = spark.createDataFrame([(i, "gb", ["x"] if i % 2 else [], 100.0 + i) for i in range(40)],
                                 "id long, country string, skills array<string>, pay double")
    got = {r["country"]: r for r in pay_ranges.pay_ranges(kinds, paid).collect()}
    assert 95 < got["gb"]["pay_low"] < got["gb"]["pay_high"] < 145
    assert got["fr"]["pay_low"] is None and got["fr"]["pay_high"] is None
    assert {r["pay_low"] for r in pay_ranges.pay_ranges(kinds, paid.limit(0)).collect()} == {None}
