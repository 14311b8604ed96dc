"""Plan shape: no Python evaluation, map-side duplicate removal, pruned scans."""

import re

from hirescope.plans import demand, postings


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_tagging_plan_stays_in_the_jvm_and_dedups_map_side(spark, sf001):
    plan = _plan(postings.posting_skill_tags(spark, sf001))
    assert "EvalPython" not in plan
    partial = plan.find("WindowGroupLimit")
    exchange = plan.find("Exchange hashpartitioning(dedup_hash")
    assert partial >= 0 and exchange >= 0
    assert "Partial" in plan


def test_mentions_scan_reads_only_needed_columns(spark, sf001):
    df = demand.skill_mentions(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:bigint,country:string>" in text
    assert "description" not in text


def test_keys_of_requests_are_never_broadcast(spark, sf001):
    plan = _plan(postings.next_skill_to_learn(spark, sf001))
    assert re.search(r"SortMergeJoin \[country#\d+, key#\d+\]", plan)
