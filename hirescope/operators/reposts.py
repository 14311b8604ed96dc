"""How often an ad was posted again, and how its stated pay moved.

A history is ordered, yet its parts can be merged: a part knows its first and
last stated pay and the changes in between, and where two parts meet, one more
comparison tells whether pay changed there. Parts are ranges of ids, so an ad
that fills much of the table is worked on by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

# Ids in one part of a history.
PART_IDS = 1 << 20


def _first(pay: str, order: str) -> Column:
    return F.min(F.when(F.col(pay).isNotNull(), F.struct(order, pay)))[pay]


def _last(pay: str, order: str) -> Column:
    return F.max(F.when(F.col(pay).isNotNull(), F.struct(order, pay)))[pay]


def _pay_before(ordered: W, pay: str) -> Column:
    return F.last(pay, ignorenulls=True).over(ordered.rowsBetween(W.unboundedPreceding, -1))


def repost_history(fingerprinted: DataFrame, part_ids: int = PART_IDS) -> DataFrame:
    """One row for each ad (``dedup_hash``) with two or more rows.

    Pay is the midpoint of the stated bounds, exact and in local currency; rows
    that lack a bound state none and are passed over. ``pay_changes`` counts
    the rows, by ascending id, that state another pay than the last one stated.
    """
    pay = ((F.col("salary_min") + F.col("salary_max")) / F.lit(2)).cast("decimal(14,3)")
    part = F.col("id") - F.pmod("id", F.lit(part_ids))
    rows = fingerprinted.select("dedup_hash", "id", "scraped_at", pay.alias("pay"), part.alias("part"))
    before = _pay_before(W.partitionBy("dedup_hash", "part").orderBy("id"), "pay")
    parts = (rows.withColumn("changed", (F.col("pay") != before).cast("bigint"))
             .groupBy("dedup_hash", "part").agg(
                 F.count("*").alias("postings"), F.min("scraped_at").alias("first_seen"), F.max("scraped_at").alias("last_seen"),
                 _first("pay", "id").alias("first_pay"), _last("pay", "id").alias("last_pay"), F.sum("changed").alias("changes")))
    joint = F.col("first_pay") != _pay_before(W.partitionBy("dedup_hash").orderBy("part"), "last_pay")
    changes = F.coalesce("changes", F.lit(0)) + F.coalesce(joint.cast("bigint"), F.lit(0))
    return (parts.withColumn("changes", changes)
            .groupBy("dedup_hash").agg(
                F.sum("postings").alias("postings"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
                _first("first_pay", "part").alias("first_pay"), _last("last_pay", "part").alias("last_pay"),
                F.sum("changes").alias("pay_changes"))
            .where(F.col("postings") > 1))
