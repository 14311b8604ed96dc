"""Skill demand kept up to date from newly landed pages alone.

Postings reach the job in parts: the stored table first, then every page load.
A part is cleaned, fingerprinted and tagged once. What earlier parts hold
already is found by fingerprint and adds nothing, and the totals of the part
before, plus the new ads, are the totals now. So a refresh costs what its new
pages cost, however many postings there are.

Every step is written once and found again by the next run, so a refresh that
broke off is finished by calling it again.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.functions.skills import SkillEntry, load_dictionary
from hirescope.functions.text import market
from hirescope.operators import postings
from hirescope.operators.parallelism import spread_rows
from hirescope.plans.ingest import ingest_result_pages
from hirescope.plans.jobs import UNIQUE_POSTING_COLUMNS, publish_links, upsert_skill_names
from hirescope.session import output_path
from hirescope.sources import sinks
from hirescope.sources.tables import read_table

READ_COLUMNS = ["id", "country", "title", "company", "location", "salary_min", "salary_max", "description", "posted_date"]


def _state_root(spark: SparkSession, tables_dir: str, stored: DataFrame, dictionary: list[SkillEntry]) -> str:
    """Where the parts are kept: another place once the stored table or the dictionary changes."""
    of_table = stored.agg(F.count("*"), F.max("id")).first()
    digest = hashlib.sha256(repr((tuple(of_table), dictionary)).encode()).hexdigest()[:12]
    return output_path(spark, tables_dir, "refreshed", digest)


def _new_ads(spark: SparkSession, rows: DataFrame, ads: str, part: int) -> DataFrame:
    """Unique postings of a part whose fingerprint no earlier part holds."""
    unique = postings.unique_postings(spread_rows(rows.select(*READ_COLUMNS))).select(*UNIQUE_POSTING_COLUMNS)
    if part == 0:
        return unique
    candidates = sinks.write_once(unique, f"{ads}/_candidates/part={part}")
    return postings.unseen(candidates, spark.read.parquet(*[f"{ads}/part={p}" for p in range(part)]))


def _demand(ads: DataFrame, stored: Column) -> DataFrame:
    counts = (ads.select(market("country").alias("country"), F.explode("matched_skills").alias("skill"))
              .where(F.col("country").isNotNull()).groupBy("country", "skill").agg(F.count("*").alias("job_count")))
    return counts.withColumn("stored_count", F.when(stored, F.col("job_count")).otherwise(F.lit(0)))


def refresh_skill_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load new result pages, bring unique postings, skills and links up to date, and report demand per market.

    ``job_count`` counts the unique postings of a market that are tagged with a
    skill, ``stored_count`` those there were before any page was loaded, and
    ``added`` the difference. Loading pages in several runs ends in the same
    rows as loading them at once; without new pages nothing is written.
    """
    ingest_result_pages(spark, tables_dir)
    loaded = output_path(spark, tables_dir, "job_postings_loaded")
    stored = read_table(spark, tables_dir, "job_postings")
    dictionary = load_dictionary(read_table(spark, tables_dir, "skill_patterns"))
    root = _state_root(spark, tables_dir, stored, dictionary)
    ads, totals = f"{root}/unique_postings", f"{root}/demand"
    last = len(sinks.committed_parts(spark, loaded, "load"))
    for part in range(len(sinks.committed_parts(spark, totals, "part")), last + 1):
        rows = spark.read.parquet(f"{loaded}/load={part - 1}") if part else stored
        tagged = postings.tag_postings(_new_ads(spark, rows, ads, part), dictionary).drop("skills_count")
        counts = _demand(sinks.write_once(tagged, f"{ads}/part={part}"), F.lit(part == 0))
        if part:
            before = spark.read.parquet(f"{totals}/part={part - 1}")
            counts = (counts.unionByName(before).groupBy("country", "skill")
                      .agg(F.sum("job_count").alias("job_count"), F.sum("stored_count").alias("stored_count")))
        # At most one row per market and dictionary skill.
        sinks.write_once(counts.coalesce(1), f"{totals}/part={part}")
    if last not in sinks.committed_parts(spark, f"{root}/linked", "part"):
        tags = (spark.read.parquet(*[f"{ads}/part={p}" for p in range(last + 1)])
                .select("id", F.explode("matched_skills").alias("skill")))
        publish_links(spark, tables_dir, tags, upsert_skill_names(spark, tables_dir))
        sinks.write_once(spark.range(1), f"{root}/linked/part={last}")
    return spark.read.parquet(f"{totals}/part={last}").select(
        "country", "skill", "job_count", "stored_count", (F.col("job_count") - F.col("stored_count")).alias("added"))
