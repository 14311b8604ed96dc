"""Queries over raw postings: cleaning, fingerprints, deduplication, tagging.

Tags come from the ``skill_patterns`` dictionary; counts over unique
postings use the lowest id per fingerprint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.functions.money import with_salary_columns
from hirescope.functions.skills import load_dictionary
from hirescope.functions.text import market
from hirescope.operators import combinations, demand, features, learning_path, market_days, missing_pay, postings, premium, reposts
from hirescope.operators.parallelism import spread_rows
from hirescope.sources.tables import Tables

TEXT_COLUMNS = ["id", "country", "title", "company", "description"]


def _raw(spark: SparkSession, tables_dir: str, columns=TEXT_COLUMNS) -> DataFrame:
    """Raw postings projected to the text columns, spread for CPU-heavy cleaning."""
    return spread_rows(Tables(spark, tables_dir).job_postings.select(*columns))


def _tagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return postings.tagged_unique_postings(_raw(spark, tables_dir), load_dictionary(t.skill_patterns))


def clean_posting_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned title, company and description of every raw posting."""
    raw = _raw(spark, tables_dir, ["id", "title", "company", "description"])
    return (postings.clean_postings(raw)
            .select("id", "title_clean", "company_clean", "description_clean"))


def posting_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The duplicate fingerprint of every raw posting."""
    return postings.fingerprint_postings(_raw(spark, tables_dir)).select("id", "dedup_hash")


def posting_skill_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dictionary tags of each unique posting, sorted, with their count."""
    return _tagged(spark, tables_dir).select(
        "id", "matched_skills", F.col("skills_count").cast("int"))


def dedup_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows, distinct fingerprints, rows removed and the removed share."""
    fp = posting_fingerprints(spark, tables_dir)
    per_hash = fp.groupBy("dedup_hash").agg(F.count(F.lit(1)).alias("copies"))
    totals = per_hash.agg(F.sum("copies").alias("original"),
                          F.count(F.lit(1)).alias("unique_postings"))
    original = F.coalesce(F.col("original"), F.lit(0)).cast("bigint")
    removed = original - F.col("unique_postings")
    return totals.select(
        original.alias("original"),
        F.col("unique_postings").cast("bigint"),
        removed.alias("removed"),
        F.round(F.try_divide(removed * F.lit(100.0), original), 2).alias("removed_pct"))


def tag_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unique postings with at least one tag, all unique postings, and the share."""
    tagged = _tagged(spark, tables_dir)
    totals = tagged.agg(F.count_if(F.col("skills_count") > 0).alias("tagged"),
                        F.count(F.lit(1)).alias("total"))
    return totals.select(
        F.col("tagged").cast("bigint"), F.col("total").cast("bigint"),
        F.round(F.try_divide(F.col("tagged") * F.lit(100.0), F.col("total")), 2).alias("pct"))


def skill_share(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """The ``k`` skills tagged on the most unique postings, with their share of all.

    Each posting contributes its tags plus one NULL marker, so a single
    aggregation yields every skill's count and, in the NULL group, the number
    of unique postings; the total is then spread over the small result.
    """
    tagged = _tagged(spark, tables_dir)
    marked = tagged.select(F.explode(F.concat(
        "matched_skills", F.array(F.lit(None).cast("string")))).alias("skill"))
    counts = marked.groupBy("skill").agg(F.count(F.lit(1)).alias("job_count"))
    # ``counts`` has one row per dictionary skill plus the marker, so one
    # window over all of it is bounded.
    total = F.max(F.when(F.col("skill").isNull(), F.col("job_count"))).over(Window.partitionBy())
    return (counts.withColumn("_total", total)
            .filter(F.col("skill").isNotNull())
            .orderBy(F.col("job_count").desc(), F.col("skill").asc())
            .limit(k)
            .select("skill", "job_count",
                    F.round(F.col("job_count") * F.lit(100.0) / F.col("_total"), 2).alias("pct")))


def skill_demand_by_country(spark: SparkSession, tables_dir: str, k: int = 12) -> DataFrame:
    """From raw postings: the ``k`` most demanded skills per market over unique postings."""
    tags = postings.posting_tags(_tagged(spark, tables_dir))
    counts = (tags.withColumn("country", F.lower(F.trim("country")))
              .filter(F.col("country").isNotNull())
              .groupBy("country", "skill").agg(F.count(F.lit(1)).alias("job_count")))
    return demand.rank_within(counts, "country", k)


def distinct_postings_approx(spark: SparkSession, tables_dir: str,
                             relative_sd: float = 0.01) -> DataFrame:
    """Per market: exact rows and a HyperLogLog++ estimate of distinct fingerprints."""
    fp = postings.fingerprint_postings(_raw(spark, tables_dir))
    return (fp.groupBy(F.lower(F.trim("country")).alias("country"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("dedup_hash", relative_sd).alias("approx_unique")))


def company_skill_demand(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most demanded skills of every hiring company, over unique postings.

    Company spellings that differ only in case or accents are one company,
    reported under its binary-smallest spelling, as in ``top_companies``.
    """
    tagged = _tagged(spark, tables_dir)
    return demand.company_skill_demand(tagged, k)


def skill_trend_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly skill mentions per market over unique postings, with month-over-month change."""
    t = Tables(spark, tables_dir)
    raw = _raw(spark, tables_dir, TEXT_COLUMNS + ["posted_date"])
    tagged = postings.tagged_unique_postings(raw, load_dictionary(t.skill_patterns), keep=["posted_date"])
    tags = tagged.select("id", "country", "posted_date", F.explode_outer("matched_skills").alias("skill"))
    return demand.skill_trend_by_month(tags.filter(F.col("skill").isNotNull()))


def repost_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every ad posted more than once: how often, from when to when, and how its stated pay moved."""
    raw = _raw(spark, tables_dir, TEXT_COLUMNS + ["scraped_at", "salary_min", "salary_max"])
    return reposts.repost_history(postings.fingerprint_postings(raw))


def next_skill_to_learn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every salary request: the jobs its skills qualify for, and the one skill that would add the most."""
    t = Tables(spark, tables_dir)
    dictionary = load_dictionary(t.skill_patterns)
    tagged = postings.tagged_unique_postings(_raw(spark, tables_dir), dictionary)
    names = sorted({entry.skill for entry in dictionary})
    held = features.encode_requests(t.salary_requests, names)
    advised = learning_path.next_skill_to_learn(
        held.select("request_id", "country", F.col("skills_matched").alias("skills")),
        tagged.select(market("country").alias("country"), F.col("matched_skills").alias("skills")), names)
    return advised.select("request_id", "country", "jobs_open", "next_skill", "jobs_added")


def skill_salary_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each skill adds to gb and us pay, in percent, other skills and the market being equal."""
    raw = _raw(spark, tables_dir, TEXT_COLUMNS + ["salary_min", "salary_max"])
    dictionary = load_dictionary(Tables(spark, tables_dir).skill_patterns)
    tagged = postings.tagged_unique_postings(raw, dictionary, keep=["salary_min", "salary_max"])
    rows = with_salary_columns(tagged).where(F.col("market").isin("gb", "us") & (F.col("salary_mid") >= 0))
    return premium.skill_salary_premium(rows.select("market", F.col("matched_skills").alias("skills"), "log_salary_usd"))


def skill_combinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per market: the sets of skills that postings ask for together, of any size, and how far that exceeds chance."""
    dictionary = load_dictionary(Tables(spark, tables_dir).skill_patterns)
    tagged = postings.tagged_unique_postings(_raw(spark, tables_dir), dictionary)
    return combinations.skill_combinations(
        tagged.select("country", F.col("matched_skills").alias("skills")), sorted({entry.skill for entry in dictionary}))


def open_ads_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per market and day: how many different ads are open, how many are new and how many are seen for the last time."""
    return market_days.open_ads_by_day(postings.fingerprint_postings(_raw(spark, tables_dir, TEXT_COLUMNS + ["scraped_at"])))


def missing_pay_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per market: whether stating pay depends on the company or the job title, by a chi-square test."""
    return missing_pay.missing_pay_bias(postings.unique_postings(_raw(spark, tables_dir, TEXT_COLUMNS + ["salary_min"])))
