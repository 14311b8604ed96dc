"""Skill-demand queries over the stored tables of one dataset folder.

Each function takes a session and the folder holding the tables and returns
a lazy DataFrame; nothing is collected except bounded configuration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.operators import demand
from hirescope.sources.tables import Tables


def mentions_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return demand.skill_mentions(t.job_skills, t.skills, t.job_postings)


def skill_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct posting-skill links with skill name and the posting's market."""
    return mentions_of(spark, tables_dir)


def country_skill_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings mentioning each skill in each market, observed pairs only."""
    return demand.country_skill_counts(mentions_of(spark, tables_dir))


def country_skill_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market x skill posting counts with zeros for unobserved pairs."""
    return demand.country_skill_grid(mentions_of(spark, tables_dir))


def top_skills_per_country(spark: SparkSession, tables_dir: str, k: int = 12) -> DataFrame:
    """The ``k`` most mentioned skills in every market."""
    counts = demand.country_skill_counts(mentions_of(spark, tables_dir))
    return demand.rank_within(counts, "country", k)


def top_skills_per_country_pivot(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Top ``k`` per market from the zero-filled grid, where zero counts can rank."""
    grid = demand.country_skill_grid(mentions_of(spark, tables_dir))
    return demand.rank_within(grid, "country", k)


def top_skills(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """The ``k`` most demanded skills over all markets."""
    return demand.top_skills(mentions_of(spark, tables_dir), k)


def top_skills_in_country(spark: SparkSession, tables_dir: str, country: str = "gb",
                          k: int = 12) -> DataFrame:
    """The serving endpoint's answer for one market (gb by default)."""
    return demand.top_skills_in_country(mentions_of(spark, tables_dir), country, k)


def cooccurring_skills(spark: SparkSession, tables_dir: str, skill: str = "Python",
                       k: int = 8) -> DataFrame:
    """Skills most often seen in the same posting as ``skill``."""
    return demand.cooccurring_skills(mentions_of(spark, tables_dir), skill, k)


def matching_jobs(spark: SparkSession, tables_dir: str, country: str = "us",
                  skill_names: tuple[str, ...] = ("Python", "AWS"), k: int = 10) -> DataFrame:
    """Newest postings in a market that mention any requested skill."""
    t = Tables(spark, tables_dir)
    return demand.matching_jobs(t.job_postings, mentions_of(spark, tables_dir),
                                country, list(skill_names), k)


def list_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All skill names with their picker position."""
    return demand.list_skills(Tables(spark, tables_dir).skills)


def skill_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long form of the multi-hot matrix: sorted skill names per posting with a mention."""
    return demand.skill_sets(mentions_of(spark, tables_dir))


def popular_skills(spark: SparkSession, tables_dir: str, min_postings: int = 10) -> DataFrame:
    """Skills mentioned by at least ``min_postings`` postings."""
    return demand.popular_skills(mentions_of(spark, tables_dir), min_postings)


def overview_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard headline: postings, stored links, skills and model runs.

    Four independent global counts are stacked as one-row aggregates and
    folded into one row, so each table is scanned once with no join.
    """
    t = Tables(spark, tables_dir)
    counted = {
        "total_rows": t.job_postings,
        "total_mappings": t.job_skills,
        "total_skills": t.skills,
        "total_runs": t.model_runs,
    }
    stacked = None
    for name, table in counted.items():
        row = table.agg(*[
            (F.count(F.lit(1)) if other == name else F.lit(None).cast("bigint")).alias(other)
            for other in counted])
        stacked = row if stacked is None else stacked.unionByName(row)
    return stacked.agg(*[F.max(name).alias(name) for name in counted])


def skill_correlation(spark: SparkSession, tables_dir: str, min_postings: int = 10) -> DataFrame:
    """Pearson correlation between the flags of every pair of popular skills."""
    return demand.skill_correlation(mentions_of(spark, tables_dir), min_postings)


def high_value_skills(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """The skills with the highest mean USD salary among salaried gb and us postings."""
    t = Tables(spark, tables_dir)
    return demand.high_value_skills(t.job_skills, t.skills, t.job_postings, k=k)
