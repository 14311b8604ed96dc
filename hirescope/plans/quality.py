"""Data-quality and salary-distribution queries over raw postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.functions.money import with_salary_columns
from hirescope.functions.text import market
from hirescope.operators import quality, salary
from hirescope.operators.parallelism import spread_rows
from hirescope.operators.postings import unique_postings
from hirescope.sources.tables import Tables

MODEL_MARKETS = ("gb", "us")


def _postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).job_postings


def _salaried(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_salary_columns(
        _postings(spark, tables_dir).select("id", "country", "salary_min", "salary_max"))


def postings_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw posting count per market with its share and display name."""
    return quality.postings_by_country(_postings(spark, tables_dir))


def salary_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per market: raw rows, rows stating a minimum salary, covered and missing shares."""
    out = quality.salary_coverage(_postings(spark, tables_dir), market(F.col("country")))
    return out.withColumnRenamed("group", "country")


def salary_coverage_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exact company name: raw rows and how many state a minimum salary."""
    return quality.salary_coverage_by_company(_postings(spark, tables_dir))


def company_salary_transparency_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company and month: how many raw postings there are, and the share that states a minimum salary."""
    return quality.salary_transparency_trend(_postings(spark, tables_dir))


def field_fill_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-NULL share of each posting field across raw postings."""
    return quality.field_fill_rates(_postings(spark, tables_dir))


def top_companies(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The companies with the most raw postings, case and accent variants merged."""
    return quality.top_companies(_postings(spark, tables_dir), k)


def posting_salaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Midpoint, USD value and log target of every raw posting with both bounds."""
    return _salaried(spark, tables_dir).select(
        "id", F.col("market").alias("country"), "salary_mid", "salary_usd", "log_salary_usd")


def salary_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution summary of USD and log salary per market."""
    return salary.salary_summary(_salaried(spark, tables_dir))


def salary_histogram(spark: SparkSession, tables_dir: str, bins: int = 40) -> DataFrame:
    """Equal-width bins of USD and log salary for the modelled markets."""
    rows = _salaried(spark, tables_dir).filter(F.col("market").isin(*MODEL_MARKETS))
    return salary.salary_histogram(rows, bins)


def salary_skewness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skewness before and after the log transform, per market."""
    return salary.salary_skewness(_salaried(spark, tables_dir))


def salary_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate USD salary quartiles per market for very large inputs."""
    return salary.salary_quantiles_approx(_salaried(spark, tables_dir))


def posting_age_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per market: posting age at scrape time (median, maximum, share older than 30 days)."""
    return quality.posting_age_profile(_postings(spark, tables_dir))


def salary_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per market: salaried postings with inverted, equal, hourly-scale or outlying pay."""
    return salary.salary_anomalies(_salaried(spark, tables_dir))


def market_salary_by_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median USD salary per market and normalised job title over unique salaried postings."""
    raw = spread_rows(_postings(spark, tables_dir).select(
        "id", "country", "title", "company", "description", "salary_min", "salary_max"))
    unique = unique_postings(raw).select(
        "id", "country", salary.normalised_title(F.col("title_clean")).alias("title"),
        "salary_min", "salary_max")
    return salary.market_salary_by_title(with_salary_columns(unique))
