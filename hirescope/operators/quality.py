"""Data-quality views over raw postings: volumes, salary coverage, fill rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions.text import market
from hirescope.operators.joins import join_null_safe
from hirescope.operators.ranking import exact_quantiles

# Display names of the supported market codes.
COUNTRY_NAMES = {"in": "India", "gb": "United Kingdom", "us": "United States"}

# Posting fields whose fill rate the load report tracks.
POSTING_FIELDS = ("title", "company", "location", "salary_min", "salary_max", "description",
                  "posted_date")

# Collation under which company spellings that differ only in case or
# accents are the same company (Unicode comparison at primary strength).
COMPANY_COLLATION = "UNICODE_CI_AI"


def country_name(code: Column) -> Column:
    """Display name for a market code; unknown or NULL codes give NULL."""
    mapping = F.create_map(*[x for k, v in COUNTRY_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(mapping, code)


def postings_by_country(postings: DataFrame) -> DataFrame:
    """Raw rows per market (NULL its own group) and their share of all rows."""
    total = postings.agg(F.count(F.lit(1))).scalar()
    counts = (postings.groupBy(market(F.col("country")).alias("country"))
              .agg(F.count(F.lit(1)).alias("postings")))
    return counts.select("country", country_name(F.col("country")).alias("country_name"),
                         "postings", (F.col("postings") / total).alias("share"))


def _pct(part: Column, whole: Column) -> Column:
    return F.lit(100.0) * part / whole


def salary_coverage(postings: DataFrame, by: Column) -> DataFrame:
    """Rows, rows stating ``salary_min`` and the covered and missing shares per group.

    Both shares are rounded to one decimal from the unrounded coverage.
    """
    counts = postings.groupBy(by.alias("group")).agg(
        F.count(F.lit(1)).alias("total"), F.count("salary_min").alias("populated"))
    cov = _pct(F.col("populated"), F.col("total"))
    return counts.select("group", "total", "populated",
                         F.round(cov, 1).alias("coverage_pct"),
                         F.round(F.lit(100.0) - cov, 1).alias("missing_pct"))


def salary_coverage_by_company(postings: DataFrame) -> DataFrame:
    """Per exact company name (NULL and '' left out): coverage, missing as 100 minus rounded coverage."""
    named = postings.filter(F.col("company").isNotNull() & (F.col("company") != F.lit("")))
    counts = named.groupBy("company").agg(
        F.count(F.lit(1)).alias("total"), F.count("salary_min").alias("populated"))
    cov = F.round(_pct(F.col("populated"), F.col("total")), 1)
    return counts.select("company", "total", "populated", cov.alias("coverage_pct"),
                         F.round(F.lit(100.0) - cov, 1).alias("missing_pct"))


def field_fill_rates(df: DataFrame, fields=POSTING_FIELDS) -> DataFrame:
    """Non-NULL share of each field in one pass; absent fields score 0, no rows give NULL."""
    present = set(df.columns)
    rows = F.count(F.lit(1))
    aggs = []
    for f in fields:
        if f in present:
            aggs.append(F.avg(F.col(f).isNotNull().cast("double")).alias(f))
        else:
            aggs.append(F.when(rows > 0, F.lit(0.0)).alias(f))
    wide = df.agg(*aggs)
    return wide.unpivot([], [F.col(f) for f in fields], "field", "fill_rate")


def top_companies(postings: DataFrame, k: int = 10) -> DataFrame:
    """Companies with the most raw rows, spellings equal ignoring case and accents merged.

    The group is reported under its binary-smallest spelling.
    """
    named = postings.filter(F.col("company").isNotNull() & (F.col("company") != F.lit("")))
    # Exact spellings are counted by hash; only the few of them are merged under the collation.
    spellings = named.groupBy("company").agg(F.count(F.lit(1)).alias("n"))
    grouped = spellings.groupBy(F.collate(F.col("company"), COMPANY_COLLATION).alias("_company")).agg(
        F.min("company").alias("company"), F.sum("n").alias("open_postings"))
    return (grouped.select("company", "open_postings")
            .orderBy(F.col("open_postings").desc(), F.col("company").asc())
            .limit(k))


def salary_transparency_trend(postings: DataFrame) -> DataFrame:
    """Per company and month of posting: rows, rows that state a minimum salary, and their share.

    Spellings equal but for case and accents are one company, reported under
    the binary-smallest one. Undated rows form a month of their own (NULL).
    """
    named = postings.filter(F.col("company").isNotNull() & (F.col("company") != F.lit("")))
    spellings = (named.groupBy("company", F.trunc("posted_date", "month").alias("month"))
                 .agg(F.count(F.lit(1)).alias("total"), F.count("salary_min").alias("populated"))
                 .withColumn("_company", F.collate(F.col("company"), COMPANY_COLLATION)))
    # A company's rows are one per spelling and month by now, so this window stays small.
    spelling = F.min("company").over(Window.partitionBy("_company"))
    counts = (spellings.withColumn("company", spelling).groupBy("company", "month")
              .agg(F.sum("total").alias("total"), F.sum("populated").alias("populated")))
    return counts.withColumn("coverage_pct", F.round(_pct(F.col("populated"), F.col("total")), 1))


LATE_AFTER_DAYS = 30


def posting_age_profile(postings: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per market: how old postings are when scraped, to spot late re-advertised ads.

    age_days = scrape date (UTC) minus posted_date. Rows without a posted
    date are counted apart. The median is exact (bucketed ranks), and
    late_share is the share of dated rows older than ``late_after_days``.
    """
    # Whole UTC days since the epoch on both sides, so the result does not
    # depend on the session time zone.
    scraped_day = F.floor(F.unix_seconds(F.col("scraped_at")) / 86400)
    age_days = (scraped_day - F.unix_date(F.col("posted_date"))).cast("int")
    rows = postings.select(market(F.col("country")).alias("country"), age_days.alias("age_days"))
    counts = rows.groupBy("country").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(F.col("age_days").isNull()).alias("undated"),
        F.max("age_days").alias("max_age_days"),
        F.round(F.try_divide(F.count_if(F.col("age_days") > late_after_days).cast("double"),
                             F.count("age_days")), 4).alias("late_share"))
    median = exact_quantiles(rows.filter(F.col("age_days").isNotNull()), ["country"], "age_days",
                             {"median_age_days": 0.5})
    joined = join_null_safe(counts, median, ["country"], "left")
    return joined.select("country", "postings", "undated",
                         F.col("median_age_days").cast("double"), "max_age_days", "late_share")
