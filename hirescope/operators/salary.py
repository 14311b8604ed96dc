"""Salary distribution statistics: summaries, histograms, skewness, quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.operators.joins import join_null_safe
from hirescope.operators.ranking import exact_quantiles

MEASURES = ("salary_usd", "log_salary_usd")
QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}


def long_measures(salaried: DataFrame, group: str = "market", measures=MEASURES) -> DataFrame:
    """(country, measure, value): one row per salaried posting and measure."""
    return salaried.select(F.col(group).alias("country"), *measures).unpivot(
        "country", list(measures), "measure", "value")


def salary_summary(salaried: DataFrame) -> DataFrame:
    """n, mean, sample sd, min, quartiles and max per (market, measure), to 2 dp.

    Quartiles are exact (linear interpolation between order statistics) and
    computed with the bucketed rank operator, so no market is sorted whole in
    one task.
    """
    values = long_measures(salaried)
    keys = ["country", "measure"]
    moments = values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    quartiles = exact_quantiles(values, keys, "value", QUARTILES)
    joined = join_null_safe(moments, quartiles, keys, "left")
    def r(c):
        return F.round(c, 2)

    return joined.select(
        "country", "measure", F.col("n"),
        r(F.col("mean")).alias("mean"),
        r(F.when(F.col("n") >= 2, F.col("sd"))).alias("sd"),
        r(F.col("min")).alias("min"), r(F.col("q25")).alias("q25"),
        r(F.col("median")).alias("median"), r(F.col("q75")).alias("q75"),
        r(F.col("max")).alias("max"))


def salary_histogram(salaried: DataFrame, bins: int = 40) -> DataFrame:
    """Equal-width bins over each (market, measure)'s own range; all bins listed.

    Bin b covers [min + (b-1)w, min + bw); the last bin also holds the max.
    When min equals max every value falls in bin 1 and w is 0.
    """
    keys = ["country", "measure"]
    values = long_measures(salaried).groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("times"))
    ranges = values.groupBy(*keys).agg(F.min("value").alias("lo_all"), F.max("value").alias("hi_all"))
    width = (F.col("hi_all") - F.col("lo_all")) / F.lit(float(bins))
    binned = (values.join(ranges, keys)
              .withColumn("bin", F.when(F.col("hi_all") == F.col("lo_all"), F.lit(1)).otherwise(
                  F.least(F.floor((F.col("value") - F.col("lo_all")) / width).cast("int") + 1,
                          F.lit(bins))))
              .groupBy(*keys, "bin").agg(F.sum("times").alias("n")))
    grid = (ranges.withColumn("w", width)
            .withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins)))))
    return (grid.join(binned, keys + ["bin"], "left")
            .select(*keys, F.col("bin").cast("int"),
                    (F.col("lo_all") + (F.col("bin") - 1) * F.col("w")).alias("lo"),
                    (F.col("lo_all") + F.col("bin") * F.col("w")).alias("hi"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def sample_skewness(value: str):
    """Sample-adjusted skewness G1 = g1 sqrt(n(n-1))/(n-2); NULL for n < 3 or constant values."""
    n = F.count(F.col(value))
    g1 = F.skewness(value)
    adjusted = g1 * F.sqrt(n * (n - 1)) / (n - 2)
    return F.when((n >= 3) & (F.stddev_pop(value) > 0), adjusted)


def salary_skewness(salaried: DataFrame) -> DataFrame:
    """Skewness of USD and log USD salary per market (NULL market left out)."""
    return (salaried.filter(F.col("market").isNotNull())
            .groupBy(F.col("market").alias("country"))
            .agg(F.count(F.lit(1)).alias("n"),
                 sample_skewness("salary_usd").alias("raw_skew"),
                 sample_skewness("log_salary_usd").alias("log_skew")))


def salary_quantiles_approx(salaried: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per market with rank error at most n / accuracy."""
    probs = list(QUARTILES.values())
    q = F.percentile_approx("salary_usd", probs, accuracy)
    return (salaried.filter(F.col("market").isNotNull())
            .groupBy(F.col("market").alias("country"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("country", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(QUARTILES)]))


# A USD midpoint below this is an hourly or daily figure, not an annual salary.
HOURLY_SCALE_USD = 1000.0
# A midpoint this many times above (or below) its market's median is an outlier.
OUTLIER_FACTOR = 10.0


def salary_anomalies(salaried: DataFrame) -> DataFrame:
    """Per market: salaried rows and how many have inverted, equal, hourly-scale or outlying pay.

    The market median is exact (bucketed ranks). Equal salaries of a market are
    counted together before they are compared with it.
    """
    rows = salaried.select(F.col("market").alias("country"), "salary_min", "salary_max", "salary_usd")
    medians = exact_quantiles(rows, ["country"], "salary_usd", {"median_usd": 0.5})
    counted = rows.groupBy("country", "salary_usd").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("salary_min") > F.col("salary_max")).alias("inverted"),
        F.count_if(F.col("salary_min") == F.col("salary_max")).alias("equal"))
    with_median = join_null_safe(counted, medians, ["country"], "left")
    ratio = F.try_divide(F.col("salary_usd"), F.col("median_usd"))
    outlier = (ratio > OUTLIER_FACTOR) | (ratio < 1 / OUTLIER_FACTOR)

    def rows_where(condition):
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return with_median.groupBy("country").agg(
        F.sum("n").alias("salaried"),
        F.round(F.first("median_usd"), 2).alias("median_usd"),
        F.sum("inverted").alias("inverted_bounds"), F.sum("equal").alias("equal_bounds"),
        rows_where(F.col("salary_usd") < HOURLY_SCALE_USD).alias("hourly_scale"),
        rows_where(outlier).alias("outliers"))


# Seniority and level words removed from titles before grouping, so that
# "Senior Data Engineer" and "Data Engineer" compare as one role.
SENIORITY_WORDS = ("senior", "sr", "junior", "jr", "lead", "principal", "staff", "graduate",
                   "trainee", "intern", "head", "chief", "associate")


def normalised_title(title_clean):
    """Lower-cased clean title without seniority words, white space collapsed."""
    words = "|".join(SENIORITY_WORDS)
    stripped = F.regexp_replace(F.lower(title_clean), rf"\b(?:{words})\b\.?", " ")
    return F.trim(F.regexp_replace(stripped, r"\s+", " "))


def market_salary_by_title(salaried_titles: DataFrame) -> DataFrame:
    """Per (market, normalised title): salaried postings and the exact median USD salary.

    ``salaried_titles`` holds market, title (normalised) and salary_usd of
    unique salaried postings. Groups are many and small, and equal salaries
    are counted together before the shuffle, so the built-in exact percentile fits.
    """
    rows = salaried_titles.filter(F.col("market").isNotNull()).select(
        F.col("market").alias("country"), "title", "salary_usd")
    return rows.groupBy("country", "title").agg(
        F.count(F.lit(1)).alias("postings"), F.round(F.percentile("salary_usd", 0.5), 2).alias("median_usd"))
