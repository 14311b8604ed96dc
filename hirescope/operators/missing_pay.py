"""Whether pay is missing at random, or depends on who hires and for what.

A salary model learns only from postings that state pay. If some companies or
titles state it more often than others, those postings are no fair sample of
their market. A chi-square test of independence tells, per market.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.text import market

# The test holds only where a group would have this many postings with pay, and without, by chance.
LEAST_EXPECTED = 5


def chi_square_tail(statistic: float, freedom: int) -> float:
    """Chance that a chi-square variable with ``freedom`` (1 or more) degrees of freedom is at least ``statistic``."""
    x = statistic / 2
    if x <= 0:
        return 1.0
    odd = freedom % 2
    powers = (i + odd / 2 for i in range(freedom // 2))
    total = math.fsum(math.exp(p * math.log(x) - x - math.lgamma(p + 1)) for p in powers)
    return min(1.0, total + (math.erfc(math.sqrt(x)) if odd else 0.0))


def tail_column(statistic: Column, freedom: Column) -> Column:
    """``chi_square_tail`` as a Spark expression; NULL for a missing statistic."""
    x, odd = statistic / 2, freedom % 2
    first = F.struct((odd / 2 * F.ln(x) - x - odd * math.lgamma(1.5)).alias("log"), F.lit(0.0).alias("total"))

    def terms(many: Column) -> Column:
        steps = F.when(many > 0, F.sequence(F.lit(1).cast("long"), many)).otherwise(F.array().cast("array<long>"))
        return F.aggregate(steps, first, lambda s, i: F.struct(
            (s["log"] + F.ln(x) - F.ln(i + odd / 2)).alias("log"), (s["total"] + F.exp(s["log"])).alias("total")),
            lambda s: s["total"])

    # All terms together make 1 less what an odd number of degrees adds; beyond 60 that is nothing, below it 250 are enough.
    rest = F.when((odd == 1) & (x < 60), 1 - terms(F.lit(250).cast("long"))).otherwise(F.lit(0.0))
    tail = F.least(F.lit(1.0), terms(F.floor(freedom / 2)) + rest)
    return F.when(statistic.isNotNull(), F.when(x <= 0, F.lit(1.0)).otherwise(tail))


def missing_pay_bias(unique: DataFrame) -> DataFrame:
    """The test for each market and factor (company, title) over cleaned unique postings.

    Values of a factor that are too rare for the test form one group together.
    ``strength`` runs from 0 (pay is missing at random) to 1 (the factor
    decides). With a single group there is nothing to compare, and
    ``statistic``, ``p_value`` and ``strength`` are NULL.
    """
    values = F.inline(F.array(*[F.struct(F.lit(f).alias("factor"), F.lower(f"{f}_clean").alias("value")) for f in ("company", "title")]))
    counts = (unique.where(F.col("country").isNotNull())
              .select(market("country").alias("country"), F.col("salary_min").isNotNull().cast("long").alias("states"), values)
              .groupBy("country", "factor", "value").agg(F.count("*").alias("n"), F.sum("states").alias("s")))
    whole = counts.groupBy("country", "factor").agg(F.sum("n").alias("postings"), F.sum("s").alias("stated"))
    n, share = F.col("n").cast("double"), F.col("stated")
    fits = ((n * share / F.col("postings") >= LEAST_EXPECTED)
            & (n * (F.col("postings") - share) / F.col("postings") >= LEAST_EXPECTED))
    groups = (counts.join(whole, ["country", "factor"])
              .groupBy("country", "factor", "postings", "stated", F.when(fits, F.col("value")).alias("value"))
              .agg(F.sum("n").alias("n"), F.sum("s").alias("s")))
    with_pay = n * share / F.col("postings")
    # What one cell has too much, the other lacks.
    distance = F.pow(F.col("s") - with_pay, F.lit(2)) * (F.try_divide(F.lit(1.0), with_pay) + F.try_divide(F.lit(1.0), n - with_pay))
    tested = (groups.groupBy("country", "factor", "postings", "stated")
              .agg(F.count("*").alias("groups"), F.sum(distance).alias("distance"))
              .withColumn("statistic", F.when(F.col("groups") > 1, F.col("distance"))))
    return tested.select("country", "factor", "postings", "stated", "groups", "statistic",
                         F.round(tail_column(F.col("statistic"), F.col("groups") - 1), 6).alias("p_value"),
                         F.sqrt(F.col("statistic") / F.col("postings")).alias("strength"))
