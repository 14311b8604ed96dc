"""How stated pay drifts, from compact profiles that can be merged.

A profile is a quantile sketch of a market's pay in one month. Sketches of new
postings merge with those kept before, so a check never reads old postings
again, and its cost and storage do not grow with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.text import market

# With this size, ranks are off by about 0.3 percent of the rows.
SKETCH_SIZE = 1000
# Steps of probability at which two profiles are compared.
STEPS = 400


def utc_month(time: str) -> Column:
    """First day of a timestamp's month in UTC, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_micros(time) / 86_400_000_000).cast("int")), "month")


def pay_profiles(postings: DataFrame, markets: tuple[str, ...] = ("gb", "us")) -> DataFrame:
    """One row per market and month of ``scraped_at``: number of postings that state both bounds, and their sketch.

    ``last_id`` is the highest posting id in it.
    """
    pay = ((F.col("salary_min") + F.col("salary_max")) / 2).cast("double")
    rows = postings.select("id", market("country").alias("country"), utc_month("scraped_at").alias("month"), pay.alias("pay"))
    return (rows.where(F.col("country").isin(*markets) & F.col("pay").isNotNull()).groupBy("country", "month")
            .agg(F.count("*").alias("rows"), F.kll_sketch_agg_double("pay", F.lit(SKETCH_SIZE)).alias("sketch"),
                 F.max("id").alias("last_id")))


def distance(a: Column, b: Column) -> Column:
    """Largest difference between the shares of two sketches at or below any value, to two steps."""
    steps = F.lit([i / STEPS for i in range(1, STEPS + 1)])

    def share(quantiles: Column, value: Column) -> Column:
        return F.size(F.filter(quantiles, lambda q: q <= value)) / STEPS

    # The outer lambda holds both lists of quantiles, so they are read from the sketches once.
    both = F.array(F.struct(F.kll_sketch_get_quantile_double(a, steps).alias("a"), F.kll_sketch_get_quantile_double(b, steps).alias("b")))
    return F.transform(both, lambda q: F.array_max(F.transform(
        F.array_union(q["a"], q["b"]), lambda v: F.abs(share(q["a"], v) - share(q["b"], v)))))[0]


def drift_history(profiles: DataFrame) -> DataFrame:
    """Per market and month: its rows, those of all earlier months, and the distance between them (NULL without any).

    Several profiles of one month count together.
    """
    months = profiles.groupBy("country", "month").agg(
        F.sum("rows").alias("new_rows"), F.kll_merge_agg_double("sketch").alias("sketch"))
    # A market has one row per month by now.
    before = months.select("country", F.col("month").alias("earlier"), F.col("new_rows").alias("rows"), F.col("sketch").alias("old"))
    compared = (months.join(before, "country").where(F.col("earlier") < F.col("month")).groupBy("country", "month")
                .agg(F.sum("rows").alias("earlier_rows"), F.kll_merge_agg_double("old").alias("old")))
    return (months.join(compared, ["country", "month"], "left")
            .select("country", "month", "new_rows", F.coalesce("earlier_rows", F.lit(0)).alias("earlier_rows"),
                    F.when(F.col("old").isNotNull(), distance(F.col("sketch"), F.col("old"))).alias("distance")))
