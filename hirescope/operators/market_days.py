"""How many different ads are open in each market on every day.

Loads come in bursts and repeat ads, so the number of rows says little about
the market. An ad counts as open from the day it was first loaded to the day it
was last loaded, and each ad is reduced to those two days before anything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions.text import market


def open_ads_by_day(fingerprinted: DataFrame) -> DataFrame:
    """One row for each market and day from its first open ad to its last, quiet days included.

    ``appeared`` and ``last_seen`` count the ads whose first and last day it
    is. Days are UTC days, whatever the session's time zone. Rows without a
    country or load time are left out.
    """
    # UTC days since 1970, as plain numbers until the end.
    day = F.floor(F.unix_seconds("scraped_at") / 86400).cast("int")
    ads = (fingerprinted.where(F.col("country").isNotNull() & F.col("scraped_at").isNotNull())
           .groupBy("dedup_hash", market("country").alias("country"))
           .agg(F.min(day).alias("first"), F.max(day).alias("last")))
    # One row per market and day from here on: windows over them grow with the calendar alone.
    changes = (ads.select("country", F.inline(F.array(
        F.struct(F.col("first").alias("day"), F.lit(1).alias("came"), F.lit(0).alias("went")),
        F.struct(F.col("last").alias("day"), F.lit(0).alias("came"), F.lit(1).alias("went")))))
        .groupBy("country", "day").agg(F.sum("came").alias("appeared"), F.sum("went").alias("last_seen")))
    in_order = Window.partitionBy("country").orderBy("day")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    still_open = F.sum(F.col("appeared") - F.col("last_seen")).over(so_far)
    quiet_until = F.coalesce(F.lead("day").over(in_order) - 1, F.col("day"))
    spans = changes.select("country", "day", "appeared", "last_seen", still_open.alias("still_open"), quiet_until.alias("until"))
    each = spans.select("*", F.explode(F.sequence("day", "until")).alias("each_day"))
    changed = F.col("each_day") == F.col("day")
    appeared, last_seen = (F.when(changed, F.col(c)).otherwise(0) for c in ("appeared", "last_seen"))
    return each.select("country", F.date_from_unix_date("each_day").alias("day"), appeared.alias("appeared"),
                       last_seen.alias("last_seen"), (F.col("still_open") + last_seen).alias("open_ads"))
