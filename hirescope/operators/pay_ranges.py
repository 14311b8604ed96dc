"""The range in which four of five comparable jobs pay.

A level for each market and an effect for each skill place a job on the pay
scale; how far real jobs lie from their place gives the range. To judge a job
by effects it helped to learn would make ranges too narrow. So the effects are
learned five times, each time without one fifth of the jobs, and that fifth is
compared with them. All five fits come from the same sums, counted once.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.hashing import FOLDS, fold_of
from hirescope.operators.premium import effects, pair_sums
from hirescope.operators.ranking import exact_quantiles

LOW, HIGH = 0.1, 0.9


def _features(market: str, skills: str) -> Column:
    return F.concat(F.transform(skills, lambda s: F.concat(F.lit("skill "), s)), F.array(F.concat(F.lit("market "), F.col(market))))


def _expected(features: Column, learned: dict[str, float]) -> Column:
    """Sum of the effects of all features; skills never seen add nothing, a market never seen gives NULL."""
    known = F.create_map(*[F.lit(x) for pair in sorted(learned.items()) for x in pair]) if learned else F.create_map().cast("map<string,double>")
    return F.aggregate(features, F.lit(0.0), lambda total, f: total + F.coalesce(
        F.try_element_at(known, f), F.when(f.startswith("skill "), F.lit(0.0))))


def pay_ranges(kinds: DataFrame, paid: DataFrame) -> DataFrame:
    """``pay_low`` and ``pay_high`` for every row of ``kinds`` (country, skills), in the pay's own currency.

    ``paid`` holds id, country, skills and pay (0 or more) of the jobs to learn
    from; it is read several times. Markets without any such job get NULL.
    """
    rows = paid.select(fold_of(F.col("id")).alias("fold"), "country", _features("country", "skills").alias("features"), F.log1p("pay").alias("y"))
    # Bounded by the pairs of dictionary skills, five times over.
    parts = pair_sums(rows, "features", "y", "fold").collect()
    fits = []
    for left_out in [None, *range(FOLDS)]:
        sums = defaultdict(lambda: {"n": 0, "y": 0.0})
        for r in parts:
            if r["fold"] != left_out:
                sums[r["a"], r["b"]]["n"] += r["n"]
                sums[r["a"], r["b"]]["y"] += r["y"]
        sums = [{"a": a, "b": b, **s} for (a, b), s in sums.items()]
        fits.append(effects(sums, {s["a"] for s in sums if s["a"].startswith("skill ")}))
    whole, *by_fold = fits
    unseen = F.lit(None).cast("double")
    for fold, learned in enumerate(by_fold):
        unseen = F.when(F.col("fold") == fold, _expected(F.col("features"), learned)).otherwise(unseen)
    # A market whose jobs are all in one fold is compared with the fit on everything.
    off = rows.select("country", (F.col("y") - F.coalesce(unseen, _expected(F.col("features"), whole))).alias("off"))
    spread = exact_quantiles(off, ["country"], "off", {"low": LOW, "high": HIGH})
    placed = kinds.withColumn("place", _expected(_features("country", "skills"), whole)).join(spread, "country", "left")
    low, high = (F.greatest(F.expm1(F.col("place") + F.col(c)), F.lit(0.0)) for c in ("low", "high"))
    # NULL, and not 0, where nothing is known.
    known = F.col("place").isNotNull() & F.col("low").isNotNull()
    return placed.select(*kinds.columns, F.when(known, low).alias("pay_low"), F.when(known, high).alias("pay_high"))
