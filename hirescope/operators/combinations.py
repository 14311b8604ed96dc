"""Combinations of skills that employers ask for together, of any size.

Every part of a frequent combination is frequent too, so a list of all frequent
sets repeats itself without end: thirty skills that always come together have a
thousand million subsets. Only closed sets are told, those that no further
skill accompanies on every posting; the others follow from them.

The search starts from what all postings of a market share and adds one skill
at a time. The postings that hold the grown set are summed up, and the bits
that all of them have in common are the closed set it belongs to. A set counts
only where growth leaves the skills before the added one as they were, which
finds each closed set exactly once. Postings with equal skills are one row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.text import market
from hirescope.operators.learning_path import WORD_BITS, bit_masks
from hirescope.session import checkpoint_dir

LEAST_JOBS = 10
LEAST_SHARE_PCT = 1


def _places(masks: Sequence[Column], n: int) -> Column:
    """The places of all set bits, ascending."""
    return F.filter(F.lit(list(range(n))), lambda p: reduce(Column.__or__, [
        p.between(i * WORD_BITS, (i + 1) * WORD_BITS - 1) & (F.getbit(m, F.pmod(p, F.lit(WORD_BITS))) == 1)
        for i, m in enumerate(masks)]))


def _before(place: Column, word: int) -> Column:
    """A mask of all places in a word that stand before ``place``."""
    bits = F.least(F.greatest(place - word * WORD_BITS, F.lit(0)), F.lit(WORD_BITS))
    return F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1


def _closed_sets(rows: DataFrame, n: int, words: int) -> DataFrame:
    """Closed sets (masks ``c0``...) and their ``jobs``, from distinct sets (``country``, ``least``, ``t0``..., ``jobs``)."""
    closed, sets = [f"c{i}" for i in range(words)], [f"t{i}" for i in range(words)]
    shared = [F.bit_and(t).alias(c) for t, c in zip(sets, closed)]
    start = (rows.groupBy("country", "least").agg(F.sum("jobs").alias("jobs"), *shared)
             .where(F.col("jobs") >= F.col("least")).select("country", "jobs", *closed).checkpoint())
    found, grown_by = start, F.lit(-1)
    held = rows.join(start.drop("jobs"), "country").withColumn("grown_by", grown_by)
    while True:
        further = [F.col(t).bitwiseAND(F.bitwise_not(F.col(c))) for t, c in zip(sets, closed)]
        steps = (held.withColumn("place", F.explode(F.filter(_places(further, n), lambda p: p > F.col("grown_by"))))
                 .drop("grown_by").checkpoint())
        old = [F.col(c).alias(f"old_{c}") for c in closed]
        kept_before = reduce(Column.__and__, [
            F.col(c).bitwiseAND(F.bitwise_not(F.col(f"old_{c}"))).bitwiseAND(_before(F.col("place"), i)) == 0
            for i, c in enumerate(closed)])
        grown = (steps.groupBy("country", "least", "place", *old).agg(F.sum("jobs").alias("jobs"), *shared)
                 .where((F.col("jobs") >= F.col("least")) & kept_before).drop("least").checkpoint())
        if grown.isEmpty():
            return found
        found = found.unionByName(grown.select("country", "jobs", *closed))
        held = (steps.withColumnsRenamed({c: f"old_{c}" for c in closed})
                .join(grown.drop("jobs"), ["country", "place", *[f"old_{c}" for c in closed]])
                .select("country", "least", "jobs", *sets, *closed, F.col("place").alias("grown_by")))


def skill_combinations(tagged: DataFrame, names: Sequence[str], least_jobs: int = LEAST_JOBS,
                       least_share_pct: int = LEAST_SHARE_PCT) -> DataFrame:
    """Closed sets of two or more skills that enough postings of a market hold.

    ``tagged`` has country and skills (distinct, all in ``names``) of unique
    postings. ``lift`` is how many times more often the skills meet than they
    would by chance. Rows without a country are left out.
    """
    checkpoint_dir(tagged.sparkSession)
    names = sorted(names)
    words = max(1, -(-len(names) // WORD_BITS))
    if not names:
        names = [""]
    masks = [m.alias(f"t{i}") for i, m in enumerate(bit_masks(F.col("skills"), names))]
    # Texts are tagged once, for the totals and for the search.
    sets = (tagged.where(F.col("country").isNotNull())
            .groupBy(market("country").alias("country"), F.sort_array("skills").alias("skills"))
            .agg(F.count("*").alias("jobs")).checkpoint())
    totals = sets.groupBy("country").agg(F.sum("jobs").alias("total"))
    single = (sets.select("country", "jobs", F.explode("skills").alias("skill"))
              .groupBy("country", "skill").agg(F.sum("jobs").alias("n")))
    # One row a market, with one entry for each dictionary skill at most.
    counted = single.groupBy("country").agg(F.map_from_entries(F.collect_list(F.struct("skill", "n"))).alias("counts"))
    least = F.greatest(F.lit(least_jobs), F.ceil(F.col("total") * least_share_pct / 100)).cast("long")
    markets = totals.join(counted, "country").withColumn("least", least).checkpoint()
    # A skill that is rare by itself is in no frequent set.
    frequent = F.filter("skills", lambda s: F.col("counts")[s] >= F.col("least"))
    rows = (sets.join(markets, "country").select("country", "least", "jobs", frequent.alias("skills"))
            .select("country", "least", "jobs", *masks)
            .groupBy("country", "least", *[f"t{i}" for i in range(words)]).agg(F.sum("jobs").alias("jobs")).checkpoint())
    places = _places([F.col(f"c{i}") for i in range(words)], len(names))
    told = (_closed_sets(rows, len(names), words)
            .select("country", "jobs", F.transform(places, lambda p: F.get(F.lit(names), p)).alias("skills"))
            .where(F.size("skills") > 1).join(markets, "country"))
    by_chance = F.aggregate("skills", F.lit(1.0), lambda share, s: share * F.col("counts")[s] / F.col("total"))
    return told.select("country", F.array_join("skills", " + ").alias("skills"), F.size("skills").alias("size"),
                       F.col("jobs").alias("job_count"), (F.col("jobs") / F.col("total") / by_chance).alias("lift"))
