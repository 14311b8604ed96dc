"""Skill-demand operators over stored posting-skill links.

``skill_mentions`` is the base of every demand query: distinct links joined
to skill names and the posting's market. Links are de-duplicated with a hash
aggregate (partial aggregation collapses repeated pairs map-side, so a hot
pair cannot skew the join), the skills dictionary is small enough for Spark's
size-checked automatic broadcast, and postings contribute only (id, country).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions.text import market

DEMAND_MARKETS = ("gb", "us", "in")


def skill_mentions(job_skills: DataFrame, skills: DataFrame, postings: DataFrame) -> DataFrame:
    """(job_id, skill_id, skill, country) for each distinct link whose job and skill exist."""
    links = job_skills.select("job_id", "skill_id").distinct()
    names = skills.select(F.col("id").alias("skill_id"), F.col("name").alias("skill"))
    markets = postings.select(F.col("id").alias("job_id"), market(F.col("country")).alias("country"))
    return (links.join(names, "skill_id")
            .join(markets, "job_id")
            .select("job_id", "skill_id", "skill", "country"))


def country_skill_counts(mentions: DataFrame) -> DataFrame:
    """Postings per observed (market, skill); mentions without a market are left out."""
    return (mentions.filter(F.col("country").isNotNull())
            .groupBy("country", "skill")
            .agg(F.count(F.lit(1)).alias("job_count")))


def country_skill_grid(mentions: DataFrame) -> DataFrame:
    """Zero-filled market x skill counts in long form.

    Markets with a mention times skills mentioned anywhere. The skill axis is
    bounded by the dictionary, so counts are pivoted to one column per
    mentioned skill (absent pairs become 0) and unpivoted back to long form.
    """
    counts = country_skill_counts(mentions)
    names = distinct_skill_names(mentions)
    if not names:
        return counts.select("country", "skill", "job_count").limit(0)
    wide = counts.groupBy("country").pivot("skill", names).agg(F.first("job_count"))
    filled = wide.select("country", *[F.coalesce(F.col(f"`{n}`"), F.lit(0)).alias(n) for n in names])
    long = filled.unpivot("country", [F.col(f"`{n}`") for n in names], "skill", "job_count")
    return long.select("country", "skill", F.col("job_count").cast("bigint"))


def distinct_skill_names(mentions: DataFrame) -> list[str]:
    """Mentioned skill names in binary order: at most the names of the skills dictionary."""
    return [r["skill"] for r in mentions.select("skill").distinct().orderBy("skill").collect()]


def rank_within(counts: DataFrame, group: str, k: int, count_col: str = "job_count",
                name_col: str = "skill") -> DataFrame:
    """Top ``k`` rows per ``group`` by count descending, then name ascending."""
    w = Window.partitionBy(group).orderBy(F.col(count_col).desc(), F.col(name_col).asc())
    return (counts.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select(group, F.col("rank").cast("int"), name_col, count_col))


def top_skills(mentions: DataFrame, k: int = 15) -> DataFrame:
    """Most mentioned skills over all markets; unmentioned skills never appear."""
    return (mentions.groupBy("skill").agg(F.count(F.lit(1)).alias("job_count"))
            .orderBy(F.col("job_count").desc(), F.col("skill").asc())
            .limit(k))


def validate_market(code: str, allowed=DEMAND_MARKETS) -> str:
    """Normalise a requested market code or reject it."""
    normalised = (code or "").strip().lower()
    if normalised not in allowed:
        raise ValueError(f"unsupported country {code!r}; expected one of {', '.join(allowed)}")
    return normalised


def top_skills_in_country(mentions: DataFrame, country: str, k: int = 12) -> DataFrame:
    """Most mentioned skills within one validated market."""
    code = validate_market(country)
    return top_skills(mentions.filter(F.col("country") == F.lit(code)), k)


def cooccurring_skills(mentions: DataFrame, skill: str, k: int = 8) -> DataFrame:
    """Skills most often mentioned in the same posting as ``skill`` (exact name)."""
    with_skill = mentions.filter(F.col("skill") == F.lit(skill)).select("job_id")
    others = (mentions.join(with_skill, "job_id", "left_semi")
              .filter(F.col("skill") != F.lit(skill)))
    return (others.groupBy("skill").agg(F.count(F.lit(1)).alias("co_occurrences"))
            .orderBy(F.col("co_occurrences").desc(), F.col("skill").asc())
            .limit(k))


def salary_range(lo: Column, hi: Column) -> Column:
    """'min - max' with each bound's two decimals; NULL when either is missing."""
    return F.concat(lo.cast("string"), F.lit(" - "), hi.cast("string"))


def matching_jobs(postings: DataFrame, mentions: DataFrame, country: str,
                  skill_names: list[str], k: int = 10) -> DataFrame:
    """Newest postings of a market that mention any requested skill, each once."""
    code = validate_market(country)
    wanted = (mentions.filter(F.col("skill").isin(list(skill_names)))
              .select(F.col("job_id").alias("id")))
    rows = (postings.filter(market(F.col("country")) == F.lit(code))
            .join(wanted, "id", "left_semi"))
    return (rows.select(
                "id", "title", "company", "location",
                salary_range(F.col("salary_min"), F.col("salary_max")).alias("salary_range"),
                "description")
            .orderBy(F.col("id").desc())
            .limit(k))


def list_skills(skills: DataFrame) -> DataFrame:
    """Every skill name with its picker position: by lower name, ties by name."""
    w = Window.orderBy(F.lower("name"), F.col("name"))
    return skills.select(F.row_number().over(w).cast("int").alias("position"), "name")


def skill_sets(mentions: DataFrame) -> DataFrame:
    """(job_id, skills): sorted distinct mentioned names per posting with a mention.

    A posting has at most one row per dictionary skill after the distinct
    links, so each collected set is bounded by the dictionary size.
    """
    return (mentions.groupBy("job_id")
            .agg(F.sort_array(F.collect_set("skill")).alias("skills")))


def popular_skills(mentions: DataFrame, min_postings: int = 10) -> DataFrame:
    """Skills mentioned by at least ``min_postings`` postings."""
    return (mentions.groupBy("skill").agg(F.count(F.lit(1)).alias("job_count"))
            .filter(F.col("job_count") >= min_postings))


def skill_correlation(mentions: DataFrame, min_postings: int = 10) -> DataFrame:
    """Pearson correlation of the 0/1 flags of every pair of popular skills.

    The population is every posting with at least one mention. Only counts
    are needed: corr = (N n_ab - n_a n_b) / sqrt(n_a (N - n_a) n_b (N - n_b)).
    Postings are first reduced to their set of popular skills and identical
    sets are counted together; each distinct set then gives the pairs it
    holds, with its count as weight. Pairs that never meet count as 0.
    """
    counts = popular_skills(mentions, min_postings).select("skill", "job_count").orderBy("skill").collect()
    total = mentions.select("job_id").distinct().agg(F.count(F.lit(1))).first()[0]
    names = F.array(*[F.lit(r["skill"]) for r in counts]).cast("array<string>")
    sizes = F.array(*[F.struct(F.lit(r["skill"]).alias("skill"), F.lit(float(r["job_count"])).alias("n")) for r in counts])
    popular = F.array_intersect(names, F.collect_set("skill"))
    sets = (mentions.groupBy("job_id").agg(popular.alias("held")).where(F.size("held") > 1)
            .groupBy("held").agg(F.count(F.lit(1)).alias("w")))
    met = (sets.select("w", "held", F.posexplode("held").alias("i", "skill_a"))
           .select("w", "skill_a", F.explode(F.slice("held", F.col("i") + 2, F.size("held"))).alias("skill_b"))
           .groupBy("skill_a", "skill_b").agg(F.sum("w").cast("double").alias("n_ab")))
    if len(counts) < 2:
        return met.select("skill_a", "skill_b", F.lit(None).cast("double").alias("corr")).limit(0)
    grid = (mentions.sparkSession.range(1).select(F.posexplode(sizes).alias("i", "a"))
            .select("a", F.explode(F.slice(sizes, F.col("i") + 2, len(counts))).alias("b"))
            .select(F.col("a.skill").alias("skill_a"), F.col("b.skill").alias("skill_b"),
                    F.col("a.n").alias("n_a"), F.col("b.n").alias("n_b")))
    every, n_a, n_b = F.lit(float(total)), F.col("n_a"), F.col("n_b")
    spread = F.sqrt(n_a * (every - n_a) * n_b * (every - n_b))
    covered = every * F.coalesce("n_ab", F.lit(0.0)) - n_a * n_b
    return (grid.join(met, ["skill_a", "skill_b"], "left")
            .select("skill_a", "skill_b", F.when(spread > 0, covered / spread).alias("corr")))


def high_value_skills(job_skills: DataFrame, skills: DataFrame, postings: DataFrame,
                      markets=("gb", "us"), min_postings: int = 10, k: int = 15) -> DataFrame:
    """Skills with the highest mean USD salary over salaried gb/us postings.

    Postings count when their stored country is exactly one of ``markets`` and
    both bounds are present; values stay exact decimals until the rounded mean.
    """
    links = job_skills.select("job_id", "skill_id").distinct()
    names = skills.select(F.col("id").alias("skill_id"), F.col("name").alias("skill"))
    mid = ((F.col("salary_min") + F.col("salary_max")) / F.lit(2)).cast("decimal(13,3)")
    value = F.when(F.col("country") == F.lit("gb"), mid * F.lit(1.27).cast("decimal(3,2)")).otherwise(mid)
    salaried = (postings.filter(F.col("country").isin(*markets)
                                & F.col("salary_min").isNotNull() & F.col("salary_max").isNotNull())
                .select(F.col("id").alias("job_id"), value.alias("value")))
    per_skill = (links.join(names, "skill_id").join(salaried, "job_id")
                 .groupBy("skill").agg(F.round(F.avg("value"), 2).cast("decimal(20,2)").alias("avg_salary_usd"),
                                       F.count(F.lit(1)).alias("sample_size")))
    return (per_skill.filter(F.col("sample_size") >= min_postings)
            .orderBy(F.col("avg_salary_usd").desc(), F.col("skill").asc())
            .limit(k))


def company_skill_demand(tagged: DataFrame, k: int = 5, collation: str = "UNICODE_CI_AI") -> DataFrame:
    """Top ``k`` tagged skills per company (case and accent variants merged).

    Exact spellings are counted first, which combines map-side, so a company
    holding a large share of postings does not skew the merge and the ranking.
    """
    named = tagged.filter(F.col("company").isNotNull() & (F.col("company") != F.lit("")))
    exact = (named.select("company", F.explode_outer("matched_skills").alias("skill"))
             .groupBy("company", "skill").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("_company", F.collate(F.col("company"), collation)))
    spelling = exact.groupBy("_company").agg(F.min("company").alias("company"))
    counts = (exact.filter(F.col("skill").isNotNull())
              .groupBy("_company", "skill").agg(F.sum("n").alias("job_count")))
    ranked = rank_within(counts, "_company", k)
    return (ranked.join(spelling, "_company")
            .select("company", "rank", "skill", "job_count"))


def skill_trend_by_month(tags: DataFrame) -> DataFrame:
    """Mentions per (market, skill, month of posted_date) and the change from the previous month seen.

    ``tags`` holds one (id, country, posted_date, skill) row per tag of a
    unique posting. Each (market, skill) series has one row per month, so the
    ``lag`` window works on small per-series partitions.
    """
    monthly = (tags.select(F.lower(F.trim("country")).alias("country"), "skill",
                           F.trunc("posted_date", "month").alias("month"))
               .filter(F.col("country").isNotNull() & F.col("month").isNotNull())
               .groupBy("country", "skill", "month").agg(F.count(F.lit(1)).alias("job_count")))
    w = Window.partitionBy("country", "skill").orderBy("month")
    previous = F.lag("job_count").over(w)
    return monthly.select("country", "skill", "month", "job_count", previous.alias("previous_count"),
                          (F.col("job_count") - previous).alias("change"))
