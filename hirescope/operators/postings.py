"""Posting cleaning, fingerprinting, deduplication and skill tagging.

The unique-postings plan is: scan -> clean -> fingerprint -> keep the lowest
id per fingerprint -> tag. Its only shuffle is on the fingerprint, and it is
skew-safe: Spark keeps the first row per fingerprint inside each map task
before the exchange (a partial window group limit), so even a fingerprint
holding a third of all rows sends one row per task through the shuffle.
Tagging runs after deduplication so the 47 regular expressions only see
unique postings.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions.skills import SkillEntry, tag_skills, word_starts
from hirescope.functions.text import FINGERPRINT_SEPARATOR, clean_text, fingerprint, market, tag_text

CLEANED_FIELDS = ("title", "company", "description")


def clean_postings(postings: DataFrame, fields=CLEANED_FIELDS) -> DataFrame:
    """Add ``<field>_clean`` for each text field; cleaned values are never NULL."""
    return postings.withColumns({f"{f}_clean": clean_text(F.col(f)) for f in fields})


def with_fingerprint(cleaned: DataFrame) -> DataFrame:
    """Add ``dedup_hash`` from the cleaned title, company, description and the market."""
    return cleaned.withColumn(
        "dedup_hash",
        fingerprint("title_clean", "company_clean", "country", "description_clean"))


def fingerprint_postings(postings: DataFrame) -> DataFrame:
    """Clean and fingerprint raw postings in one narrow (shuffle-free) step."""
    return with_fingerprint(clean_postings(postings))


def keep_first(df: DataFrame, key: str = "dedup_hash", order: str = "id") -> DataFrame:
    """One row per ``key``: the row with the lowest ``order`` value.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so duplicates are dropped map-side.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).asc())
    return (df.withColumn("_first", F.row_number().over(w))
            .filter(F.col("_first") == 1)
            .drop("_first"))


def unseen(candidates: DataFrame, seen: DataFrame, key: str = "dedup_hash") -> DataFrame:
    """Rows of ``candidates``, a stored table, whose key ``seen`` does not hold.

    The keys in common are found first. Where the candidates are few, which
    Spark tells from their stored size, they are sent to the seen keys; those
    are read, but never moved.
    """
    repeated = seen.select(key).join(candidates.select(key), key, "left_semi")
    return candidates.join(repeated, key, "left_anti")


def unique_postings(postings: DataFrame) -> DataFrame:
    """Cleaned, fingerprinted postings, one per fingerprint (lowest id wins)."""
    return keep_first(fingerprint_postings(postings))


def possible_duplicates(postings: DataFrame, markets) -> DataFrame:
    """The postings that can share a fingerprint with one of the given markets; the others need no cleaning.

    The market is part of the fingerprint. Only where a text holds the character
    of its separator could two markets' postings spell the same one.
    """
    separated = [F.contains(F.col(c), F.lit(FINGERPRINT_SEPARATOR[0])) for c in ("country", *CLEANED_FIELDS)]
    wanted = reduce(Column.__or__, [F.coalesce(c, F.lit(False)) for c in (market("country").isin(*markets), *separated)])
    return postings.where(wanted)


def tag_postings(cleaned: DataFrame, dictionary: list[SkillEntry]) -> DataFrame:
    """Add ``matched_skills`` (sorted names) and ``skills_count``."""
    with_text = cleaned.withColumn("_tag_text", tag_text(F.col("title_clean"), F.col("description_clean")))
    searched = with_text.withColumns({"_tag_lower": F.lower("_tag_text"),
                                      "_tag_starts": word_starts(F.col("_tag_text"), dictionary)})
    tags = tag_skills(F.col("_tag_text"), dictionary, F.col("_tag_lower"), F.col("_tag_starts"))
    return (searched.withColumn("matched_skills", tags)
            .drop("_tag_text", "_tag_lower", "_tag_starts")
            .withColumn("skills_count", F.size("matched_skills")))


def tagged_unique_postings(postings: DataFrame, dictionary: list[SkillEntry],
                           keep: list[str] | None = None) -> DataFrame:
    """Unique postings with their tags; only the columns tagging needs (and ``keep``) are carried."""
    narrow = postings.select("id", "country", "title", "company", "description", *(keep or []))
    return tag_postings(unique_postings(narrow), dictionary)


def posting_tags(tagged: DataFrame) -> DataFrame:
    """Exploded tags: one (id, country, skill) row per tag of a posting.

    ``explode_outer`` plus a filter on the produced column keeps Catalyst from
    inferring a ``size(tags) > 0`` predicate and pushing it below the tagging
    projection, which would evaluate every pattern twice.
    """
    return (tagged.select("id", "country", F.explode_outer("matched_skills").alias("skill"))
            .filter(F.col("skill").isNotNull()))
