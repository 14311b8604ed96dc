"""Turning landed result pages into job_postings rows with increasing ids.

Ids continue above the stored maximum in (page_id, pos) order. A global
``row_number`` would pull every row into one task, so each row's id is built
from an exact running count of output rows per page (the bucketed operator
in ``ranking``) plus its rank inside its own page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.operators.ranking import cumulative_by_value
from hirescope.sources.pages import INGEST_SOURCE, flatten_pages

POSTING_COLUMNS = ["page_id", "pos", "id", "source", "country", "title", "company", "location",
                   "salary_min", "salary_max", "description", "posted_date", "scraped_at", "raw_json"]


def number_rows(rows: DataFrame, id_base: Column) -> DataFrame:
    """Add ``id`` = id_base + rank of (page_id, pos) among ``rows``, starting at 1."""
    per_page = rows.groupBy("page_id").agg(F.count(F.lit(1)).alias("n"))
    cum = cumulative_by_value(per_page, [], "page_id", {"n": F.col("n")})
    before = cum.select("page_id", (F.col("cum_n") - F.col("n")).alias("_before"))
    within = F.row_number().over(Window.partitionBy("page_id").orderBy("pos"))
    return (rows.join(before, "page_id")
            .withColumn("id", (id_base + F.col("_before") + within).cast("bigint"))
            .drop("_before"))


def page_records(pages: DataFrame) -> DataFrame:
    """Records of readable pages that have a market; repeated pages and ads are all kept."""
    return flatten_pages(pages).filter(F.col("country").isNotNull())


def postings_from_records(records: DataFrame, id_base: Column, loaded_at: Column | None = None) -> DataFrame:
    """Number flattened page records and shape them as job_postings rows."""
    numbered = number_rows(records, id_base)
    return numbered.select(
        "page_id", "pos", "id", F.lit(INGEST_SOURCE).alias("source"), "country", "title", "company",
        "location", "salary_min", "salary_max", "description", "posted_date",
        (loaded_at if loaded_at is not None else F.current_timestamp()).alias("scraped_at"),
        "raw_json")


def postings_from_pages(pages: DataFrame, id_base: Column, loaded_at: Column | None = None) -> DataFrame:
    """Flatten readable pages with a market, number the records, and shape them as postings.

    Pages without a country are dropped before numbering; repeated pages and
    repeated ads are all kept (deduplication happens downstream).
    """
    return postings_from_records(page_records(pages), id_base, loaded_at)


def stored_max_id(postings: DataFrame) -> Column:
    """Scalar: the highest stored posting id, 0 for an empty table."""
    return postings.agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint")).scalar()
