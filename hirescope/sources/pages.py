"""Landed search-result pages: parsing, quarantine and flattening to postings.

A page body is a JSON object whose ``results`` array holds posting records.
Bodies are parsed once into Spark's VARIANT type (``try_parse_json``), so a
truncated or empty body becomes NULL instead of failing the load, and fields
are read by path with ``try_variant_get``: a missing key or an explicit JSON
null gives a NULL field, never a dropped record or page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.text import sealed_json

REJECT_UNPARSEABLE = "unparseable"
REJECT_NO_RESULTS = "no_results"
INGEST_SOURCE = "jobfeed"

ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
JSON_NUMBER = r"^-?[0-9]"
JSON_OBJECT = r"^\s*\{"


def _parsed(pages: DataFrame) -> DataFrame:
    body = F.col("body")
    text, seal = sealed_json(body)
    wrapped = F.try_parse_json(text)
    v = F.try_variant_get(wrapped, "$[0]", "variant")
    is_object = (v.isNotNull() & F.coalesce(F.try_variant_get(wrapped, "$[1]", "string") == seal, F.lit(False))
                 & body.rlike(JSON_OBJECT))
    results = F.try_variant_get(v, "$.results", "array<variant>")
    return pages.select("*", F.when(is_object, v).alias("_v"), is_object.alias("_object"),
                        F.when(is_object, results).alias("_results"))


def rejected_pages(pages: DataFrame) -> DataFrame:
    """Pages that cannot be loaded, with the reason: unparseable body or no results array."""
    p = _parsed(pages)
    reason = (F.when(~F.col("_object"), F.lit(REJECT_UNPARSEABLE))
              .when(F.col("_results").isNull(), F.lit(REJECT_NO_RESULTS)))
    return (p.select("page_id", "country", "fetched_at", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def _number(v: Column, path: str) -> Column:
    raw = F.to_json(F.try_variant_get(v, path, "variant"))
    return F.when(raw.rlike(JSON_NUMBER), F.try_variant_get(v, path, "decimal(12,2)"))


def flatten_pages(pages: DataFrame) -> DataFrame:
    """One row per object element of each readable page's results, with its 0-based index.

    Columns: page_id, pos, country (the page's, as stored), api_id, title,
    company, location, salary_min, salary_max, description, posted_date,
    raw_json (the record as JSON text).
    """
    p = _parsed(pages).filter(F.col("_results").isNotNull())
    records = p.select("page_id", "country", F.posexplode("_results").alias("pos", "_r"))
    raw = F.to_json(F.col("_r"))
    r = F.col("_r")
    created = F.substring(F.try_variant_get(r, "$.created", "string"), 1, 10)
    return (records.filter(raw.rlike(JSON_OBJECT))
            .select(
                "page_id", F.col("pos").cast("int"), "country",
                F.try_variant_get(r, "$.id", "string").alias("api_id"),
                F.try_variant_get(r, "$.title", "string").alias("title"),
                F.try_variant_get(r, "$.company.display_name", "string").alias("company"),
                F.try_variant_get(r, "$.location.display_name", "string").alias("location"),
                _number(r, "$.salary_min").alias("salary_min"),
                _number(r, "$.salary_max").alias("salary_max"),
                F.try_variant_get(r, "$.description", "string").alias("description"),
                F.when(created.rlike(ISO_DATE), F.try_to_date(created, "yyyy-MM-dd")).alias("posted_date"),
                raw.alias("raw_json")))
