"""Page ingestion queries: flattened records, quarantined pages, and the batch load."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.operators.ingest import POSTING_COLUMNS, page_records, postings_from_records
from hirescope.session import output_path
from hirescope.sources import sinks
from hirescope.sources.pages import flatten_pages, rejected_pages
from hirescope.sources.tables import Tables, read_table

FLAT_COLUMNS = ["page_id", "pos", "country", "api_id", "title", "company", "location",
                "salary_min", "salary_max", "description", "posted_date"]


def flatten_result_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per posting record of every readable page, before ids are assigned."""
    return flatten_pages(Tables(spark, tables_dir).result_pages).select(*FLAT_COLUMNS)


def rejected_result_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed pages that cannot be loaded and why."""
    return rejected_pages(Tables(spark, tables_dir).result_pages)


def load_pages(spark: SparkSession, pages: DataFrame, stored_postings: DataFrame,
               postings_root: str, rejects_root: str) -> DataFrame:
    """Append the records of pages not loaded before, quarantine bad pages, and return all loaded rows.

    A load first fixes its set of pages, then writes their rows, numbered
    above every stored and loaded id. A load that broke off is finished by the
    next call, so no page is lost or loaded twice.
    """
    def plan(k: int) -> str:
        return f"{postings_root}/_pages/load={k}"

    loads = len(sinks.committed_parts(spark, f"{postings_root}/_pages", "load"))
    known = spark.read.parquet(*[plan(k) for k in range(loads)]) if loads else None
    fresh = pages if known is None else pages.join(known, "page_id", "left_anti")
    if known is None or not fresh.isEmpty():
        sinks.write_once(fresh.select("page_id").distinct(), plan(loads))
        loads += 1
    written = sinks.committed_parts(spark, postings_root, "load")
    quarantined = sinks.committed_parts(spark, rejects_root, "load")
    outputs = [f"{postings_root}/load={k}" for k in range(loads)]
    for k in sorted(set(range(loads)) - (set(written) & set(quarantined))):
        chosen = pages.join(spark.read.parquet(plan(k)), "page_id", "left_semi")
        if k not in written:
            stored = stored_postings.agg(F.max("id")).first()[0]
            earlier = spark.read.parquet(*outputs[:k]).agg(F.max("id")).first()[0] if k else None
            # Numbering reads the records twice (page counts, then rows); keeping
            # the parsed records avoids parsing every page body twice.
            records = page_records(chosen).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                base = F.lit(int(max(stored or 0, earlier or 0))).cast("bigint")
                sinks.write_once(postings_from_records(records, base).select(*POSTING_COLUMNS), outputs[k])
            finally:
                records.unpersist()
        if k not in quarantined:
            sinks.write_once(rejected_pages(chosen), f"{rejects_root}/load={k}")
    return spark.read.parquet(*outputs)


def ingest_result_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landed result pages into the postings table of this dataset's warehouse."""
    return load_pages(spark, read_table(spark, tables_dir, "result_pages"), read_table(spark, tables_dir, "job_postings"),
                      output_path(spark, tables_dir, "job_postings_loaded"),
                      output_path(spark, tables_dir, "rejected_pages"))
