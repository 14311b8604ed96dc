"""Batch page ingestion against an independent SQL formulation, and its rerun safety."""

import os

import pytest
from pyspark.sql import functions as F

from hirescope.plans import ingest
from hirescope.plans.sql import reference_sql
from hirescope.sources.pages import rejected_pages
from hirescope.sources.sinks import write_once
from hirescope.sources.tables import Tables
from tests.oracle import assert_same_rows

# Every column the load writes except load time and the record's JSON text,
# whose formatting is the serializer's choice.
COMPARED = ["page_id", "pos", "id", "source", "country", "title", "company", "location",
            "salary_min", "salary_max", "description", "posted_date"]

LOADED_SQL = """
WITH flat AS ({flat}),
kept AS (SELECT * FROM flat WHERE country IS NOT NULL)
SELECT page_id, pos, ((SELECT coalesce(max(id), 0) FROM job_postings)
        + row_number() OVER (ORDER BY page_id, pos))::BIGINT AS id, 'jobfeed' AS source,
       country, title, company, location, salary_min, salary_max, description, posted_date
FROM kept
"""


@pytest.mark.parametrize("dataset", ["sf001", "odd", "sf01"])
def test_ingest_numbers_records_above_stored_max(spark, request, dataset):
    tables_dir = request.getfixturevalue(dataset)
    loaded = ingest.ingest_result_pages(spark, tables_dir).select(*COMPARED)
    flat_sql = reference_sql("flatten_result_pages").split("\n", 1)[1]
    assert_same_rows(loaded, tables_dir, LOADED_SQL.format(flat=flat_sql))


def test_ingest_rerun_replaces_its_own_load(spark, sf001):
    first = ingest.ingest_result_pages(spark, sf001).count()
    second = ingest.ingest_result_pages(spark, sf001).count()
    assert first == second > 0


@pytest.mark.parametrize("dataset", ["sf01"])
def test_rejects_match_reference(spark, request, dataset):
    tables_dir = request.getfixturevalue(dataset)
    assert_same_rows(ingest.rejected_result_pages(spark, tables_dir), tables_dir,
                     reference_sql("rejected_result_pages"))
    assert_same_rows(ingest.flatten_result_pages(spark, tables_dir), tables_dir,
                     reference_sql("flatten_result_pages"))


def test_later_pages_are_added_and_repeats_are_not(spark, sf001, tmp_path):
    tables = Tables(spark, sf001)
    pages, stored = tables.result_pages, tables.job_postings
    middle = pages.agg(F.expr("percentile_approx(page_id, 0.5)")).first()[0]

    def load(part, name):
        rows = ingest.load_pages(spark, part, stored, f"{tmp_path}/{name}/postings", f"{tmp_path}/{name}/rejects")
        return sorted(tuple(r) for r in rows.select("page_id", "pos", "id").collect())

    first = load(pages.where(F.col("page_id") <= middle), "parts")
    both = load(pages, "parts")
    assert first == both[:len(first)] and both == load(pages, "whole") == load(pages, "parts")


def test_text_after_the_object_makes_a_page_unreadable(spark):
    bodies = ['{"results": []}', '{"results": []} tail', '{"results": []}{}', " {}",
              '{"results": []}] tail', '{"results": []}, 1', '{"results": []},"x"] y', '{"results": []} ']
    pages = spark.createDataFrame([(i, "gb", None, b) for i, b in enumerate(bodies)],
                                  "page_id long, country string, fetched_at timestamp, body string")
    reasons = {r["page_id"]: r["reason"] for r in rejected_pages(pages).collect()}
    assert reasons == {1: "unparseable", 2: "unparseable", 3: "no_results", 4: "unparseable", 5: "unparseable", 6: "unparseable"}


def test_a_half_finished_write_leaves_no_duplicates(spark, tmp_path):
    path = f"{tmp_path}/table/load=0"
    spark.range(10).write.parquet(path)
    os.rename(f"{path}/_SUCCESS", f"{tmp_path}/moved")
    assert write_once(spark.range(10), path).count() == 10
    assert spark.read.parquet(f"{tmp_path}/table").count() == 10
