"""Schemas of the stored tables and a projected, schema-enforced reader.

Every table is one Parquet dataset named ``<name>.parquet`` (a file or a
folder of part files) inside a tables folder. Reading with an explicit schema
skips inference, and because reads stay lazy, Catalyst prunes columns and
pushes filters into the Parquet scan of whatever query uses them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

JOB_POSTINGS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("salary_min", T.DecimalType(12, 2)),
    T.StructField("salary_max", T.DecimalType(12, 2)),
    T.StructField("description", T.StringType()),
    T.StructField("posted_date", T.DateType()),
    T.StructField("scraped_at", T.TimestampType()),
    T.StructField("raw_json", T.StringType()),
])

RESULT_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

JOB_SKILLS = T.StructType([
    T.StructField("job_id", T.LongType()),
    T.StructField("skill_id", T.IntegerType()),
])

SKILLS = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
])

SKILL_PATTERNS = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("skill", T.StringType()),
    T.StructField("pattern", T.StringType()),
])

MODEL_RUNS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("trained_at", T.TimestampType()),
    T.StructField("model_type", T.StringType()),
    T.StructField("mae", T.DecimalType(12, 4)),
    T.StructField("rmse", T.DecimalType(12, 4)),
    T.StructField("notes", T.StringType()),
])

DRIFT_REPORTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("run_date", T.TimestampType()),
    T.StructField("feature_drift_pct", T.DecimalType(8, 4)),
    T.StructField("target_drift", T.BooleanType()),
    T.StructField("alert_triggered", T.BooleanType()),
    T.StructField("report_json", T.StringType()),
])

SALARY_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("country", T.StringType()),
    T.StructField("skills", T.ArrayType(T.StringType())),
])

SCHEMAS = {
    "job_postings": JOB_POSTINGS,
    "result_pages": RESULT_PAGES,
    "job_skills": JOB_SKILLS,
    "skills": SKILLS,
    "skill_patterns": SKILL_PATTERNS,
    "model_runs": MODEL_RUNS,
    "drift_reports": DRIFT_REPORTS,
    "salary_requests": SALARY_REQUESTS,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazily scan one stored table with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


class Tables:
    """The tables of one dataset folder, read on demand.

    These are the stored ones, unless the session asks for what jobs published
    (see ``hirescope.sources.published``).
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        # Published tables are found through the writers, which need the schemas above.
        from hirescope.sources.published import current_table, reads_published

        stored = read_table(self.spark, self.tables_dir, name)
        if not reads_published(self.spark):
            return stored
        return current_table(self.spark, self.tables_dir, name, stored)


def register_views(spark: SparkSession, tables_dir: str, names=None) -> list[str]:
    """Register the tables as temporary views under their own names.

    Lets analysts query them with SQL, including named parameters, e.g.
    ``spark.sql("SELECT * FROM job_postings WHERE country = :c", args={"c": "gb"})``.
    """
    registered = []
    for name in names or SCHEMAS:
        getattr(Tables(spark, tables_dir), name).createOrReplaceTempView(name)
        registered.append(name)
    return registered
