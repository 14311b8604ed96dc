"""What earlier jobs wrote, in place of the stored tables.

By default every query reads the tables folder alone, so no job changes the
result of another. With ``spark.hirescope.readPublished`` set to true, loaded
pages, relinked skills and logged runs take part, and the jobs feed each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirescope.session import output_path
from hirescope.sources import sinks

READ_PUBLISHED_CONF = "spark.hirescope.readPublished"
# Tables that jobs publish whole, and those that they add rows to, with the folder of these rows.
REPLACED = ("skills", "job_skills")
EXTENDED = {"job_postings": "job_postings_loaded", "model_runs": "model_runs", "drift_reports": "drift_reports"}


def reads_published(spark: SparkSession) -> bool:
    return (spark.conf.get(READ_PUBLISHED_CONF, None) or "false").lower() == "true"


def newest_published(spark: SparkSession, tables_dir: str, name: str) -> DataFrame | None:
    """The newest complete run of a published table, or None where no job wrote one."""
    run = sinks.latest_run(spark, output_path(spark, tables_dir, name))
    return None if run is None else spark.read.parquet(run)


def current_table(spark: SparkSession, tables_dir: str, name: str, stored: DataFrame) -> DataFrame:
    """The stored table with what jobs published since."""
    if name in REPLACED:
        newest = newest_published(spark, tables_dir, name)
        return stored if newest is None else newest.select(*stored.columns)
    if name in EXTENDED:
        added = sinks.read_if_exists(spark, output_path(spark, tables_dir, EXTENDED[name]), stored.schema)
        return stored.unionByName(added.select(*stored.columns))
    return stored
