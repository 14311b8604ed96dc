"""Questions to the stored tables in SQL, with named parameters."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from hirescope.sources.tables import register_views

# Companies whose postings of a market want a skill; a posting linked several times counts once.
COMPANIES_WANTING_SKILL = """
SELECT company, count(*) AS job_count, max(posted_date) AS newest
FROM job_postings
WHERE lower(trim(country)) = :country
  AND id IN (SELECT job_id FROM job_skills JOIN skills ON skills.id = job_skills.skill_id WHERE name = :skill)
GROUP BY company
"""
EXAMPLE = {"country": "gb", "skill": "Python"}


def query_tables_in_sql(spark: SparkSession, tables_dir: str, statement: str = COMPANIES_WANTING_SKILL,
                        parameters: Mapping[str, object] | None = None) -> DataFrame:
    """Answer a SQL statement over the tables; by default, which companies want Python in gb.

    Every stored table has its own name, and ``:name`` in the statement stands
    for a value of ``parameters``. Values are data, whatever they contain; a
    parameter without a value is an error.
    """
    register_views(spark, tables_dir)
    if parameters is None:
        parameters = EXAMPLE if statement == COMPANIES_WANTING_SKILL else {}
    return spark.sql(statement, args=dict(parameters))
