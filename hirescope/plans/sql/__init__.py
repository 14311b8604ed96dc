"""Reference SQL that states what some queries return, for cross-checking.

Each ``<name>.sql`` file is a standalone DuckDB query over the stored tables
registered as views under their table names. The queries are independent
formulations of the same results, used by the test suite to check the Spark
plans row for row.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text for query ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
