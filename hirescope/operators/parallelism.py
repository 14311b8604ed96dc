"""Keeping CPU-heavy row work spread over every core."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_rows(df: DataFrame) -> DataFrame:
    """Give CPU-heavy per-row work at least one partition per core.

    Markup stripping, hashing and 47 regular expressions per posting cost far
    more than reading the rows. A large input already scans as many more
    partitions than cores and passes through unchanged; a small one stored as
    a single row group would otherwise be processed by one task, so it is
    redistributed round-robin first.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
