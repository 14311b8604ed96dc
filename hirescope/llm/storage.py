"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.session import checkpoint_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: a lost executor costs only the tasks it was
    running, and a table that several later steps read is computed once. Every
    call writes to a folder of its own; the folder's owner decides when
    checkpoints are cleared.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def joinable(table: DataFrame, row_bytes: int, most_bytes: int = 32 << 20) -> DataFrame:
    """``table`` with a broadcast hint if its rows, counted now, fit in ``most_bytes``; else as it is.

    Meant for narrow written tables that a join with whole texts would
    otherwise shuffle the texts for. Larger ones are joined by shuffle.
    """
    return F.broadcast(table) if table.count() * row_bytes <= most_bytes else table
