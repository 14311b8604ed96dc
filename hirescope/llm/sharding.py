"""Contiguous shards of nearly equal size, from prefix sums over the whole corpus.

Rows are put in one global order by a range sort. The bytes of each range, and
the bytes ahead of every row inside its range, give each row its place on one
line as long as the corpus; the line is cut at equal distances. Only one short
row per range is ever looked at in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from hirescope.llm.storage import written


def stored_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text and one for its end; null is stored like an empty text."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def _ranges(rows: DataFrame, size: Column, order_by: Sequence[Column]) -> DataFrame:
    """The rows in global order, written in ranges: each as a struct, with its size, range and place (``key``).

    The end of the key only separates equal rows, so that a value which fills
    much of the table is spread over many ranges.
    """
    lined_up = rows.select(F.struct("*").alias("row"), size.cast("long").alias("size"),
                           F.struct(*order_by, F.monotonically_increasing_id()).alias("key"))
    return written(lined_up.repartitionByRange("key").withColumn("range", F.spark_partition_id()), "ranges")


def _placed(ranges: DataFrame) -> DataFrame:
    """Number every row, and sum up the bytes ahead of it, over the whole table."""
    earlier = W.orderBy("range").rowsBetween(W.unboundedPreceding, -1)
    # One row per range: the window over all of them stays small.
    offsets = (ranges.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
               .select("range", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_ahead"),
                       F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_ahead")))
    inside = W.partitionBy("range").orderBy("key")
    return (ranges.withColumn("through", F.sum("size").over(inside.rowsBetween(W.unboundedPreceding, 0)))
            .withColumn("number", F.row_number().over(inside) - 1)
            .join(offsets, "range")
            .select("row", "size", (F.col("rows_ahead") + F.col("number")).alias("number"),
                    (F.col("bytes_ahead") + F.col("through") - F.col("size")).alias("ahead")))


def balanced_shards(rows: DataFrame, size: Column, order_by: Sequence[Column], shards: int = 16) -> DataFrame:
    """Give every row of ``rows`` a shard from 0 on, and its place (``slot``, from 0) in that shard.

    A row belongs to the shard in which the middle of its bytes lies, so a
    shard misses its share of all bytes by at most half a row at either end. A
    row larger than a share can leave shards beside it empty.

    Returns ``row`` (a struct of the row as it came, whatever its columns are
    called), ``size``, ``shard`` and ``slot``. ``size`` must be positive. Rows
    follow ``order_by``, nulls first; equal rows are interchangeable, so
    reruns agree. An empty table gives no rows.
    """
    ranges = _ranges(rows, size, order_by)
    total = ranges.agg(F.sum("size")).first()[0] or 0
    # In half bytes, to keep the middle of a row whole.
    share = max(1, -(-2 * total // shards))
    cut = _placed(ranges).withColumn("shard", F.expr(f"(2 * ahead + size) div {share}L").cast("int"))
    starts = cut.groupBy("shard").agg(F.min("number").alias("start"))
    return (cut.join(F.broadcast(starts), "shard")  # one row per shard
            .select("row", "size", "shard", (F.col("number") - F.col("start")).alias("slot")))


def write_shards(docs: DataFrame, path: str, shards: int = 16, text: str = "text", doc_id: str = "doc_id") -> None:
    """Write whole documents as one Parquet folder per shard, ``shard=<n>``, each file in order of ``slot``.

    Fails where ``path`` exists.
    """
    planned = balanced_shards(docs, stored_bytes(F.col(text)), [F.col(doc_id), F.crc32(F.col(text))], shards)
    kept = [F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() not in ("shard", "slot")]
    (planned.select(*kept, "shard", "slot").repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
