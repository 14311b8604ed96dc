"""Incremental page ingestion with Structured Streaming.

Landed page files are read as a file stream (oldest first, a bounded number
of files per micro-batch). Each micro-batch is flattened and numbered exactly
like the batch load and written with ``foreachBatch`` into its own
``batch=<id>`` folder, once: when a committed batch is replayed after a
failure, its rows are kept as they are instead of being added twice.
Ids continue from the stored maximum captured before the first batch plus
the rows of earlier batches, read from a small per-batch ledger.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirescope.operators.ingest import POSTING_COLUMNS, page_records, postings_from_records
from hirescope.sources.pages import rejected_pages
from hirescope.sources.sinks import is_committed, path_exists, write_once
from hirescope.sources.tables import RESULT_PAGES

LEDGER_SCHEMA = T.StructType([
    T.StructField("batch", T.LongType()),
    T.StructField("rows", T.LongType()),
])


def _id_base(spark: SparkSession, stored_postings: DataFrame, postings_root: str) -> int:
    """The stored maximum id, fixed at the first run and reread on every restart."""
    marker = f"{postings_root}/_id_base"
    if path_exists(spark, marker):
        return int(spark.read.parquet(marker).first()["base"])
    base = stored_postings.agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint").alias("base"))
    return int(write_once(base.coalesce(1), marker).first()["base"])


def ingest_pages_stream(spark: SparkSession, landing_dir: str, stored_postings: DataFrame,
                        postings_root: str, rejects_root: str, checkpoint: str,
                        files_per_batch: int = 1, available_now: bool = True):
    """Start the incremental load; returns the running (or finished) streaming query."""
    base = _id_base(spark, stored_postings, postings_root)
    ledger_path = f"{postings_root}/_ledger"

    def load_batch(pages: DataFrame, batch_id: int) -> None:
        earlier = 0
        if path_exists(spark, ledger_path):
            earlier = (spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
                       .filter(F.col("batch") < batch_id)
                       .agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0])
        out = f"{postings_root}/batch={batch_id}"
        if not is_committed(spark, out):
            records = page_records(pages).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                rows = postings_from_records(records, F.lit(base + int(earlier)).cast("bigint"))
                write_once(rows.select(*POSTING_COLUMNS), out)
            finally:
                records.unpersist()
        write_once(rejected_pages(pages), f"{rejects_root}/batch={batch_id}")
        written = spark.read.parquet(out).count()
        write_once(spark.createDataFrame([(int(batch_id), int(written))], LEDGER_SCHEMA).coalesce(1),
                   f"{ledger_path}/batch_id={batch_id}")

    stream = (spark.readStream.schema(RESULT_PAGES)
              .option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing_dir))
    writer = stream.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def loaded_postings(spark: SparkSession, postings_root: str) -> DataFrame:
    """Every row the incremental load has appended so far."""
    return spark.read.parquet(postings_root).select(*POSTING_COLUMNS)
