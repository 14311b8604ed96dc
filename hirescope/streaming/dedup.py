"""Streaming deduplication of postings.

Postings arrive in id order as files. Each micro-batch is fingerprinted with
the same column expressions as the batch job, keeps the lowest id of every
fingerprint, and leaves out those that earlier batches wrote. What was written
is the memory: a batch is stored once under its number, so a stop, a restart or
a replayed batch changes nothing.

Looking up fingerprints reads that column of all unique postings once per
batch; at scale, let a batch take many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirescope.operators.postings import fingerprint_postings, keep_first, unseen
from hirescope.sources.sinks import committed_parts, write_once
from hirescope.sources.tables import JOB_POSTINGS

OUTPUT_SCHEMA = "id long, dedup_hash string, country string"


def dedup_stream(spark: SparkSession, landing_dir: str, output_path: str, checkpoint: str,
                 files_per_batch: int = 1, available_now: bool = True):
    """Start the streaming deduplication into the unique-postings table at ``output_path``."""

    def keep_new(arrived: DataFrame, batch: int) -> None:
        written = committed_parts(spark, output_path, "batch")
        if batch in written:
            return
        firsts = keep_first(fingerprint_postings(arrived)).select("id", "dedup_hash", "country")
        if written:
            firsts = write_once(firsts, f"{output_path}/_candidates/batch={batch}")
            earlier = [f"{output_path}/batch={b}" for b in written]
            firsts = unseen(firsts, spark.read.schema(OUTPUT_SCHEMA).parquet(*earlier))
        write_once(firsts, f"{output_path}/batch={batch}")

    stream = (spark.readStream.schema(JOB_POSTINGS)
              .option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing_dir))
    writer = (stream.select("id", "country", "title", "company", "description")
              .writeStream.foreachBatch(keep_new).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def unique_postings_so_far(spark: SparkSession, output_path: str) -> DataFrame:
    """The unique postings the stream has written."""
    return spark.read.schema(OUTPUT_SCHEMA).parquet(output_path).select("id", "dedup_hash", "country")
