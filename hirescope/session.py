"""Spark session settings and the shared locations a job writes to.

Jobs never invent storage locations of their own: output tables go under the
warehouse folder and lineage cuts go under ``spark.checkpoint.dir``, both read
from the running session so that a cluster can point them at shared storage.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.hirescope.warehouse"
CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every session of the library relies on: UTC timestamps, ANSI SQL,
# adaptive execution with skew handling and partition coalescing.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "hirescope", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    ``master=None`` keeps whatever master the launcher configured (for
    example ``spark-submit --master yarn``). On a cluster, size the shuffle
    partitions so one partition of the largest shuffle fits executor memory
    (roughly input bytes / 128 MB).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if spark.sparkContext.master.startswith("local") and "spark.sql.adaptive.coalescePartitions.enabled" not in (extra or {}):
        # Shuffle partitions already match the cores here; merging them would
        # leave cores idle during the CPU-heavy stages after a shuffle
        # (tagging runs 47 regular expressions per unique posting).
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return spark


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for tables the library writes.

    ``spark.hirescope.warehouse`` when set, otherwise a ``hirescope`` folder
    under Spark's own SQL warehouse, which a cluster places on shared storage.
    """
    explicit = _conf(spark, WAREHOUSE_CONF)
    if explicit:
        return explicit.rstrip("/")
    base = _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse"
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base.rstrip("/"), "hirescope")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the session has none (a local test run), a folder under the
    warehouse is registered, so lineage cuts still land on storage that the
    whole application shares.
    """
    configured = _conf(spark, CHECKPOINT_CONF)
    if not configured:
        configured = os.path.join(warehouse_dir(spark), "_checkpoints")
    spark.sparkContext.setCheckpointDir(configured)
    return configured


def dataset_tag(tables_dir: str) -> str:
    """A folder-safe name for one input dataset, used to keep outputs apart."""
    name = os.path.basename(os.path.normpath(tables_dir)) or "tables"
    return "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in name)


def output_path(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """Location of an output table derived from the dataset in ``tables_dir``.

    Datasets are told apart by their full path, so two folders of one name
    share nothing.
    """
    place = hashlib.sha256(os.path.normpath(tables_dir).encode()).hexdigest()[:12]
    return os.path.join(warehouse_dir(spark), place, dataset_tag(tables_dir), *parts)
