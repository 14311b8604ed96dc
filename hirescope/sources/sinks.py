"""Writers for the tables and logs the jobs produce.

Nothing is ever deleted. Derived tables (unique postings, skill links,
training exports, models) are published as a new ``run=<id>`` folder per job
run, and readers take the latest committed run, so a failed or repeated run
never removes or corrupts an earlier result. Loads keyed by their input
(a page load, a stream batch) are written once and returned as they are when
repeated. Logs (model runs, drift reports) are append-only and take the next
id above every id already stored, in the base table and in earlier appends.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.sources.tables import DRIFT_REPORTS, MODEL_RUNS


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system Spark writes to."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def read_if_exists(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``, or an empty frame with ``schema`` when none was written yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` completed (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path}/_SUCCESS")


def new_run_id() -> str:
    """A sortable, unique id for one job run: UTC time plus a random suffix."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def latest_run(spark: SparkSession, root: str) -> str | None:
    """The newest committed ``run=<id>`` folder under ``root``, or None."""
    if not path_exists(spark, root):
        return None
    fs, hadoop_root = _fs_path(spark, root)
    runs = sorted(st.getPath().getName() for st in fs.listStatus(hadoop_root)
                  if st.isDirectory() and st.getPath().getName().startswith("run="))
    for name in reversed(runs):
        candidate = f"{root}/{name}"
        if is_committed(spark, candidate) or path_exists(spark, f"{candidate}/_COMPLETE"):
            return candidate
    return None


def committed_parts(spark: SparkSession, root: str, name: str) -> list[int]:
    """Numbers of the complete ``<name>=<number>`` folders under ``root``, found with one listing."""
    fs, pattern = _fs_path(spark, f"{root}/{name}=*/_SUCCESS")
    return sorted(int(found.getPath().getParent().getName().split("=")[1]) for found in fs.globStatus(pattern) or [])


def mark_complete(spark: SparkSession, run_dir: str) -> None:
    """Mark a run folder holding several outputs as complete (written last)."""
    spark.createDataFrame([(run_dir,)], "run string").coalesce(1).write.mode("errorifexists").parquet(
        f"{run_dir}/_COMPLETE")


def publish_table(df: DataFrame, root: str, run_id: str | None = None) -> DataFrame:
    """Write ``df`` as a new run of the table at ``root`` and return what was written.

    An empty ``df`` publishes an empty table, not a missing one.
    """
    path = f"{root}/run={run_id or new_run_id()}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_once(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` unless a committed write is already there; read it back.

    For outputs keyed by their input (one page load, one stream batch): a
    repeat returns the committed rows instead of writing them twice. Each
    attempt has a folder of its own that readers skip and takes its place by a
    rename once complete; what an interrupted write left there is set aside.
    """
    spark = df.sparkSession
    if not is_committed(spark, path):
        parent, name = os.path.split(path.rstrip("/"))
        attempt = f"{parent}/_attempts/{uuid.uuid4().hex}"
        df.write.parquet(attempt)
        if path_exists(spark, path):
            _rename(spark, path, f"{parent}/_attempts/unfinished-{uuid.uuid4().hex}-{name}")
        _rename(spark, attempt, path)
    return spark.read.parquet(path)


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = _fs_path(spark, source)
    if not fs.rename(source_path, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)):
        raise OSError(f"could not rename {source} to {target}")


def append_rows(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def log_table(spark: SparkSession, base: DataFrame, appended_path: str, schema) -> DataFrame:
    """A log as its stored rows plus the rows this library appended."""
    return base.unionByName(read_if_exists(spark, appended_path, schema))


def next_id(log: DataFrame) -> Column:
    """Scalar: one more than the highest stored id (1 for an empty log)."""
    return log.agg(F.coalesce(F.max("id"), F.lit(0)) + 1).scalar()


def append_model_run(spark: SparkSession, metrics: DataFrame, base_runs: DataFrame,
                     log_path: str, model_type: str, params: dict,
                     trigger: str | None = None) -> DataFrame:
    """Append one model_runs row built from a one-row metrics frame.

    mae and rmse are kept to 4 dp; notes hold the parameters, r2 (4 dp) and
    the USD error (2 dp), plus the trigger for retrains.
    """
    log = log_table(spark, base_runs, log_path, MODEL_RUNS)
    params_struct = F.struct(*[F.lit(v).alias(k) for k, v in params.items()])
    note_fields = []
    if trigger is not None:
        note_fields.append(F.lit(trigger).alias("trigger"))
    note_fields += [params_struct.alias("best_params"),
                    F.round("r2", 4).alias("r2"), F.round("raw_mae_usd", 2).alias("raw_mae_usd")]
    row = metrics.select(
        next_id(log).cast("bigint").alias("id"),
        F.current_timestamp().alias("trained_at"),
        F.lit(model_type).alias("model_type"),
        F.round("mae", 4).cast("decimal(12,4)").alias("mae"),
        F.round("rmse", 4).cast("decimal(12,4)").alias("rmse"),
        F.to_json(F.struct(*note_fields)).alias("notes"))
    written = row.cache()
    written.count()
    append_rows(written, log_path)
    return written


def append_drift_report(spark: SparkSession, summary: DataFrame, base_reports: DataFrame,
                        log_path: str, json_dir: str, threshold_pct: float) -> DataFrame:
    """Append a drift_reports row (fraction to 4 dp, summary JSON) and write the JSON file.

    The stored fraction is a share (0-1); the JSON reports percent, as the
    report file always has.
    """
    log = log_table(spark, base_reports, log_path, DRIFT_REPORTS)
    session_tz = spark.conf.get("spark.sql.session.timeZone")
    utc_wall_clock = F.to_utc_timestamp(F.current_timestamp(), session_tz)
    report = F.struct(
        F.date_format(utc_wall_clock, "yyyy-MM-dd'T'HH:mm:ss").alias("run_ts"),
        "reference_samples", "current_samples", "total_features", "features_drifted",
        "feature_drift_pct", "drifted_columns", "target_drift", "alert_triggered",
        F.lit(float(threshold_pct)).alias("threshold_pct"))
    row = summary.select(
        next_id(log).cast("bigint").alias("id"),
        F.current_timestamp().alias("run_date"),
        F.round(F.col("features_drifted") / F.col("total_features"), 4).cast("decimal(8,4)")
        .alias("feature_drift_pct"),
        F.col("target_drift"), F.col("alert_triggered"),
        F.to_json(report).alias("report_json")).cache()
    row.count()
    append_rows(row, log_path)
    row.select("report_json").coalesce(1).write.mode("append").text(json_dir)
    return row


def load_training_set(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]] | None:
    """Read the newest complete export under ``root``: the keyed 0/1 matrix and its ordered feature names.

    Rows are matched by ``id``, never by position, because Spark files keep no
    row order. None where nothing was exported.
    """
    run_dir = latest_run(spark, root)
    if run_dir is None:
        return None
    matrix = spark.read.parquet(f"{run_dir}/matrix")
    vocabulary = [r["name"] for r in spark.read.parquet(f"{run_dir}/vocabulary").orderBy("position").collect()]
    return matrix, vocabulary
