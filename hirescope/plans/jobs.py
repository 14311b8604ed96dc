"""Batch jobs that write tables: deduplication, tagging, export, training, drift, scoring.

Every job reads the stored tables of one dataset folder and writes under the
session's warehouse (``hirescope.session.output_path``), never into the
input folder. Derived tables are replaced whole, logs are appended, models
are replaced, so rerunning a job after a failure is safe.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.functions.skills import load_dictionary
from hirescope.operators import drift, features, model, postings, runs
from hirescope.operators.parallelism import spread_rows
from hirescope.plans.demand import mentions_of
from hirescope.plans.model import (MODEL_TYPE, RETRAIN_MODEL_TYPE, export_matrix, fit_tuned,
                                   model_dir)
from hirescope.session import checkpoint_dir, output_path
from hirescope.sources import sinks
from hirescope.sources.published import newest_published, reads_published
from hirescope.sources.tables import DRIFT_REPORTS, Tables, read_table

UNIQUE_POSTING_COLUMNS = ["id", "country", "title_clean", "company_clean", "location", "salary_min",
                          "salary_max", "description_clean", "posted_date", "dedup_hash"]


def deduplicate_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the unique-postings table: the lowest id per fingerprint, text cleaned."""
    raw = spread_rows(Tables(spark, tables_dir).job_postings.drop("raw_json", "scraped_at", "source"))
    unique = postings.unique_postings(raw).select(*UNIQUE_POSTING_COLUMNS)
    return sinks.publish_table(unique, output_path(spark, tables_dir, "unique_postings"))


def merge_skill_names(skills: DataFrame, skill_patterns: DataFrame) -> DataFrame:
    """The whole new skills table: existing rows plus unseen dictionary names.

    New names get ids above the current maximum in dictionary order; existing
    ids never change and nothing is deleted, so merging twice changes nothing.
    """
    existing = skills.select("id", "name")
    unseen = (skill_patterns.select(F.col("skill").alias("name"), "position")
              .join(existing, "name", "left_anti"))
    top = existing.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    # The dictionary is configuration-sized, so numbering its unseen names in
    # one ordered window is bounded.
    numbered = unseen.select(
        (top + F.row_number().over(Window.orderBy("position"))).cast("int").alias("id"), "name")
    return existing.unionByName(numbered)


def known_skills(stored: DataFrame, published: DataFrame | None) -> DataFrame:
    """Stored skills and those published before, so that an id once given stays with its name."""
    if published is None:
        return stored.select("id", "name")
    earlier = published.join(stored, "name", "left_anti").join(stored, "id", "left_anti")
    return stored.select("id", "name").unionByName(earlier.select("id", "name"))


def upsert_skill_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the dictionary's unseen skill names to the skills table and write it."""
    t = Tables(spark, tables_dir)
    known = known_skills(t.skills, newest_published(spark, tables_dir, "skills"))
    merged = merge_skill_names(known, t.skill_patterns)
    return sinks.publish_table(merged, output_path(spark, tables_dir, "skills"))


def publish_links(spark: SparkSession, tables_dir: str, tags: DataFrame, skills: DataFrame) -> DataFrame:
    """Replace the posting-skill links by those of ``tags`` (posting id and skill name)."""
    links = (tags.join(skills.select(F.col("name").alias("skill"), F.col("id").alias("skill_id")), "skill")
             .select(F.col("id").alias("job_id"), F.col("skill_id").cast("int"), "skill"))
    return sinks.publish_table(links, output_path(spark, tables_dir, "job_skills"))


def tag_and_link_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag unique postings, upsert unseen names, and replace the posting-skill links."""
    t = Tables(spark, tables_dir)
    skills = upsert_skill_names(spark, tables_dir)
    raw = spread_rows(t.job_postings.select("id", "country", "title", "company", "description"))
    tagged = postings.tagged_unique_postings(raw, load_dictionary(t.skill_patterns))
    return publish_links(spark, tables_dir, postings.posting_tags(tagged), skills)


def export_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the training matrix (one 0/1 column per feature) and its ordered vocabulary."""
    matrix, vocabulary = export_matrix(spark, tables_dir)
    run_dir = f"{output_path(spark, tables_dir, 'training_set')}/run={sinks.new_run_id()}"
    # Posting texts are cleaned and deduplicated once; the wide form comes from what was written.
    matrix.write.mode("errorifexists").parquet(f"{run_dir}/long")
    rows = spark.read.parquet(f"{run_dir}/long")
    wide = rows.select("id", "country", "log_salary_usd", *features.flag_columns(vocabulary))
    wide.write.mode("errorifexists").parquet(f"{run_dir}/matrix")
    names = spark.createDataFrame([(i + 1, n) for i, n in enumerate(vocabulary)], "position int, name string")
    names.coalesce(1).write.mode("errorifexists").parquet(f"{run_dir}/vocabulary")
    sinks.mark_complete(spark, run_dir)
    return rows


@dataclass
class TrainingResult:
    metrics: DataFrame
    run: DataFrame


def _train_and_publish(spark: SparkSession, tables_dir: str, model_type: str,
                       trigger: str | None) -> TrainingResult:
    matrix, vocabulary = export_matrix(spark, tables_dir)
    # Fitting, evaluation and the drift baseline share one pass over the posting texts.
    checkpoint_dir(spark)
    matrix = matrix.checkpoint()
    rows = model.with_features(features.split_train_test(matrix), vocabulary).persist()
    train, test = rows.filter(~F.col("is_test")), rows.filter(F.col("is_test"))
    fitted = fit_tuned(train)
    metrics = model.evaluate(fitted, test).cache()
    n_train = train.agg(F.count(F.lit(1))).scalar()
    result = metrics.select(F.lit(model_type).alias("model_type"), n_train.alias("train_rows"),
                            F.col("n").alias("test_rows"), "mae", "rmse", "r2", "raw_mae_usd").cache()
    result.count()
    model.save_model(fitted, vocabulary, model_dir(spark, tables_dir))
    run = sinks.append_model_run(spark, result, read_table(spark, tables_dir, "model_runs"),
                                 output_path(spark, tables_dir, "model_runs"), model_type,
                                 model.TUNED_PARAMS, trigger)
    sinks.publish_table(matrix, output_path(spark, tables_dir, "drift_baseline"))
    rows.unpersist()
    return TrainingResult(result, run)


def train_salary_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on the 80% split of unique postings, evaluate on the rest, save and log the run."""
    return _train_and_publish(spark, tables_dir, MODEL_TYPE, None).metrics


def current_model(spark: SparkSession, tables_dir: str) -> model.SavedModel:
    """The saved salary model; one is trained only where none was saved."""
    saved = model.load_model(spark, model_dir(spark, tables_dir))
    if saved is None:
        train_salary_model(spark, tables_dir)
        saved = model.load_model(spark, model_dir(spark, tables_dir))
    return saved


def predict_salaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every salary request with the saved model: USD and local-currency predictions."""
    saved = current_model(spark, tables_dir)
    requests = features.encode_requests(Tables(spark, tables_dir).salary_requests, saved.vocabulary)
    encoded = requests.select("request_id", "country", "skills_matched", "error",
                              F.col("skills_matched").alias("skills"),
                              *features.country_flag_columns(F.col("country")))
    scored = saved.model.transform(encoded.withColumn(model.FEATURES, features.feature_vector(saved.vocabulary)))
    ok = F.col("error").isNull()
    localized = model.localize(F.col(model.PREDICTION), F.col("country"))
    return scored.select(
        "request_id", F.upper("country").alias("country"), "skills_matched",
        F.when(ok, localized[1]).alias("predicted_salary_usd"),
        F.when(ok, localized[2]).alias("predicted_salary_local"),
        F.when(ok, localized[3]).alias("currency"),
        "error")


DRIFT_COLUMNS = ["reference_samples", "current_samples", "total_features", "features_drifted",
                 "feature_drift_pct", "drifted_columns", "target_drift", "alert_triggered"]


def drift_baseline(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str]]:
    """The rows to compare with, and their vocabulary.

    Where the session reads published tables, these are the rows that the
    saved model learned from; otherwise the unique postings as stored.
    """
    if reads_published(spark):
        baseline = newest_published(spark, tables_dir, "drift_baseline")
        saved = model.load_model(spark, model_dir(spark, tables_dir))
        if baseline is not None and saved is not None:
            return baseline, saved.vocabulary
    return export_matrix(spark, tables_dir)


def drift_report(spark: SparkSession, tables_dir: str, n: int = 500) -> DataFrame:
    """The drift summary of the newest ``n`` gb/us postings against the unique-posting baseline."""
    baseline, vocabulary = drift_baseline(spark, tables_dir)
    t = Tables(spark, tables_dir)
    current = features.current_features(features.recent_postings(t.job_postings, n),
                                        mentions_of(spark, tables_dir), vocabulary)
    verdicts = drift.drift_verdicts(drift.drift_js(baseline, current, vocabulary))
    summary = drift.drift_summary(verdicts)
    return summary.filter(F.col("current_samples") > 0).select(*DRIFT_COLUMNS)


def drift_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the newest postings with the baseline, log a report, and return it.

    The returned row's ``alert_triggered`` is the signal to retrain; with no
    gb/us posting there is no row and no report.
    """
    summary = drift_report(spark, tables_dir).cache()
    if summary.count() == 0:
        return summary
    sinks.append_drift_report(spark, summary, read_table(spark, tables_dir, "drift_reports"),
                              output_path(spark, tables_dir, "drift_reports"),
                              output_path(spark, tables_dir, "drift_report_files"),
                              drift.ALERT_SHARE * 100)
    return summary


RETRAIN_SCHEMA = ("retrained boolean, trigger string, train_rows bigint, test_rows bigint, "
                  "mae double, rmse double, r2 double, raw_mae_usd double")


def retrain_if_drifted(spark: SparkSession, tables_dir: str, force: bool = False) -> DataFrame:
    """Refit and replace the model when forced, when no report exists, or on an alert."""
    stored = read_table(spark, tables_dir, "drift_reports")
    reports = sinks.log_table(spark, stored, output_path(spark, tables_dir, "drift_reports"),
                              DRIFT_REPORTS)
    decision = runs.retrain_due(reports, force).first()
    if not decision["retrain"]:
        return spark.createDataFrame([(False, None, None, None, None, None, None, None)], RETRAIN_SCHEMA)
    trigger = "forced" if force else ("no report" if decision["reports"] == 0 else "drift alert")
    result = _train_and_publish(spark, tables_dir, RETRAIN_MODEL_TYPE, trigger).metrics
    return result.select(F.lit(True).alias("retrained"), F.lit(trigger).alias("trigger"),
                         "train_rows", "test_rows", "mae", "rmse", "r2", "raw_mae_usd")
