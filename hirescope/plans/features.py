"""Feature queries: vocabulary, training matrix, drift sample, request encoding, splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.operators import features
from hirescope.operators.demand import distinct_skill_names
from hirescope.plans.demand import mentions_of
from hirescope.sources.tables import Tables


def vocabulary_of(spark: SparkSession, tables_dir: str) -> list[str]:
    """Ordered feature names derived from the stored mentions.

    The same list as ``feature_vocabulary``, fetched with one pass over the
    mentions: sorted distinct skill names, then the country flags.
    """
    return vocabulary_in(mentions_of(spark, tables_dir))


def vocabulary_in(mentions: DataFrame) -> list[str]:
    return distinct_skill_names(mentions) + list(features.COUNTRY_FLAGS)


def feature_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered feature names: mentioned skills, then the two country flags."""
    return features.feature_vocabulary(mentions_of(spark, tables_dir))


def training_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary training rows for gb and us over all stored postings, duplicates kept."""
    t = Tables(spark, tables_dir)
    return features.training_matrix(t.job_postings, mentions_of(spark, tables_dir))


def recent_postings(spark: SparkSession, tables_dir: str, n: int = 500) -> DataFrame:
    """The ``n`` newest gb/us postings by id: the current drift sample."""
    return features.recent_postings(Tables(spark, tables_dir).job_postings, n)


def drift_current_features(spark: SparkSession, tables_dir: str, n: int = 500) -> DataFrame:
    """The drift sample encoded against the vocabulary, flags from each posting's market."""
    vocabulary = vocabulary_of(spark, tables_dir)
    recent = recent_postings(spark, tables_dir, n)
    return features.current_features(recent, mentions_of(spark, tables_dir), vocabulary)


def encode_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary requests validated and matched against the model vocabulary."""
    vocabulary = vocabulary_of(spark, tables_dir)
    return features.encode_requests(Tables(spark, tables_dir).salary_requests, vocabulary)


def split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded 80/20 split of the training rows: (id, is_test)."""
    rows = features.model_rows(Tables(spark, tables_dir).job_postings)
    return features.split_train_test(rows).select("id", "is_test")


def assign_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five cross-validation folds over the non-test training rows: (id, fold)."""
    rows = features.split_train_test(features.model_rows(Tables(spark, tables_dir).job_postings))
    return features.assign_folds(rows.filter(~F.col("is_test"))).select("id", "fold")
