"""Salary-model queries: baselines, cross-validation, search, training, scoring.

Two training populations exist. ``training_rows`` keeps every stored gb/us
posting with both salary bounds, duplicates included (the population the
evaluation queries describe). ``export_matrix`` first keeps the lowest id per
posting fingerprint, which is what the training job fits and what drift
monitoring compares against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirescope.functions.money import CURRENCIES, with_salary_columns
from hirescope.functions.skills import load_dictionary
from hirescope.functions.text import market
from hirescope.operators import features, model, pay_ranges, postings
from hirescope.operators.parallelism import spread_rows
from hirescope.plans.demand import mentions_of
from hirescope.plans.features import vocabulary_of
from hirescope.session import checkpoint_dir, output_path
from hirescope.sources.tables import Tables

MODEL_TYPE = "gradient_boosting"
RETRAIN_MODEL_TYPE = "gradient_boosting_retrain"


def training_rows(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str]]:
    """Split, vectorised training rows over all stored postings, and the vocabulary."""
    vocabulary = vocabulary_of(spark, tables_dir)
    matrix = features.split_train_test(
        features.training_matrix(Tables(spark, tables_dir).job_postings, mentions_of(spark, tables_dir)))
    return model.with_features(matrix, vocabulary), vocabulary


def unique_posting_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored gb/us postings reduced to the lowest id per fingerprint (columns the matrix needs)."""
    raw = spread_rows(postings.possible_duplicates(Tables(spark, tables_dir).job_postings.select(
        "id", "country", "title", "company", "description", "salary_min", "salary_max"), features.MODEL_MARKETS))
    return postings.unique_postings(raw).select("id", "country", "salary_min", "salary_max")


def export_matrix(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str]]:
    """Long-form training matrix over unique postings, and the vocabulary."""
    vocabulary = vocabulary_of(spark, tables_dir)
    matrix = features.training_matrix(unique_posting_rows(spark, tables_dir), mentions_of(spark, tables_dir))
    return matrix, vocabulary


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of the training-mean predictor on the test split: the bar any model must clear."""
    rows, _ = training_rows(spark, tables_dir)
    train, test = rows.filter(~F.col("is_test")), rows.filter(F.col("is_test"))
    return model.regression_metrics(model.mean_predictor(train, test))


def baseline_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted trees with library defaults, fitted on train and scored on test."""
    rows, _ = training_rows(spark, tables_dir)
    rows = rows.persist()
    train, test = rows.filter(~F.col("is_test")), rows.filter(F.col("is_test"))
    fitted = model.fit(train, None)
    metrics = model.evaluate(fitted, test)
    n_train = train.agg(F.count(F.lit(1))).scalar()
    return metrics.select(n_train.alias("train_rows"), F.col("n").alias("test_rows"),
                          "mae", "rmse", "r2")


CV_SCHEMA = T.StructType([
    T.StructField("fold", T.IntegerType()),
    T.StructField("rows", T.LongType()),
    T.StructField("rmse", T.DoubleType()),
])


def cross_validate(spark: SparkSession, tables_dir: str, params: dict | None = None,
                   folds: int = 5) -> DataFrame:
    """Per-fold RMSE of the tuned model on the training split, and their mean."""
    rows, _ = training_rows(spark, tables_dir)
    train = features.assign_folds(rows.filter(~F.col("is_test")))
    results = model.cross_validate(train, model.TUNED_PARAMS if params is None else params, folds)
    per_fold = spark.createDataFrame(results, CV_SCHEMA)
    cv = sum(r for _, _, r in results) / len(results)
    return per_fold.withColumn("cv_rmse", F.lit(cv))


def tune_model(spark: SparkSession, tables_dir: str, trials: int = 30, folds: int = 5,
               seed: int = model.SEED, parallelism: int = 16) -> DataFrame:
    """Seeded random search: every trial's parameters and CV RMSE; the lowest is marked best.

    All trial x fold fits are independent and go through one thread pool, so
    Spark interleaves their small boosting jobs on every core.
    """
    rows, _ = training_rows(spark, tables_dir)
    train = features.assign_folds(rows.filter(~F.col("is_test"))).persist()
    candidates = model.sample_params(trials, seed)
    scores = model.search(train, candidates, folds, parallelism)
    train.unpersist()
    out = [(i + 1, model.params_json(p), cv) for i, (p, cv) in enumerate(zip(candidates, scores))]
    best = min(out, key=lambda t: (t[2], t[0]))[0] if out else None
    schema = "trial int, params string, cv_rmse double"
    return (spark.createDataFrame(out, schema)
            .withColumn("best", F.col("trial") == F.lit(best)))


def fit_tuned(train: DataFrame):
    return model.fit(train, model.TUNED_PARAMS)


def estimate_missing_salaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated pay of every unique gb and us posting that lacks a salary bound.

    The model learns from the postings that state both, by their tags and
    market. Postings alike in these get the same estimate, so each distinct set
    of tags is scored once, however many postings share it.
    """
    t = Tables(spark, tables_dir)
    dictionary = load_dictionary(t.skill_patterns)
    stored = t.job_postings.select("id", "country", "title", "company", "description", "salary_min", "salary_max")
    raw = spread_rows(postings.possible_duplicates(stored, features.MODEL_MARKETS))
    tagged = postings.tagged_unique_postings(raw, dictionary, keep=["salary_min", "salary_max"])
    checkpoint_dir(spark)
    # Texts are cleaned and tagged once, for the fit and for the estimates.
    rows = (tagged.select("id", market("country").alias("country"), F.col("matched_skills").alias("skills"), "salary_min", "salary_max")
            .where(F.col("country").isin(*features.MODEL_MARKETS)).checkpoint())
    vocabulary = [*sorted({entry.skill for entry in dictionary}), *features.COUNTRY_FLAGS]
    flags = features.country_flag_columns(F.col("country"))
    salaried = with_salary_columns(rows).where(F.col("salary_mid") >= 0).select("*", *flags)
    learned = model.with_features(features.split_train_test(salaried), vocabulary)
    fitted = fit_tuned(learned.filter(~F.col("is_test")))
    unpaid = rows.where(F.col("salary_min").isNull() | F.col("salary_max").isNull()).select("id", "country", "skills")
    kinds = unpaid.select("country", "skills").distinct().select("*", *flags)
    scored = fitted.transform(kinds.withColumn(model.FEATURES, features.feature_vector(vocabulary)))
    _, usd, local, currency = model.localize(F.col(model.PREDICTION), F.col("country"))
    estimates = scored.select("country", "skills", usd.alias("estimated_salary_usd"), local.alias("estimated_salary_local"), currency)
    return unpaid.join(estimates, ["country", "skills"]).select(
        "id", "country", F.col("skills").alias("matched_skills"), "estimated_salary_usd", "estimated_salary_local", "currency")


def predict_salary_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every salary request: the range in which four of five comparable jobs pay, in local currency.

    Requests alike in market and skills get the same range. Test rows of the
    salary model take no part, so the ranges can be checked on them.
    """
    t = Tables(spark, tables_dir)
    dictionary = load_dictionary(t.skill_patterns)
    stored = t.job_postings.select("id", "country", "title", "company", "description", "salary_min", "salary_max")
    raw = spread_rows(postings.possible_duplicates(stored, features.MODEL_MARKETS))
    tagged = with_salary_columns(postings.tagged_unique_postings(raw, dictionary, keep=["salary_min", "salary_max"]))
    checkpoint_dir(spark)
    paid = (features.split_train_test(tagged.where(F.col("market").isin(*features.MODEL_MARKETS) & (F.col("salary_mid") >= 0)))
            .where(~F.col("is_test"))
            .select("id", F.col("market").alias("country"), F.col("matched_skills").alias("skills"),
                    F.col("salary_mid").cast("double").alias("pay")).checkpoint())
    requests = features.encode_requests(t.salary_requests, sorted({entry.skill for entry in dictionary}))
    kinds = (requests.where(F.col("error").isNull()).select("country", F.col("skills_matched").alias("skills")).distinct())
    ranges = pay_ranges.pay_ranges(kinds, paid).withColumnRenamed("skills", "skills_matched")
    currency = F.create_map(*[F.lit(x) for pair in CURRENCIES.items() for x in pair])
    return requests.join(ranges, ["country", "skills_matched"], "left").select(
        "request_id", F.upper("country").alias("country"), "skills_matched", "pay_low", "pay_high",
        F.try_element_at(currency, F.col("country")).alias("currency"), "error")


def feature_importance(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """The ``k`` features the tuned model relies on most, by normalised importance."""
    rows, vocabulary = training_rows(spark, tables_dir)
    train = rows.filter(~F.col("is_test")).persist()
    fitted = fit_tuned(train)
    train.unpersist()
    pairs = model.feature_importance(fitted, vocabulary, k)
    return spark.createDataFrame(pairs, "feature string, importance double")


def model_dir(spark: SparkSession, tables_dir: str) -> str:
    return output_path(spark, tables_dir, "models", "salary")
