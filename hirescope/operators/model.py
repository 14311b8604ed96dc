"""Salary model: boosted regression trees on the binary feature matrix.

Fitting uses ``pyspark.ml``'s distributed GBT. Features are 0/1 flags, so
two bins per feature already hold every split a tree can make. Independent
fits (cross-validation folds, search trials) are submitted from a thread
pool, letting Spark run their small jobs side by side.
"""

from __future__ import annotations

import json
import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.money import CURRENCIES, USD_RATES
from hirescope.operators.features import feature_vector
from hirescope.session import checkpoint_dir

LABEL = "log_salary_usd"
FEATURES = "features"
PREDICTION = "prediction"
SEED = 42

# Tuned hyperparameters of the salary model, in the search space's names.
TUNED_PARAMS = {
    "n_estimators": 191,
    "max_depth": 5,
    "learning_rate": 0.0556,
    "subsample": 0.952,
    "min_child_weight": 5,
}

# Search space of the random search: (low, high, scale) per hyperparameter.
SEARCH_SPACE = {
    "n_estimators": (50, 400, "int"),
    "max_depth": (3, 10, "int"),
    "learning_rate": (0.01, 0.2, "log"),
    "subsample": (0.5, 1.0, "uniform"),
    "colsample_bytree": (0.5, 1.0, "uniform"),
    "min_child_weight": (1, 10, "int"),
}

# Leaf-weight penalties have no equivalent in Spark's GBT; refusing them
# keeps a parameter set from silently meaning something else.
UNSUPPORTED_PARAMS = ("reg_alpha", "reg_lambda")

MAX_PARALLEL_FITS = 8

# Rows per partition of a training set. Each boosting iteration runs a few
# jobs over the whole input; below this many rows a partition is cheaper to
# scan than another task is to schedule.
ROWS_PER_FIT_PARTITION = 100_000


def gbt_from_params(params: dict | None = None, seed: int = SEED) -> GBTRegressor:
    """A squared-error GBT configured from search-space parameter names.

    Spark weights the first tree 1 and each later tree by ``stepSize`` while
    fitting twice the residual, so the learning rate is halved to take the
    same step per tree. ``None`` gives the library's defaults.
    """
    gbt = GBTRegressor(featuresCol=FEATURES, labelCol=LABEL, predictionCol=PREDICTION,
                       lossType="squared", seed=seed, maxBins=2)
    if params is None:
        return gbt
    bad = [k for k in params if k in UNSUPPORTED_PARAMS]
    if bad:
        raise ValueError(f"unsupported hyperparameters: {', '.join(bad)}")
    if "n_estimators" in params:
        gbt.setMaxIter(int(params["n_estimators"]))
    if "max_depth" in params:
        gbt.setMaxDepth(int(params["max_depth"]))
    if "learning_rate" in params:
        gbt.setStepSize(float(params["learning_rate"]) / 2)
    if "subsample" in params:
        gbt.setSubsamplingRate(float(params["subsample"]))
    if "colsample_bytree" in params:
        gbt.setFeatureSubsetStrategy(repr(float(params["colsample_bytree"])))
    if "min_child_weight" in params:
        gbt.setMinInstancesPerNode(int(params["min_child_weight"]))
    return gbt


def with_features(matrix: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Add the feature vector (vocabulary order) next to id, label and split columns."""
    keep = [c for c in ("id", "country", LABEL, "is_test", "fold") if c in matrix.columns]
    return matrix.select(*keep, feature_vector(vocabulary).alias(FEATURES))


def fit(train: DataFrame, params: dict | None = None, seed: int = SEED) -> GBTRegressionModel:
    """Fit on the given rows only (the caller passes the training part).

    The session's shared checkpoint folder is registered first, so long
    boosting runs cut their lineage every ``checkpointInterval`` trees.
    """
    checkpoint_dir(train.sparkSession)
    return gbt_from_params(params, seed).fit(sized_for_fitting(train))


def sized_for_fitting(train: DataFrame) -> DataFrame:
    """One partition per ``ROWS_PER_FIT_PARTITION`` training rows.

    Row subsamples are drawn per partition, so the count follows from the rows
    alone and not from the machines.
    """
    return train.repartition(max(1, -(-train.count() // ROWS_PER_FIT_PARTITION)))


def regression_metrics(scored: DataFrame, label: str = LABEL, prediction: str = PREDICTION) -> DataFrame:
    """n, MAE, RMSE, R-squared (0 for a constant target) and MAE in USD, in one pass."""
    err = F.col(label) - F.col(prediction)
    usd_err = F.expm1(F.col(label)) - F.expm1(F.col(prediction))
    agg = scored.agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"),
                     F.sqrt(F.avg(err * err)).alias("rmse"), F.sum(err * err).alias("_sse"),
                     (F.var_pop(label) * F.count(F.lit(1))).alias("_sst"),
                     F.avg(F.abs(usd_err)).alias("raw_mae_usd"))
    r2 = F.when(F.col("_sst") > 0, F.lit(1.0) - F.col("_sse") / F.col("_sst")).otherwise(
        F.when(F.col("n") > 0, F.lit(0.0)))
    return agg.select("n", "mae", "rmse", r2.alias("r2"), "raw_mae_usd")


def mean_predictor(train: DataFrame, test: DataFrame) -> DataFrame:
    """Score test rows with the training mean of the label."""
    mean = train.agg(F.avg(LABEL)).scalar()
    return test.withColumn(PREDICTION, mean)


def evaluate(model: GBTRegressionModel, test: DataFrame) -> DataFrame:
    return regression_metrics(model.transform(test))


def _fold_rmse(data: DataFrame, params: dict | None, fold: int) -> tuple[int, int, float]:
    train = data.filter(F.col("fold") != fold)
    held = data.filter(F.col("fold") == fold)
    row = regression_metrics(fit(train, params).transform(held)).first()
    return fold, int(row["n"]), float(row["rmse"]) if row["rmse"] is not None else float("nan")


def cross_validate(train: DataFrame, params: dict | None, folds: int = 5,
                   parallelism: int = MAX_PARALLEL_FITS) -> list[tuple[int, int, float]]:
    """(fold, rows, rmse) per fold; each fold's model is fitted on the other folds.

    The fold fits are independent, so they run concurrently.
    """
    data = train.persist()
    try:
        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, folds))) as pool:
            results = list(pool.map(lambda k: _fold_rmse(data, params, k), range(folds)))
    finally:
        data.unpersist()
    return sorted(results)


def search(train: DataFrame, candidates: list[dict], folds: int = 5,
           parallelism: int = 2 * MAX_PARALLEL_FITS) -> list[float]:
    """Mean fold RMSE of each candidate; all candidate x fold fits run concurrently."""
    data = train.persist()
    jobs = [(c, k) for c in range(len(candidates)) for k in range(folds)]
    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            results = list(pool.map(lambda job: _fold_rmse(data, candidates[job[0]], job[1]), jobs))
    finally:
        data.unpersist()
    per_candidate = [[] for _ in candidates]
    for (c, _), (_, _, rmse) in zip(jobs, results):
        per_candidate[c].append(rmse)
    return [sum(v) / len(v) for v in per_candidate]


def sample_params(trials: int, seed: int = SEED, space: dict = SEARCH_SPACE) -> list[dict]:
    """Seeded random search: ``trials`` parameter sets drawn from ``space``."""
    rng = random.Random(seed)
    out = []
    for _ in range(trials):
        params = {}
        for name, (lo, hi, scale) in space.items():
            if scale == "int":
                params[name] = rng.randint(int(lo), int(hi))
            elif scale == "log":
                params[name] = round(float(lo) * (float(hi) / float(lo)) ** rng.random(), 4)
            else:
                params[name] = round(rng.uniform(float(lo), float(hi)), 3)
        out.append(params)
    return out


def feature_importance(model: GBTRegressionModel, vocabulary: list[str], k: int = 15):
    """(feature, importance) pairs, highest first, ties by name; at most ``k``."""
    weights = model.featureImportances.toArray().tolist()
    pairs = sorted(zip(vocabulary, weights), key=lambda p: (-p[1], p[0]))
    return pairs[:k]


def localize(log_pred: Column, code: Column) -> list[Column]:
    """USD and local-currency amounts from a log-scale prediction, rounded last."""
    usd = F.expm1(log_pred)
    gb_rate = F.lit(USD_RATES["gb"])
    local = F.when(code == F.lit("gb"), usd / gb_rate).otherwise(usd)
    currency = F.when(code == F.lit("gb"), F.lit(CURRENCIES["gb"])).when(
        code == F.lit("us"), F.lit(CURRENCIES["us"]))
    return [F.upper(code).alias("country"),
            F.round(usd, 2).alias("predicted_salary_usd"),
            F.round(local, 2).alias("predicted_salary_local"),
            currency.alias("currency")]


@dataclass
class SavedModel:
    model: GBTRegressionModel
    vocabulary: list[str]


def save_model(model: GBTRegressionModel, vocabulary: list[str], root: str) -> str:
    """Publish the model and its vocabulary as a new run under ``root``; returns its folder.

    The newest complete run is the current model; earlier runs stay as they were.
    """
    from pyspark.sql import SparkSession

    from hirescope.sources.sinks import mark_complete, new_run_id

    spark = SparkSession.getActiveSession()
    run_dir = f"{root}/run={new_run_id()}"
    model.write().save(f"{run_dir}/model")
    (spark.createDataFrame([(i + 1, n) for i, n in enumerate(vocabulary)], "position int, name string")
     .coalesce(1).write.mode("errorifexists").parquet(f"{run_dir}/vocabulary"))
    mark_complete(spark, run_dir)
    return run_dir


def load_model(spark, root: str) -> SavedModel | None:
    """The current (newest complete) model under ``root`` with its vocabulary, or None."""
    from hirescope.sources.sinks import latest_run

    run_dir = latest_run(spark, root)
    if run_dir is None:
        return None
    model = GBTRegressionModel.load(f"{run_dir}/model")
    vocab = spark.read.parquet(f"{run_dir}/vocabulary").orderBy("position").collect()
    return SavedModel(model, [r["name"] for r in vocab])


def params_json(params: dict) -> str:
    return json.dumps(params)
