"""Salary model: beats the mean predictor at scale, survives save and load, names its features."""

import pytest
from pyspark.sql import functions as F

from hirescope.operators import features, model
from hirescope.plans import model as model_queries


def test_library_default_model_beats_mean_predictor(spark, sf01):
    row = model_queries.baseline_model(spark, sf01).first()
    assert row["mae"] <= row["rmse"]
    assert row["r2"] > 0
    mean_row = model_queries.regression_metrics(spark, sf01).first()
    assert row["rmse"] < mean_row["rmse"]


def test_save_and_load_predict_identically(spark, sf001, tmp_path):
    rows, vocabulary = model_queries.training_rows(spark, sf001)
    train = rows.filter(~F.col("is_test"))
    fitted = model.fit(train, {"n_estimators": 5, "max_depth": 3})
    path = str(tmp_path / "m")
    model.save_model(fitted, vocabulary, path)
    saved = model.load_model(spark, path)
    assert saved.vocabulary == vocabulary
    before = sorted(fitted.transform(rows).select("id", "prediction").collect())
    after = sorted(saved.model.transform(rows).select("id", "prediction").collect())
    assert before == after


def test_feature_importance_names_vocabulary(spark, sf001):
    rows, vocabulary = model_queries.training_rows(spark, sf001)
    fitted = model.fit(rows.filter(~F.col("is_test")), {"n_estimators": 10, "max_depth": 3})
    pairs = model.feature_importance(fitted, vocabulary, 15)
    assert len(pairs) == 15
    assert all(name in vocabulary for name, _ in pairs)
    assert [w for _, w in pairs] == sorted((w for _, w in pairs), reverse=True)
    total = sum(fitted.featureImportances.toArray())
    assert abs(total - 1.0) < 1e-9


def test_penalty_parameters_are_refused():
    with pytest.raises(ValueError):
        model.gbt_from_params({"reg_alpha": 1.0})


def test_split_is_stable_under_repartitioning(spark, sf001):
    rows, _ = model_queries.training_rows(spark, sf001)
    a = sorted(rows.select("id", "is_test").collect())
    b = sorted(features.split_train_test(rows.drop("is_test").repartition(7)).select("id", "is_test").collect())
    assert a == b


def test_search_scores_every_candidate(spark, sf001):
    rows, _ = model_queries.training_rows(spark, sf001)
    train = features.assign_folds(rows.filter(~F.col("is_test")))
    candidates = [{"n_estimators": 3, "max_depth": 2}, {"n_estimators": 4, "max_depth": 3}]
    scores = model.search(train, candidates, folds=2, parallelism=4)
    assert len(scores) == 2 and all(s > 0 for s in scores)
    per_fold = model.cross_validate(train, candidates[0], folds=2)
    assert abs(scores[0] - sum(r for _, _, r in per_fold) / 2) < 1e-9


def test_sampled_parameters_are_seeded_and_in_range():
    a = model.sample_params(30, 42)
    assert a == model.sample_params(30, 42) and a != model.sample_params(30, 7)
    for params in a:
        for name, (lo, hi, _) in model.SEARCH_SPACE.items():
            assert lo <= params[name] <= hi


def test_planted_signal_ranks_first(spark):
    import random

    rng = random.Random(5)
    vocabulary = ["Go", "Java", "Python", "Rust", "country_gb", "country_us"]
    rows = []
    for i in range(600):
        skills = sorted(s for s in vocabulary[:4] if rng.random() < 0.5)
        gb = rng.random() < 0.5
        # made-up salaries: Rust adds a large premium, the market a small one
        y = 11.0 + (0.8 if "Rust" in skills else 0.0) + (0.1 if gb else 0.0) + rng.gauss(0, 0.05)
        rows.append((i, skills, int(gb), int(not gb), y))
    df = spark.createDataFrame(rows, "id long, skills array<string>, country_gb int, country_us int, "
                                     "log_salary_usd double")
    fitted = model.fit(model.with_features(df, vocabulary), {"n_estimators": 10, "max_depth": 3})
    ranked = [name for name, _ in model.feature_importance(fitted, vocabulary, 6)]
    assert ranked[0] == "Rust"
    assert ranked.index("country_gb") < 3 or ranked.index("country_us") < 3
