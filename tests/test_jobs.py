"""The jobs one after another: load, tag, demand, export, train, score, drift, retrain."""

import json

import pytest
from pyspark.sql import functions as F

from hirescope.__main__ import main
from hirescope.operators import model, postings
from hirescope.plans import ask, demand, ingest, jobs
from hirescope.plans import model as plans_model
from hirescope.session import output_path
from hirescope.sources import sinks
from hirescope.sources.published import READ_PUBLISHED_CONF
from hirescope.sources.tables import DRIFT_REPORTS, MODEL_RUNS, SCHEMAS, read_table


@pytest.fixture
def few_trees(monkeypatch):
    monkeypatch.setattr(model, "TUNED_PARAMS", {"n_estimators": 2, "max_depth": 2})


@pytest.fixture
def tables(spark, sf001, tmp_path) -> str:
    """A copy of the tables, so that no other test shares its outputs."""
    for name in SCHEMAS:
        read_table(spark, sf001, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


@pytest.fixture
def published(spark):
    spark.conf.set(READ_PUBLISHED_CONF, "true")
    yield
    spark.conf.unset(READ_PUBLISHED_CONF)


def test_stored_tables_are_read_unless_asked(spark, tables):
    before = demand.top_skills(spark, tables).collect()
    jobs.tag_and_link_skills(spark, tables)
    assert demand.top_skills(spark, tables).collect() == before


def test_skill_ids_survive_a_dictionary_change(spark, tables):
    patterns = spark.createDataFrame([(1, "Made-up One", "one"), (2, "Made-up Two", "two")],
                                     SCHEMAS["skill_patterns"])
    stored = read_table(spark, tables, "skills")
    first = jobs.merge_skill_names(jobs.known_skills(stored, None), patterns)
    changed = spark.createDataFrame([(1, "Made-up Zero", "zero"), (2, "Made-up Two", "two")], SCHEMAS["skill_patterns"])
    second = jobs.merge_skill_names(jobs.known_skills(stored, first), changed)
    ids, later = ({r["name"]: r["id"] for r in t.collect()} for t in (first, second))
    assert ids.items() <= later.items()
    assert len(set(later.values())) == len(later) == len(ids) + 1


def test_exported_training_set_loads(spark, tables):
    root = output_path(spark, tables, "training_set")
    assert sinks.load_training_set(spark, root) is None
    long = jobs.export_training_set(spark, tables)
    matrix, vocabulary = sinks.load_training_set(spark, root)
    assert matrix.columns == ["id", "country", "log_salary_usd", *vocabulary]
    flags = matrix.select("id", sum(F.col(f"`{v}`") for v in vocabulary).alias("n"))
    expected = long.select("id", (F.size("skills") + F.col("country_gb") + F.col("country_us")).alias("n"))
    assert sorted(flags.collect()) == sorted(expected.collect())


def test_training_logs_a_run_and_scoring_uses_the_saved_model(spark, tables, few_trees):
    result = jobs.train_salary_model(spark, tables).first()
    log_path = output_path(spark, tables, "model_runs")
    run = spark.read.schema(MODEL_RUNS).parquet(log_path).first()
    assert run["id"] == read_table(spark, tables, "model_runs").agg(F.max("id")).first()[0] + 1
    assert json.loads(run["notes"])["best_params"] == model.TUNED_PARAMS
    assert float(run["rmse"]) == pytest.approx(result["rmse"], abs=1e-4)

    scored = jobs.predict_salaries(spark, tables).collect()
    assert len(scored) == read_table(spark, tables, "salary_requests").count()
    assert all((r["predicted_salary_usd"] is None) == (r["error"] is not None) for r in scored)
    assert spark.read.schema(MODEL_RUNS).parquet(log_path).count() == 1


@pytest.mark.parametrize(("alert", "force", "trigger"), [
    (True, False, "drift alert"), (False, False, None), (False, True, "forced"), (None, False, "no report")])
def test_retraining_follows_the_latest_report(spark, sf001, tmp_path, few_trees, alert, force, trigger):
    tables = str(tmp_path)
    for name in SCHEMAS:
        table = read_table(spark, sf001, name)
        if name == "drift_reports":
            # One made-up report, or none.
            table = table.limit(0 if alert is None else 1).withColumn("alert_triggered", F.lit(bool(alert)))
        table.write.parquet(f"{tables}/{name}.parquet")
    result = jobs.retrain_if_drifted(spark, tables, force).first()
    assert (result["retrained"], result["trigger"]) == (trigger is not None, trigger)


def test_drift_check_logs_a_report(spark, tables):
    summary = jobs.drift_check(spark, tables).first()
    logged = spark.read.schema(DRIFT_REPORTS).parquet(output_path(spark, tables, "drift_reports")).first()
    report = json.loads(logged["report_json"])
    assert logged["alert_triggered"] == summary["alert_triggered"]
    assert report["features_drifted"] == summary["features_drifted"]
    assert report["total_features"] == summary["total_features"]


def test_unreadable_pages_are_quarantined(spark, tables, tmp_path):
    # Made-up pages: cut off, with text after the object, and one that is fine but empty.
    bodies = ['{"results": [', '{"results": []} more', '{"results": []}']
    pages = spark.createDataFrame([(i, "us", "k", 1, None, b) for i, b in enumerate(bodies)], SCHEMAS["result_pages"])
    stored = read_table(spark, tables, "job_postings")
    ingest.load_pages(spark, pages, stored, str(tmp_path / "loaded"), str(tmp_path / "rejected"))
    rejected = spark.read.parquet(str(tmp_path / "rejected"))
    assert {0, 1} <= {r["page_id"] for r in rejected.collect()}


def test_command_line_takes_query_parameters(spark, sf001, tmp_path, capsys):
    out = str(tmp_path / "top")
    assert main(["top_skills_in_country", sf001, "--country", "us", "--limit", "5", "--out", out]) == 0
    expected = demand.top_skills_in_country(spark, sf001, "us", 5)
    assert sorted(spark.read.parquet(out).collect()) == sorted(expected.collect())
    for wrong in (["top_skills_in_country", sf001, "--country", "fr"], ["top_skills", sf001, "--force"]):
        with pytest.raises(SystemExit) as stopped:
            main(wrong)
        assert stopped.value.code == 2
    assert "unsupported country" in capsys.readouterr().err


def test_command_line_tells_of_a_drift_alert(spark, tables):
    code = main(["drift_check", tables])
    logged = spark.read.schema(DRIFT_REPORTS).parquet(output_path(spark, tables, "drift_reports")).first()
    assert code == int(logged["alert_triggered"])


def test_sql_parameters_are_data(spark, sf001):
    by_default = ask.query_tables_in_sql(spark, sf001)
    assert by_default.count() > 0
    # A made-up attempt to end the string early.
    attempt = {"country": "gb", "skill": "x' OR '1'='1"}
    assert ask.query_tables_in_sql(spark, sf001, parameters=attempt).count() == 0
    with pytest.raises(Exception, match="UNBOUND_SQL_PARAMETER"):
        ask.query_tables_in_sql(spark, sf001, parameters={"country": "gb"}).collect()
    for name in SCHEMAS:
        counted = ask.query_tables_in_sql(spark, sf001, f"SELECT count(*) FROM {name}").first()[0]
        assert counted == read_table(spark, sf001, name).count()


def test_command_line_answers_sql(spark, sf001, tmp_path):
    out = str(tmp_path / "answer")
    statement = "SELECT name FROM skills WHERE name = :n OR name = :m"
    assert main(["query_tables_in_sql", sf001, "--sql", statement, "--set", "n=Python", "--set", "m=a=b", "--out", out]) == 0
    assert [r[0] for r in spark.read.parquet(out).collect()] == ["Python"]


def test_estimates_are_equal_for_equal_tags(spark, sf001, few_trees):
    rows = plans_model.estimate_missing_salaries(spark, sf001).collect()
    unique = postings.unique_postings(read_table(spark, sf001, "job_postings")).where(
        "lower(trim(country)) in ('gb', 'us') and (salary_min is null or salary_max is null)")
    assert sorted(r["id"] for r in rows) == sorted(r["id"] for r in unique.select("id").collect())
    kinds = {(r["country"], tuple(r["matched_skills"])) for r in rows}
    estimates = {(r["country"], tuple(r["matched_skills"]), r["estimated_salary_usd"], r["estimated_salary_local"], r["currency"]) for r in rows}
    assert len(estimates) == len(kinds) < len(rows)
    for country, _, usd, local, currency in estimates:
        assert currency == {"gb": "GBP", "us": "USD"}[country]
        assert local == pytest.approx(usd / 1.27 if country == "gb" else usd, abs=0.011)
