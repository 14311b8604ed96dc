"""The whole pipeline on a small corpus made up for the test, with one planted case for each stage."""

import random

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
PHRASE = "the quiet harbour keeper counted eleven copper lanterns before the northern tide came in"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Good prose, junk, a short text, a near copy, a benchmark passage, null and empty texts."""
    rng = random.Random(12)
    words = ["".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randrange(3, 9))) for _ in range(2500)]
    good = [" ".join(rng.choices(words, k=120)) for _ in range(160)]
    junk = [" ".join(f"{rng.choice('@#%&')}{rng.randrange(99)}!!" for _ in range(120)) for _ in range(60)]
    texts = dict(enumerate(good)) | {1000 + i: t for i, t in enumerate(junk)}
    copied = good[0].split()
    texts |= {2000: " ".join(copied[:-1] + ["changed"]), 2001: good[1] + " " + PHRASE + " " + good[2][:300], 2002: "too short",
              2003: None, 2004: ""}
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", ("a", "b", None)[i % 3], len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, 0) for i in range(0, 160, 2)] + [(1000 + i, 0, 0) for i in range(0, 60, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("b1", PHRASE), ("b2", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_every_stage_takes_effect_and_spares_clean_documents(spark, corpus):
    mixed = corpus_pipeline.run(spark, corpus).collect()
    kept = {r["doc_id"]: r["text"] for r in mixed}
    assert not [i for i in kept if 1000 <= i < 2000 or i > 2001]
    assert len({0, 2000} & set(kept)) == 1
    documents = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{corpus}/documents.parquet").collect()}
    # The mix may leave out whole documents of a source that has more than its share.
    assert len(kept) > 40 and all(documents[i] == text for i, text in kept.items() if i != 2001)
    assert "copper lanterns" not in kept.get(2001, "")


def test_stages_return_the_columns_of_documents(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, corpus).columns == docs.columns


def test_benchmark_passages_are_cut_once_per_row(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    cleaned = corpus_pipeline.remove_benchmarks(spark, docs, corpus)
    plan = cleaned._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("EvalPython") == 1
    texts = {r["doc_id"]: r["text"] for r in cleaned.collect()}
    assert "copper lanterns" not in texts[2001] and len(texts[2001].split()) > 120 and texts[5] == docs.where("doc_id = 5").first()["text"]


def test_pipeline_on_empty_tables(spark, corpus, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{corpus}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
