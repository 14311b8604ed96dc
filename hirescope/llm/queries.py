"""The corpus operators with production settings, over the tables of a folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm import (decontaminate, html_text, language, learning, lexical_search, licenses, mixing,
                           near_duplicates, quality_classifier, quality_rules, sharding, token_counts, toxicity,
                           vector_codes)
from hirescope.llm.storage import joinable, written
from hirescope.sources.tables import table_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and labels of every document."""
    return licenses.detect_licenses(read(spark, tables_dir, "documents"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document, and whether the quality rules keep it."""
    return quality_rules.judge_documents(read(spark, tables_dir, "documents")).drop("key")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes that weighs its sources 5, 2, 1 in turn."""
    planned = mixing.schedule(read(spark, tables_dir, "documents"), columns=["doc_id"])
    taken = F.aggregate("passes.taken", F.lit(0).cast("long"), lambda total, words: total + words)
    return planned.select("row.doc_id", "size", "source_size", "target", taken.alias("taken"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out to judge the score."""
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    held = learning.held_out("doc_id", 5, 0)
    model = toxicity.train_toxicity(docs, labels, held)
    scored = docs.select("doc_id", held.alias("held_out"), toxicity.toxicity(model, F.col("text")).alias("found"))
    return scored.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
                         F.size("found.passages").alias("n_passages"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a third of the labels is held out to judge the score."""
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    held = learning.held_out("doc_id", 3, 1)
    model = quality_classifier.train_quality(docs, labels, held)
    scored = docs.select("doc_id", held.alias("held_out"),
                         quality_classifier.quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of the known ones is held out to judge the prediction."""
    docs = read(spark, tables_dir, "documents")
    held = learning.held_out("doc_id", 4, 2)
    model = language.train_language(docs, held)
    named = docs.select("doc_id", held.alias("held_out"), language.language_of(model, F.col("text")).alias("found"))
    return named.select("doc_id", "held_out", "found.lang_pred", "found.score", "found.ambiguous")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read(spark, tables_dir, "pages").select("page_id", "url", html_text.extracted(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document and of each of its lines, for the vocabulary in ``TOKENIZER_DIR``."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    counted = read(spark, tables_dir, "documents").select(
        "doc_id", token_counts.tokens_by_section(F.col("text"), vocabulary).alias("found"))
    return counted.select("doc_id", "found.n_tokens", F.size("found.sections").alias("n_sections"), "found.sections")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that stand in ten-word windows of benchmark items, and which items those are."""
    searched = decontaminate.contamination(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["past"] - s["first"])
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return searched.select("doc_id", "n_words", hit.alias("n_hit"),
                           F.size("items").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"),
                           (F.size("spans") > 0).alias("contaminated"))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document: four-word shingles, 85 percent in common."""
    rule = near_duplicates.Similarity(width=4, percent=85)
    return near_duplicates.near_duplicates(read(spark, tables_dir, "documents"), rule).drop("key")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in sixteen contiguous shards of nearly equal bytes."""
    text = F.col("text")
    # Texts stay where they are: only ids, sizes and checksums are put in order.
    narrow = read(spark, tables_dir, "documents").select(
        "doc_id", sharding.stored_bytes(text).alias("size"), F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"))
    placed = sharding.balanced_shards(narrow, F.col("size"), [F.col("doc_id"), F.col("text_crc32")], shards=16)
    return placed.select("row.doc_id", "size", "row.text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen-byte codes of all embeddings, and what the compression loses on them and on their label."""
    coded, codebooks = vector_codes.compressed(read(spark, tables_dir, "embeddings"), "embedding", "vec_id",
                                               keep=["vec_id", "label"], parts=16, entries=64, rounds=2)
    coded = written(coded.select("row.*", F.lower(F.hex("code")).alias("code"), "error"), "vector-codes")
    by_label = joinable(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), 16)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that share the most telling words with each benchmark item."""
    return lexical_search.search(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"), k=10)
