"""From raw documents to a training mix, in five stages.

Poor text goes first, by classifier and by rules; then near duplicates and
passages of benchmarks; what is left is mixed by source. Each stage reads what
the one before it wrote, so a lost executor or a restart costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm import decontaminate, mixing, near_duplicates, quality_classifier, quality_rules
from hirescope.llm.queries import read
from hirescope.llm.storage import written


def drop_poor_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the compression classifier scores at 0.5 or more; it learns from the labelled ones.

    Without labels of both kinds every document scores 0.5 and stays.
    """
    model = quality_classifier.train_quality(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"), F.lit(False))
    return docs.where(quality_classifier.quality_score(model, docs["text"]) >= 0.5)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repeat themselves or consist of their host's boilerplate."""
    return quality_rules.without_rejected(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class with four fifths of their five-word runs in common."""
    return near_duplicates.without_near_duplicates(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts; documents without any other text go."""
    cleaned = decontaminate.decontaminated(docs, read(spark, sf_dir, "benchmark"))
    cleaned = cleaned.withColumn("n_chars", F.length("text").cast("long"))
    return cleaned.where(F.col("n_chars") > 0)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, sources weighing 5, 2, 1 in turn; ``mix`` tells the pass and the words taken."""
    return mixing.mixed(docs)


STAGES = [
    ("quality classifier", drop_poor_text),
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmarks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
