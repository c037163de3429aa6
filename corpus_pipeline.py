"""Turn raw documents into a training corpus, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
stored as Parquet and read back as the next stage's documents:
bad text goes, repeated runs of lines are cut, one of each group of near
copies stays, documents with benchmark passages go, and the rest is mixed to
the target weights of the sources.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, functions as F

from coffer.llm import decontaminate, line_dedup, mixing, quality, simhash_dedup
from coffer.llm.common import stored
from coffer.llm.jobs import QUALITY_THRESHOLD, SOURCE_EXPONENT


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose quality score reaches the threshold."""
    labels = spark.read.parquet(posixpath.join(data_dir, "labels.parquet"))
    model = quality.train_quality_model(docs, labels.select("doc_id", (F.col("quality") == 1).alias("good")))
    return quality.score_quality(docs, model).filter(F.col("score") >= QUALITY_THRESHOLD).select(*docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the runs of lines that an earlier one holds."""
    cut = line_dedup.dedup_lines(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    groups = simhash_dedup.near_duplicates(docs, shingle_words=3, max_bits=2)
    return docs.join(groups.filter("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    benchmark = spark.read.parquet(posixpath.join(data_dir, "benchmark.parquet"))
    leaks = decontaminate.find_contamination(docs, benchmark).filter("contaminated").select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents, repeated to the target weights of their sources and shuffled."""
    return mixing.mix_sources(docs, mixing.natural_weights(docs, SOURCE_EXPONENT))


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", cut_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing to target weights", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``data_dir``."""
    docs = spark.read.parquet(posixpath.join(data_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
