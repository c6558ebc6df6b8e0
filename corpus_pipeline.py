"""Prepare documents for training: filter, deduplicate, decontaminate and mix them.

``run(spark, source_dir)`` reads ``documents`` and applies the stages in order.
Each stage gets what the one before kept, written as Parquet in the session's
checkpoint folder, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitlens.llm.decontamination import remove_benchmark_passages
from visitlens.llm.mixing import take_mix
from visitlens.llm.quality_classifier import remove_low_quality
from visitlens.llm.simhash_dedup import remove_near_duplicates
from visitlens.llm.stored import stored
from visitlens.llm.substring_dedup import remove_repeated_passages


def quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return remove_low_quality(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return remove_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages that several documents share."""
    return remove_repeated_passages(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut benchmark passages; drop documents that mostly consist of them."""
    return remove_benchmark_passages(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def source_mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take documents so that sources meet their target words; adds ``copies``."""
    return take_mix(docs)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("benchmark_passages", benchmark_passages),
    ("source_mix", source_mix),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a source folder."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir))
    return docs
