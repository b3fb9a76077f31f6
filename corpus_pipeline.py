"""From raw documents to training shards: five stages, each written as a table that the next one reads."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gridcast.llm import decontaminate, mixing, quality, simhash, training_order
from gridcast.llm.common import read_table
from gridcast.llm.jobs import vocabulary_path
from gridcast.session import new_work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.passes_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group whose fingerprints of three-word shingles lie within three bits."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return decontaminate.drop_leaks(docs, read_table(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the weighted mix of their sources takes them."""
    return mixing.apply_mix(docs)


def training_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Shards of token ids in training order; returns where each document lies."""
    return training_order.write_shards(docs, vocabulary_path())


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mix", source_mix),
    ("training shards", training_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to the documents of ``data_dir`` and return the last one's result."""
    work = new_work_dir(spark, "corpus-pipeline")
    docs = read_table(spark, data_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        path = os.path.join(work, f"stage-{k}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
