"""The corpus operators applied to the tables of a data folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import (
    alignment,
    common_lines,
    decontaminate,
    extract,
    language_model,
    mixing,
    packing,
    quality,
    simhash,
    tokens,
    training_order,
    url_filter,
)
from gridcast.llm.common import read_table


def vocabulary_path(folder: str | None = None) -> str:
    """The SentencePiece vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def byte_vocabulary_path(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that decided."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), [*url_filter.SITE_RULES, *url_filter.SPAM_PATTERNS])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item."""
    return decontaminate.benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that many sources share."""
    return common_lines.drop_common_lines(read_table(spark, data_dir, "documents"))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page."""
    return extract.extract_text(read_table(spark, data_dir, "pages"))


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of all documents written in training order, and where each document lies."""
    return training_order.write_shards(read_table(spark, data_dir, "documents"), vocabulary_path())


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of each document."""
    return simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of each document, by a model of nine tenths of them."""
    return language_model.score_texts(read_table(spark, data_dir, "documents"), language_model.tenth_held_out(F.col("doc_id")))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of tokens of each document."""
    return tokens.count_tokens(read_table(spark, data_dir, "documents"), vocabulary_path())


def quality_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of each document's text and the verdict of the quality rules."""
    return quality.quality_measures(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document lies in sequences of 1024 token ids, as few as best fit finds."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), byte_vocabulary_path())


def token_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in each document and over all of them."""
    return alignment.token_links(read_table(spark, data_dir, "documents"), byte_vocabulary_path(), vocabulary_path())
