"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.session import written

# White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def words_of(text: Column) -> Column:
    """The words of a text as an array; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANK_RUN), "")


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """The shuffle files of each query run inside go as soon as it ends."""
    conf, cleanup = spark.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(cleanup)
    conf.set(cleanup, "true")
    try:
        yield
    finally:
        conf.set(cleanup, before)


def kept(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written and read back, without the shuffle files of its work."""
    with shuffles_freed(df.sparkSession):
        return written(df, purpose)


def slices(batch: pa.RecordBatch, sizes: list[int], limit: int) -> Iterator[pa.RecordBatch]:
    """A batch in parts, each at most ``limit`` large by its rows' sizes, or by one row's size more."""
    passed = np.cumsum(sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(passed)) + 1).tolist(), len(sizes)]
    return (batch.slice(i, k - i) for i, k in zip(cuts, cuts[1:]) if k > i)
