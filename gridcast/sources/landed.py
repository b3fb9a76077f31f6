"""Readers for the landed inputs: observations, responses, fetch log, grid boxes, requests."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gridcast.schema import DAILY_SCHEMA, LANDED_SCHEMAS


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table under ``data_dir`` with its declared schema."""
    if name not in LANDED_SCHEMAS:
        raise ValueError(f"unknown landed table {name!r}; expected one of {sorted(LANDED_SCHEMAS)}")
    # Days and hours are UTC, whatever zone the caller's session was in.
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.schema(LANDED_SCHEMAS[name]).parquet(os.path.join(data_dir, f"{name}.parquet"))


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "daily_observations")


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "provider_responses")


def fetch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "fetch_log")


def grid_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "grid_boxes")


def lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "lookup_requests")


def read_daily_csv(spark: SparkSession, path: str) -> DataFrame:
    """Daily history from CSV files with a header row, columns in any order.

    Values are read as text and conformed by name, so a column order that
    differs from the table's does not shift metrics.
    """
    from gridcast.operators.cleaning import conform_daily

    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    typed = raw.select(
        *[
            raw[c].try_cast(DAILY_SCHEMA[c].dataType).alias(c) if c in DAILY_SCHEMA.names else raw[c]
            for c in raw.columns
        ]
    )
    accepted, _ = conform_daily(typed, strict=True)
    return accepted
