"""Landed provider responses: validation, decoding into daily rows, and the latest forecast.

A response covers the instants ``time + k * interval < time_end`` of one
location and holds one inner array per metric, bound to metric names by
position. Decoding is a bounded ``explode`` per response; no Python runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.operators.cleaning import nan_to_null
from gridcast.schema import DAILY_KEY, METRICS

NO_BODY, METRIC_COUNT, LENGTH, BAD_INTERVAL = "no_body", "metric_count", "length", "bad_interval"


def instant_count() -> Column:
    """Number of instants in ``[time, time_end)``; NULL when unbounded (a step that is not positive)."""
    span = F.col("time_end") - F.col("time")
    step = F.col("interval").cast("long")
    return (
        F.when(step > 0, F.when(span > 0, F.expr("(time_end - time + interval - 1) div interval")).otherwise(F.lit(0)))
        .when((step == 0) & (span <= 0), F.lit(0))
        .cast("long")
    )


def malformed_reason(n_metrics: int = len(METRICS)) -> Column:
    """Why a response cannot be decoded, or NULL when it can; the first reason that applies wins."""
    n = instant_count()
    bad_length = n.isNull() | F.exists(
        F.col("variables"), lambda a: a.isNull() | (F.size(a).cast("long") != n)
    )
    return (
        F.when(F.col("variables").isNull(), F.lit(NO_BODY))
        .when(F.size("variables") != n_metrics, F.lit(METRIC_COUNT))
        .when(bad_length, F.lit(LENGTH))
        .when((F.col("interval") <= 0) | (F.col("time_end") <= F.col("time")), F.lit(BAD_INTERVAL))
    )


def distinct_responses(responses: DataFrame, kind: str | None = None) -> DataFrame:
    """One row per ``response_id``: replays of a response are exact copies."""
    if kind is not None:
        responses = responses.where(F.col("kind") == kind)
    return responses.dropDuplicates(["response_id"])


def with_reason(responses: DataFrame) -> DataFrame:
    return responses.withColumn("reason", malformed_reason())


def malformed_responses(responses: DataFrame, kind: str | None = None) -> DataFrame:
    """Responses that cannot be decoded, with the reason, for quarantine."""
    checked = with_reason(distinct_responses(responses, kind))
    return checked.where(F.col("reason").isNotNull()).select(
        "response_id", "kind", "latitude", "longitude", "fetched_at", "reason"
    )


def explode_instants(well_formed: DataFrame, metrics=METRICS) -> DataFrame:
    """One row per instant of each well-formed response, metrics bound by position, NaN as NULL."""
    metrics = list(metrics)
    n = instant_count()
    steps = well_formed.select(
        "response_id", "kind", "latitude", "longitude", "fetched_at", "time", "interval", "variables",
        F.explode(F.sequence(F.lit(0).cast("long"), n - 1)).alias("_k"),
    )
    instant = F.col("time") + F.col("_k") * F.col("interval")
    return steps.select(
        "response_id",
        "kind",
        F.to_date(F.timestamp_seconds(instant)).alias("date"),
        "latitude",
        "longitude",
        "fetched_at",
        *[
            nan_to_null(F.element_at(F.element_at("variables", i + 1), (F.col("_k") + 1).cast("int"))).alias(m)
            for i, m in enumerate(metrics)
        ],
    )


def decode_responses(responses: DataFrame, kind: str | None = None) -> DataFrame:
    """Daily rows of the well-formed responses, replays once.

    Coordinates are the response's own, not the requested grid point's.
    Repeated content under another ``response_id`` stays as repeated rows.
    """
    checked = with_reason(distinct_responses(responses, kind))
    return explode_instants(checked.where(F.col("reason").isNull()))


def epoch_day(day) -> int:
    """Epoch seconds of midnight UTC on ``day``."""
    d = day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))
    return int(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc).timestamp())


def forecast_run(responses: DataFrame, as_of) -> DataFrame:
    """Forecast responses of the run for ``as_of``: their first day is ``as_of - 1``.

    The first-day test is a range on the raw ``time`` column, so it reaches the scan.
    """
    day = (as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))) - dt.timedelta(days=1)
    lo = epoch_day(day)
    return responses.where(
        (F.col("kind") == "forecast") & (F.col("time") >= F.lit(lo)) & (F.col("time") < F.lit(lo + 86400))
    )


def latest_per_key(decoded: DataFrame, metrics=METRICS) -> DataFrame:
    """Per daily key, the values of the latest ``fetched_at``, the highest ``response_id`` on a tie."""
    metrics = list(metrics)
    values = F.struct(*metrics)
    agg = decoded.groupBy(*DAILY_KEY).agg(
        F.max_by(values, F.struct("fetched_at", "response_id")).alias("_v")
    )
    return agg.select(*DAILY_KEY, *[F.col(f"_v.{m}").alias(m) for m in metrics])


def earliest_per_key(decoded: DataFrame, metrics=METRICS) -> DataFrame:
    """Per daily key, the values of the earliest ``fetched_at``, the lowest ``response_id`` on a tie."""
    metrics = list(metrics)
    values = F.struct(*metrics)
    agg = decoded.groupBy(*DAILY_KEY).agg(
        F.min_by(values, F.struct("fetched_at", "response_id")).alias("_v"),
        F.min("fetched_at").alias("fetched_at"),
    )
    return agg.select(*DAILY_KEY, *[F.col(f"_v.{m}").alias(m) for m in metrics], "fetched_at")


def daily_forecast(responses: DataFrame, as_of) -> DataFrame:
    """The daily forecast table for ``as_of``: the run's decoded days, latest landing per key."""
    return latest_per_key(decode_responses(forecast_run(responses, as_of)))
