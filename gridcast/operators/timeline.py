"""Unions of history and forecast, and the provider forecast's skill against history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.schema import DAILY_KEY, METRICS, WEEKLY_KEY


def timeline(history: DataFrame, forecast: DataFrame, cutoff: Column, metrics=METRICS) -> DataFrame:
    """History rows up to ``cutoff`` tagged ``history``, then forecast rows after it tagged ``forecast``.

    A bag union; coordinates stay as stored in each table.
    """
    metrics = list(metrics)
    h = history.where(F.col("date") <= cutoff).select(F.lit("history").alias("part"), *DAILY_KEY, *metrics)
    f = forecast.where(F.col("date") > cutoff).select(F.lit("forecast").alias("part"), *DAILY_KEY, *metrics)
    return h.unionByName(f)



def rollover_week(history: DataFrame, forecast: DataFrame, year: int, week: int, metrics=METRICS):
    """Move one (year, week) from the weekly forecast into weekly history.

    Returns ``(new_history, new_forecast)``. The moved rows lose ``source`` and
    replace history rows with the same key; the new history carries an
    ``origin`` column saying where each row came from.
    """
    metrics = list(metrics)
    is_week = (F.col("year") == year) & (F.col("week") == week)
    moved = forecast.where(is_week).select(*WEEKLY_KEY, *metrics).dropDuplicates(list(WEEKLY_KEY))
    kept = history.join(moved.select(*WEEKLY_KEY), list(WEEKLY_KEY), "left_anti")
    new_history = kept.select(*WEEKLY_KEY, *metrics, F.lit("history").alias("origin")).unionByName(
        moved.select(*WEEKLY_KEY, *metrics, F.lit("forecast").alias("origin"))
    )
    new_forecast = forecast.where(~is_week)
    return new_history, new_forecast


def forecast_error(decoded_forecast: DataFrame, actual: DataFrame, metrics=METRICS) -> DataFrame:
    """Mean absolute error and bias of decoded forecast rows against actual daily rows.

    The run date of a response is its first day plus one and the lead is the
    day minus the run date. Identical content landed under several response
    ids counts once. Forecast and actual rows are joined once on the daily key
    and only then unpivoted, so the join does not grow twelvefold.
    """
    metrics = list(metrics)
    first_day = F.min("date").over(_response_window())
    fc = decoded_forecast.select(
        *DAILY_KEY,
        (F.datediff(F.col("date"), first_day) - 1).cast("int").alias("lead"),
        *[F.col(m).alias(f"f_{m}") for m in metrics],
    ).dropDuplicates()
    act = actual.select(*DAILY_KEY, *[F.col(m).alias(f"a_{m}") for m in metrics])
    pairs = fc.join(act, list(DAILY_KEY), "inner")
    stacked = pairs.select(
        "lead",
        F.inline(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"f_{m}").alias("f"), F.col(f"a_{m}").alias("a")) for m in metrics])
        ),
    ).where(F.col("f").isNotNull() & F.col("a").isNotNull())
    return stacked.groupBy("metric", "lead").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg(F.abs(F.col("f") - F.col("a"))).alias("mae"),
        F.avg(F.col("f") - F.col("a")).alias("bias"),
    )


def _response_window():
    from pyspark.sql import Window

    return Window.partitionBy("response_id")
