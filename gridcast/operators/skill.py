"""Skill of stored models by forecast horizon, against the average of past years."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.weeks import week_key
from gridcast.operators.series import with_monday
from gridcast.operators.var import OK
from gridcast.schema import LOCATION, METRICS
from gridcast.session import ship_package


def forecast_errors(
    weeks: np.ndarray, levels: np.ndarray, usual: np.ndarray, trained: np.ndarray, c: np.ndarray, a: np.ndarray, horizon: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs, summed absolute model errors and summed absolute baseline errors, each horizon x metrics.

    ``weeks`` numbers the rows' weeks in ascending order. Every row after the ``trained`` ones that has a
    difference in all metrics starts a forecast; all of them advance together, one week at a time.
    """
    n_metrics, lag = levels.shape[1], len(a)
    with np.errstate(invalid="ignore"):
        steps = np.diff(levels, axis=0)
    complete = np.flatnonzero(~np.isnan(steps).any(axis=1))
    steps, rows = steps[complete], complete + 1
    starts = np.flatnonzero(~trained[rows])
    starts = starts[starts + 1 >= lag]
    span = int(weeks[-1]) + 1
    actual, expected = np.full((2, span + horizon, n_metrics), np.nan)
    actual[weeks], expected[weeks] = levels, usual
    recent = [steps[starts - k] for k in range(lag)]
    level, at = levels[rows[starts]], weeks[rows[starts]]
    n, model, baseline = np.zeros((3, horizon, n_metrics))
    for h in range(horizon):
        step = c + sum((x @ m.T for x, m in zip(recent, a)), np.zeros((len(starts), n_metrics)))
        recent = [step, *recent][:lag]
        level = level + step
        truth, mean = actual[at + h + 1], expected[at + h + 1]
        counts = ~np.isnan(truth) & ~np.isnan(mean)
        n[h] = counts.sum(axis=0)
        model[h] = np.where(counts, np.abs(level - truth), 0).sum(axis=0)
        baseline[h] = np.where(counts, np.abs(mean - truth), 0).sum(axis=0)
    return n, model, baseline


def horizon_skill(weekly: DataFrame, models: DataFrame, trained_through: int, horizon: int, metrics: Iterable[str] = METRICS) -> DataFrame:
    """Mean absolute errors ``mae_model`` and ``mae_baseline`` over the same ``n_pairs``, by ``metric`` and ``h``.

    From every week after ``trained_through`` (year * 100 + week) the ``ok`` models forecast ``horizon``
    weeks without being fitted again. The baseline is the location's mean of the same ISO week number over
    the weeks up to ``trained_through``. A location's weeks and model meet in one task, bounded by the
    calendar, which returns sums; no forecast is shuffled.
    """
    metrics = list(metrics)
    k = len(metrics)
    ship_package(weekly.sparkSession)
    trained = week_key("year", "week") <= trained_through
    same_week = Window.partitionBy(*LOCATION, "week")
    rows = with_monday(weekly).select(
        *LOCATION, "_monday", trained.alias("_trained"), *metrics,
        *[F.avg(F.when(trained, F.col(m))).over(same_week).alias(f"usual_{m}") for m in metrics],
    )
    ok = models.where(F.col("status") == OK).select(*LOCATION, "lag", "intercept", "coefs")

    def run(series: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
        if series.empty or model.empty:
            return pd.DataFrame(columns=["metric", "h", "n", "model", "baseline"])
        series, fitted = series.sort_values("_monday"), model.iloc[0]
        monday = pd.to_datetime(series["_monday"])
        lag = int(fitted["lag"])
        sums = forecast_errors(
            ((monday - monday.iloc[0]).dt.days // 7).to_numpy(),
            series[metrics].to_numpy(float), series[[f"usual_{m}" for m in metrics]].to_numpy(float), series["_trained"].to_numpy(bool),
            np.asarray(fitted["intercept"], float), np.asarray(fitted["coefs"], float).reshape(lag, k, k), horizon,
        )
        n, model_error, baseline_error = (x.ravel() for x in sums)
        return pd.DataFrame({
            "metric": metrics * horizon, "h": np.repeat(np.arange(1, horizon + 1), k),
            "n": n.astype("int64"), "model": model_error, "baseline": baseline_error,
        })

    sums = rows.groupBy(*LOCATION).cogroup(ok.groupBy(*LOCATION)).applyInPandas(
        run, "metric string, h int, n long, model double, baseline double"
    )
    total = sums.where("n > 0").groupBy("metric", "h").agg(*[F.sum(c).alias(c) for c in ("n", "model", "baseline")])
    return total.select(
        "metric", "h", F.col("n").alias("n_pairs"),
        (F.col("model") / F.col("n")).alias("mae_model"), (F.col("baseline") / F.col("n")).alias("mae_baseline"),
    )
