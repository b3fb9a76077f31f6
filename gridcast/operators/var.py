"""Vector autoregression per location, fitted and forecast in parallel.

Spark shuffles the weekly differences by location and each location's
series (at most one row per week, so bounded by the calendar) is solved in
one grouped pandas task with NumPy least squares. The lag order comes from
the Bayesian information criterion over ``p = 0..P`` on a common sample:

* ``P = min(156, max(1, trunc((n - 20) / (K^2 + K))))`` for ``n`` difference
  rows of ``K`` metrics;
* a location is too short when ``n < 26`` or ``P > (n - K - 1) div (K + 1)``;
* for each ``p`` regress ``d[t]`` on ``[1, d[t-1], ..., d[t-p]]`` over the last
  ``T = n - P`` rows; with residuals ``U``,
  ``BIC(p) = ln det(U'U / T) + (ln T / T)(p K^2 + K)``; the first minimum wins;
* the chosen order is refitted on all ``n - p`` usable rows.

Coefficients are flattened as ``[lag][equation][variable]``. A failing
location becomes a ``status`` row and never stops the others.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.functions import weeks
from gridcast.operators.series import differences_with_levels
from gridcast.schema import LOCATION, METRICS, MODEL_SCHEMA, MODEL_SOURCE
from gridcast.session import ship_package

OK, TOO_SHORT, SINGULAR = "ok", "too_short", "singular"
LAG_CAP = 156


def max_lags_value(n: int, k: int = len(METRICS)) -> int:
    return min(LAG_CAP, max(1, int((n - 20) / (k * k + k))))


def max_lags(diffs: DataFrame, k: int = len(METRICS)) -> DataFrame:
    """Per location: its number of difference rows and the largest lag order they support."""
    counted = diffs.groupBy(*LOCATION).agg(F.count(F.lit(1)).alias("n"))
    return counted.select(*LOCATION, "n", F.least(F.lit(LAG_CAP), F.greatest(F.lit(1), F.expr(f"(n - 20) div {k * k + k}"))).cast("int").alias("max_lags"))


# ---------------------------------------------------------------------------
# NumPy kernels, applied to one location's time-ordered n x K difference matrix.

def design(d: np.ndarray, p: int, first: int) -> tuple[np.ndarray, np.ndarray]:
    """Regressors ``[1, d[t-1], ..., d[t-p]]`` and targets ``d[t]`` for ``t = first..n-1``."""
    n, k = d.shape
    rows = n - first
    x = np.ones((rows, 1 + p * k))
    for i in range(1, p + 1):
        x[:, 1 + (i - 1) * k : 1 + i * k] = d[first - i : n - i]
    return x, d[first:]


def ols(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    return beta, y - x @ beta


def bic_of(u: np.ndarray, p: int) -> float | None:
    """BIC of residuals ``u``; None when their covariance is singular."""
    t, k = u.shape
    sigma = u.T @ u / t
    if np.linalg.matrix_rank(sigma) < k:
        return None
    sign, logdet = np.linalg.slogdet(sigma)
    if sign <= 0:
        return None
    return float(logdet + (math.log(t) / t) * (p * k * k + k))


def too_short(n: int, k: int, big_p: int) -> bool:
    return n < 26 or big_p > (n - k - 1) // (k + 1)


def unsolvable(d: np.ndarray) -> bool:
    """True for series no model can be fitted to: a value is infinite or missing."""
    return not np.isfinite(d).all()


def lag_bics(d: np.ndarray) -> list[tuple[int, float | None]]:
    """BIC of every lag order ``0..P`` over the common last ``n - P`` rows."""
    n, k = d.shape
    big_p = max_lags_value(n, k)
    out = []
    for p in range(big_p + 1):
        x, y = design(d, p, big_p)
        x = x[:, : 1 + p * k]
        _, u = ols(x, y)
        out.append((p, bic_of(u, p)))
    return out


def choose_lag(bics: list[tuple[int, float | None]]) -> tuple[int, float] | None:
    best = None
    for p, b in bics:
        if b is not None and (best is None or b < best[1]):
            best = (p, b)
    return best


def fit_at_lag(d: np.ndarray, p: int) -> tuple[np.ndarray, np.ndarray] | None:
    """Intercept ``c`` (K) and stacked ``A`` (p x K x K, ``A[i][equation][variable]``); None when rank-deficient."""
    n, k = d.shape
    if unsolvable(d):
        return None
    x, y = design(d, p, p)
    try:
        if np.linalg.matrix_rank(x) < x.shape[1]:
            return None
        beta, _ = ols(x, y)
    except np.linalg.LinAlgError:
        return None
    c = beta[0]
    a = np.stack([beta[1 + i * k : 1 + (i + 1) * k].T for i in range(p)]) if p else np.zeros((0, k, k))
    return c, a


def forecast_path(c: np.ndarray, a: np.ndarray, recent: np.ndarray, horizon: int) -> np.ndarray:
    """Recursive forecast of ``horizon`` differences; ``recent`` holds the last ``p`` differences, oldest first."""
    p = a.shape[0]
    hist = [row for row in recent[len(recent) - p :]] if p else []
    out = []
    for _ in range(horizon):
        nxt = c.copy()
        for i in range(1, p + 1):
            nxt = nxt + a[i - 1] @ hist[-i]
        out.append(nxt)
        hist.append(nxt)
    return np.array(out).reshape(horizon, len(c))


def level_spread(a: np.ndarray, s: np.ndarray, horizon: int) -> np.ndarray:
    """Standard deviation of each level's forecast error, ``horizon`` x K, for shocks of covariance ``s``.

    A shock moves every later difference through the model; ``moved`` sums what it has done to the levels so far.
    """
    p, k = a.shape[0], len(s)
    effects, moved, variance, out = [np.eye(k)], np.eye(k), np.zeros(k), []
    for h in range(1, horizon + 1):
        variance = variance + np.einsum("ij,jk,ik->i", moved, s, moved)
        out.append(np.sqrt(variance))
        effects.append(sum((a[i - 1] @ effects[h - i] for i in range(1, min(p, h) + 1)), np.zeros((k, k))))
        moved = moved + effects[-1]
    return np.array(out).reshape(horizon, k)


# ---------------------------------------------------------------------------
# Grouped Spark jobs.

DIFF_INPUT = ("_monday", *LOCATION, *METRICS)

BIC_SCHEMA = T.StructType(
    [
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("p", T.IntegerType()),
        T.StructField("bic", T.DoubleType()),
        T.StructField("chosen", T.BooleanType()),
    ]
)

FIT_SCHEMA = T.StructType(
    [
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("n_obs", T.IntegerType()),
        T.StructField("lag", T.IntegerType()),
        T.StructField("intercept", T.ArrayType(T.DoubleType())),
        T.StructField("coefs", T.ArrayType(T.DoubleType())),
        T.StructField("status", T.StringType()),
    ]
)


def _series(pdf: pd.DataFrame, metrics) -> tuple[float, float, np.ndarray]:
    pdf = pdf.sort_values("_monday")
    return float(pdf["latitude"].iloc[0]), float(pdf["longitude"].iloc[0]), pdf[list(metrics)].to_numpy(dtype=float)


def _diff_frame(diffs: DataFrame, metrics) -> DataFrame:
    ship_package(diffs.sparkSession)
    cols = diffs.columns
    if "_monday" not in cols:
        diffs = diffs.withColumn("_monday", weeks.week_start("year", "week"))
    return diffs.select("_monday", *LOCATION, *metrics)


def select_lag_bic(diffs: DataFrame, metrics=METRICS) -> DataFrame:
    """BIC of each candidate lag order per location and the chosen order; too-short locations are absent."""
    metrics = list(metrics)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        lat, lon, d = _series(pdf, metrics)
        n, k = d.shape
        if too_short(n, k, max_lags_value(n, k)):
            return pd.DataFrame(columns=BIC_SCHEMA.names)
        try:
            bics = [(p, None) for p in range(max_lags_value(n, k) + 1)] if unsolvable(d) else lag_bics(d)
        except np.linalg.LinAlgError:
            bics = [(p, None) for p in range(max_lags_value(n, k) + 1)]
        best = choose_lag(bics)
        return pd.DataFrame(
            {
                "latitude": lat,
                "longitude": lon,
                "p": [p for p, _ in bics],
                "bic": [b for _, b in bics],
                "chosen": [best is not None and p == best[0] for p, _ in bics],
            }
        )

    return _diff_frame(diffs, metrics).groupBy(*LOCATION).applyInPandas(run, BIC_SCHEMA)


def fit_var(diffs: DataFrame, lag: int = 1, metrics=METRICS) -> DataFrame:
    """Least-squares VAR with intercept at a fixed ``lag``, one model per location."""
    metrics = list(metrics)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        lat, lon, d = _series(pdf, metrics)
        n, k = d.shape
        row = {"latitude": lat, "longitude": lon, "n_obs": n, "lag": lag, "intercept": None, "coefs": None}
        if n - lag <= k * lag + 1:
            return pd.DataFrame([{**row, "status": TOO_SHORT}])
        fitted = fit_at_lag(d, lag)
        if fitted is None:
            return pd.DataFrame([{**row, "status": SINGULAR}])
        c, a = fitted
        return pd.DataFrame([{**row, "intercept": c.tolist(), "coefs": a.ravel().tolist(), "status": OK}])

    return _diff_frame(diffs, metrics).groupBy(*LOCATION).applyInPandas(run, FIT_SCHEMA)


def train_models(diffs: DataFrame, metrics=METRICS) -> DataFrame:
    """Lag order by BIC, then the refit, for every location; failures are status rows."""
    metrics = list(metrics)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        lat, lon, d = _series(pdf, metrics)
        n, k = d.shape
        big_p = max_lags_value(n, k)
        row = {
            "latitude": lat, "longitude": lon, "n_obs": n, "max_lags": big_p,
            "lag": None, "bic": None, "intercept": None, "coefs": None,
        }
        if too_short(n, k, big_p):
            return pd.DataFrame([{**row, "status": TOO_SHORT}])
        try:
            best = None if unsolvable(d) else choose_lag(lag_bics(d))
        except np.linalg.LinAlgError:
            best = None
        if best is None:
            return pd.DataFrame([{**row, "status": SINGULAR}])
        p, b = best
        fitted = fit_at_lag(d, p)
        if fitted is None:
            return pd.DataFrame([{**row, "status": SINGULAR}])
        c, a = fitted
        return pd.DataFrame(
            [{**row, "lag": p, "bic": b, "intercept": c.tolist(), "coefs": a.ravel().tolist(), "status": OK}]
        )

    return _diff_frame(diffs, metrics).groupBy(*LOCATION).applyInPandas(run, MODEL_SCHEMA)


FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("h", T.IntegerType()),
        T.StructField("_monday", T.DateType()),
        *[T.StructField(m, T.DoubleType()) for m in METRICS],
    ]
)


SPREAD_SCHEMA = T.StructType(
    [*FIT_SCHEMA.fields[:2], T.StructField("h", T.IntegerType()), T.StructField("metric", T.StringType()), T.StructField("spread", T.DoubleType())]
)


def forecast_spread(diffs: DataFrame, models: DataFrame, horizon: int, metrics=METRICS) -> DataFrame:
    """Standard deviation of every ``ok`` model's forecast error by location, weeks ahead and metric.

    ``diffs`` are the differences that the models were fitted to; their residuals give the covariance of the weekly shocks.
    """
    metrics = list(metrics)
    ok = models.where(F.col("status") == OK).select(*LOCATION, "lag", "intercept", "coefs")

    def run(series: pd.DataFrame, fitted: pd.DataFrame) -> pd.DataFrame:
        if not len(series) or not len(fitted):
            return pd.DataFrame(columns=SPREAD_SCHEMA.names)
        lat, lon, d = _series(series, metrics)
        k, lag = d.shape[1], int(fitted["lag"].iloc[0])
        a = np.asarray(fitted["coefs"].iloc[0], float).reshape(lag, k, k)
        x, y = design(d, lag, lag)
        u = y - x @ np.vstack([np.asarray(fitted["intercept"].iloc[0], float), *(m.T for m in a)])
        spread = level_spread(a, u.T @ u / (len(u) - k * lag - 1), horizon)
        return pd.DataFrame(
            {"latitude": lat, "longitude": lon, "h": np.repeat(np.arange(1, horizon + 1), k), "metric": metrics * horizon, "spread": spread.ravel()}
        )

    return _diff_frame(diffs, metrics).groupBy(*LOCATION).cogroup(ok.groupBy(*LOCATION)).applyInPandas(run, SPREAD_SCHEMA)


def forecast_ranges(weekly: DataFrame, models: DataFrame, horizon: int, nominal: float = 0.95, metrics=METRICS) -> DataFrame:
    """Every forecast level with the range in which it will lie with probability ``nominal``, one row per metric.

    Weekly shocks count as normal and independent, coefficients as exact; nothing is clipped.
    """
    z = round(NormalDist().inv_cdf((1 + nominal) / 2), 6)
    levels = forecast_var(weekly, models, horizon, metrics).unpivot([*LOCATION, "h", "year", "week"], list(metrics), "metric", "forecast")
    spread = forecast_spread(differences_with_levels(weekly, metrics), models, horizon, metrics)
    return levels.join(spread, [*LOCATION, "h", "metric"]).select(
        *LOCATION, "h", "year", "week", "metric", "forecast",
        (F.col("forecast") - z * F.col("spread")).alias("lower"), (F.col("forecast") + z * F.col("spread")).alias("upper"),
    )


def range_coverage(ranges: DataFrame, weekly: DataFrame, nominal: float = 0.95, metrics=METRICS) -> DataFrame:
    """Per metric, the share of actual weekly values inside their range beside the nominal share."""
    actual = weekly.unpivot(["year", "week", *LOCATION], list(metrics), "metric", "actual").where(F.col("actual").isNotNull())
    inside = F.col("actual").between(F.col("lower"), F.col("upper")).cast("double")
    found = ranges.join(actual, ["year", "week", *LOCATION, "metric"]).groupBy("metric")
    return found.agg(F.count(F.lit(1)).alias("n_values"), F.avg(inside).alias("measured"), F.lit(nominal).alias("nominal"))


def forecast_state(weekly: DataFrame, models: DataFrame, metrics=METRICS) -> DataFrame:
    """Per location with an ``ok`` model, its last ``max(lag, 1)`` difference rows with levels and the model.

    Rank 1 is the seed: the last complete difference row, whose week and
    weekly values start the forecast.
    """
    metrics = list(metrics)
    d = differences_with_levels(weekly, metrics)
    ranked = d.withColumn("_rank", F.row_number().over(Window.partitionBy(*LOCATION).orderBy(F.col("_monday").desc())))
    ok = models.where(F.col("status") == OK).select(*LOCATION, "lag", "intercept", "coefs")
    return ranked.join(ok, list(LOCATION), "inner").where(F.col("_rank") <= F.greatest(F.col("lag"), F.lit(1)))


def forecast_var(weekly: DataFrame, models: DataFrame, horizon: int, metrics=METRICS) -> DataFrame:
    """Recursive point forecast of weekly levels from each location's model, seeded from ``weekly``.

    Levels are the seed week's values plus the running sum of predicted
    differences, unclipped. Output: location, ``h``, ISO ``year`` and ``week``
    of the Monday ``h`` weeks after the seed week, the levels, and the source tag.
    Locations with fewer difference rows than their model's lag have no forecast.
    """
    metrics = list(metrics)
    k = len(metrics)
    ship_package(weekly.sparkSession)
    state = forecast_state(weekly, models, metrics).select(
        *LOCATION, "_monday", "_rank", "lag", "intercept", "coefs", *metrics, *[f"level_{m}" for m in metrics]
    )

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_monday")
        lag = int(pdf["lag"].iloc[0])
        c = np.asarray(pdf["intercept"].iloc[0], dtype=float)
        a = np.asarray(pdf["coefs"].iloc[0], dtype=float).reshape(lag, k, k) if lag else np.zeros((0, k, k))
        recent = pdf[metrics].to_numpy(dtype=float)
        if len(recent) < lag:
            return pd.DataFrame(columns=FORECAST_SCHEMA.names)
        seed = pdf.iloc[-1]
        level = np.array([seed[f"level_{m}"] for m in metrics], dtype=float)
        path = level + np.cumsum(forecast_path(c, a, recent, horizon), axis=0)
        start = pd.Timestamp(seed["_monday"])
        out = pd.DataFrame(path, columns=metrics)
        out.insert(0, "_monday", [(start + pd.Timedelta(days=7 * h)).date() for h in range(1, horizon + 1)])
        out.insert(0, "h", np.arange(1, horizon + 1, dtype="int32"))
        out.insert(0, "longitude", float(seed["longitude"]))
        out.insert(0, "latitude", float(seed["latitude"]))
        return out

    steps = state.groupBy(*LOCATION).applyInPandas(run, FORECAST_SCHEMA)
    return steps.select(
        *LOCATION,
        "h",
        weeks.iso_year("_monday").alias("year"),
        weeks.iso_week("_monday").alias("week"),
        *metrics,
        F.lit(MODEL_SOURCE).alias("source"),
    )
