"""Vector autoregression: known coefficients are recovered, the lag rule holds, failures are isolated."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from gridcast.operators import var
from gridcast.schema import METRICS

K = len(METRICS)


def _diff_frame(spark, series_by_loc):
    rows = []
    for (lat, lon), d in series_by_loc.items():
        monday = dt.date(2000, 1, 3)
        for t, vec in enumerate(d):
            day = monday + dt.timedelta(days=7 * t)
            iso = day.isocalendar()
            rows.append((iso[0], iso[1], lat, lon, *[float(v) for v in vec]))
    schema = "year int, week int, latitude double, longitude double, " + ", ".join(f"{m} double" for m in METRICS)
    return spark.createDataFrame(rows, schema)


def _simulate(n, c, a, seed):
    rng = np.random.default_rng(seed)
    d = np.zeros((n, K))
    for t in range(1, n):
        d[t] = c + a @ d[t - 1] + rng.normal(scale=0.1, size=K)
    return d


@pytest.mark.parametrize("n, expected", [(100, 1), (331, 1), (332, 2), (1095, 6)])
def test_max_lags_rule(n, expected):
    assert var.max_lags_value(n) == expected


def test_max_lags_rule_with_two_metrics():
    assert var.max_lags_value(2000, 2) == 156


def test_fit_recovers_known_coefficients(spark):
    rng = np.random.default_rng(3)
    a = np.diag(rng.uniform(-0.5, 0.5, size=K))
    c = rng.uniform(-1, 1, size=K)
    d = _simulate(4000, c, a, 11)
    model = var.fit_var(_diff_frame(spark, {(1.0, 2.0): d}), 1).first()
    assert model.status == "ok" and model.lag == 1 and model.n_obs == 4000
    got = np.array(model.coefs).reshape(1, K, K)[0]
    assert np.abs(got - a).max() < 0.05
    assert np.abs(np.array(model.intercept) - c).max() < 0.05


def test_fit_matches_independent_least_squares(spark):
    d = _simulate(300, np.linspace(-1, 1, K), 0.3 * np.eye(K), 5)
    model = var.fit_var(_diff_frame(spark, {(1.0, 2.0): d}), 2).first()
    x = np.hstack([np.ones((298, 1)), d[1:299], d[0:298]])
    beta = np.linalg.solve(x.T @ x, x.T @ d[2:])
    assert np.allclose(model.intercept, beta[0], atol=1e-8)
    a1, a2 = beta[1 : 1 + K].T, beta[1 + K :].T
    assert np.allclose(np.array(model.coefs).reshape(2, K, K), np.stack([a1, a2]), atol=1e-8)


def test_bic_picks_the_true_order(spark):
    d = _simulate(800, np.zeros(K), 0.6 * np.eye(K), 9)
    rows = var.select_lag_bic(_diff_frame(spark, {(1.0, 2.0): d})).collect()
    assert [r.p for r in rows if r.chosen] == [1]
    assert sorted(r.p for r in rows) == list(range(var.max_lags_value(800) + 1))


def test_failures_are_isolated(spark):
    good = _simulate(300, np.zeros(K), 0.2 * np.eye(K), 1)
    constant = good.copy()
    constant[:, 0] = 0.0
    short = good[:20]
    models = {
        (r.latitude, r.longitude): r
        for r in var.train_models(_diff_frame(spark, {(1.0, 1.0): good, (2.0, 2.0): constant, (3.0, 3.0): short})).collect()
    }
    assert models[(1.0, 1.0)].status == "ok"
    assert models[(2.0, 2.0)].status == "singular" and models[(2.0, 2.0)].coefs is None
    assert models[(3.0, 3.0)].status == "too_short"


def test_forecast_recursion_and_levels(spark):
    k2 = np.zeros(K)
    k2[0] = 1.0
    a = 0.5 * np.eye(K)
    path = var.forecast_path(k2, a.reshape(1, K, K), np.array([[2.0] + [4.0] * (K - 1)]), 3)
    levels = np.array([10.0] + [20.0] * (K - 1)) + np.cumsum(path, axis=0)
    assert np.allclose(levels[:, 0], [12, 14, 16]) and np.allclose(levels[:, 1], [22, 23, 23.5])


def test_forecast_labels_follow_the_seed_week(spark):
    weekly_rows = []
    rng = np.random.default_rng(2)
    for t in range(60):
        day = dt.date(2020, 1, 6) + dt.timedelta(days=7 * t)
        iso = day.isocalendar()
        weekly_rows.append((iso[0], iso[1], 1.0, 1.0, *rng.normal(size=K).tolist()))
    schema = "year int, week int, latitude double, longitude double, " + ", ".join(f"{m} double" for m in METRICS)
    weekly = spark.createDataFrame(weekly_rows, schema)
    models = spark.createDataFrame(
        [(1.0, 1.0, 59, None, 0, None, [1.0] * K, [], "ok")],
        "latitude double, longitude double, n_obs int, max_lags int, lag int, bic double, intercept array<double>, coefs array<double>, status string",
    )
    out = var.forecast_var(weekly, models, 3).orderBy("h").collect()
    last = dt.date(2020, 1, 6) + dt.timedelta(days=7 * 59)
    assert [(r.year, r.week) for r in out] == [tuple((last + dt.timedelta(days=7 * h)).isocalendar()[:2]) for h in (1, 2, 3)]
    seed = weekly_rows[-1][4]
    assert [round(r.temperature_2m_mean - seed, 9) for r in out] == [1.0, 2.0, 3.0]
    assert {r.source for r in out} == {"WeeklyForecastModel"}
