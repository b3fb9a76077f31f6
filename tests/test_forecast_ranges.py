"""Ranges of weekly forecasts: worked values, simulated shocks and the share of held-back weeks inside."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from gridcast.operators import var
from gridcast.plans import forecasting
from gridcast.session import new_work_dir
from gridcast.sources.store import TableStore


def test_spread_of_one_metric():
    spread = var.level_spread(np.array([[[0.5]]]), np.eye(1), 2)
    np.testing.assert_allclose(spread[:, 0] ** 2, [1, 3.25])


def test_spread_equals_that_of_simulated_paths():
    rng = np.random.default_rng(1)
    a = rng.normal(scale=0.2, size=(2, 3, 3))
    root = rng.normal(size=(3, 3))
    shocks = rng.normal(size=(200_000, 6, 3)) @ root.T
    steps = np.zeros_like(shocks)
    for h in range(6):
        steps[:, h] = shocks[:, h] + sum(steps[:, h - i] @ a[i - 1].T for i in (1, 2) if h >= i)
    np.testing.assert_allclose(var.level_spread(a, root @ root.T, 6), steps.cumsum(axis=1).std(axis=0), rtol=0.02)


def test_ranges_never_narrow_and_cover_most_held_back_weeks(spark, sf001):
    store = TableStore(spark, new_work_dir(spark, "ranges-test"))
    ranges = forecasting.forecast_ranges(spark, sf001, horizon=20, store=store).toPandas()
    width = (ranges.upper - ranges.lower).groupby([ranges.latitude, ranges.longitude, ranges.metric])
    assert len(ranges) and (ranges.sort_values("h").assign(w=ranges.upper - ranges.lower).groupby(["latitude", "longitude", "metric"]).w.diff().dropna() >= 0).all()
    assert width.count().eq(20).all()
    coverage = store.read_side_table("range_coverage")
    assert coverage.count() == 12 and coverage.where(F.col("measured").between(0.5, 1.0)).count() == 12
