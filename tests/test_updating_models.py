"""Models updated week by week against fits on all weeks at once."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.operators import series, updating, var
from gridcast.plans import forecasting
from gridcast.schema import LOCATION

METRICS = ("a", "b")


@pytest.fixture(scope="module")
def weekly(spark):
    """Made-up weeks: a location with gaps and a missing value, a late one, a constant one and one with an infinite value."""
    rng = np.random.default_rng(4)
    rows = []
    for lat, weeks in ((1.0, range(1, 53)), (2.0, range(30, 53)), (3.0, range(1, 53)), (4.0, range(1, 53)), (5.0, range(50, 53))):
        for w in weeks:
            a, b = (1e4 * rng.normal(), rng.normal()) if lat != 3.0 else (1.0, 2.0)
            if lat == 1.0 and w == 20:
                b = None
            if lat == 4.0 and w == 30:
                a = float("inf")
            if lat != 1.0 or w not in (10, 11, 41):
                rows.append((2020, w, lat, 0.0, a, b))
    return spark.createDataFrame(rows, "year int, week int, latitude double, longitude double, a double, b double")


def same_models(got, expected):
    got, expected = ({tuple(r[c] for c in LOCATION): r for r in df.collect()} for df in (got, expected))
    assert got.keys() == expected.keys()
    for key, row in expected.items():
        assert (got[key].n_obs, got[key].lag, got[key].status) == (row.n_obs, row.lag, row.status), key
        for c in ("intercept", "coefs"):
            assert (got[key][c] is None) == (row[c] is None)
            if row[c] is not None:
                np.testing.assert_allclose(got[key][c], row[c], rtol=1e-7, atol=1e-9)


@pytest.mark.parametrize("lag", [0, 1, 2])
@pytest.mark.parametrize("cuts", [[52], [20, 52], [5, 10, 29, 31, 52]])
def test_grouping_of_weeks_does_not_matter(weekly, lag, cuts):
    states, start = None, 0
    for end in cuts:
        # The last stored week comes again each time.
        states = updating.add_weeks(states, weekly.where(F.col("week").between(start, end)), lag, METRICS).checkpoint()
        start = end
    same_models(updating.solve_models(states, METRICS), var.fit_var(series.weekly_differences(weekly, METRICS), lag, METRICS))


def test_stored_models_equal_a_fit_on_all_weeks(spark, sf001):
    updated = forecasting.update_models(spark, sf001)
    same_models(updated, forecasting.fit_var(spark, sf001))
    assert {r.n_added for r in updated.select("n_added").distinct().collect()} <= set(range(1, 25))
