"""Maintenance on kept tables, and forecasts from models stored earlier."""

from __future__ import annotations

import datetime as dt

from gridcast.plans import forecasting
from tests.frames import assert_same


def test_models_of_all_weeks_forecast_like_a_refresh(spark, sf001):
    stored = forecasting.forecast_stored_models(spark, sf001, trained_through="2099-01", horizon=5)
    assert_same(stored, forecasting.refresh_forecasts(spark, sf001, horizon=5).toPandas())
