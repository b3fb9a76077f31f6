"""Replayed lookups, repaired weeks and forecast skill, against plainer computations on the same tables."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from gridcast.functions.weeks import as_date, history_cutoff, week_key
from gridcast.operators import rollup, series, skill, var
from gridcast.plans import history
from gridcast.schema import METRICS
from gridcast.session import new_work_dir
from gridcast.sources.store import TableStore


def test_horizon_skill_equals_single_forecasts(spark, sf0001):
    horizon, last = 3, 202520
    store = TableStore(spark, new_work_dir(spark, "skill-test"))
    weekly = store.keep("weekly", rollup.weekly_rollup(history.clean_history(spark, sf0001)))
    known = week_key("year", "week") <= last
    models = store.keep("fitted", var.train_models(series.weekly_differences(weekly.where(known))))
    got = skill.horizon_skill(weekly, models, last, horizon).toPandas().set_index(["metric", "h"]).sort_index()

    later = series.weekly_differences(weekly).where(~known).select("year", "week", "latitude", "longitude").toPandas()
    place = ["latitude", "longitude"]
    actual = weekly.toPandas()
    usual = actual[actual.year * 100 + actual.week <= last].groupby([*place, "week"])[list(METRICS)].mean().reset_index()
    rows = []
    for year, week in sorted(set(zip(later.year, later.week))):
        starts = later[(later.year == year) & (later.week == week)][place]
        path = var.forecast_var(weekly.where(week_key("year", "week") <= int(year * 100 + week)), models, horizon).toPandas()
        both = path.merge(starts, on=place).merge(actual, on=["year", "week", *place], suffixes=("_f", ""))
        both = both.merge(usual, on=["week", *place], suffixes=("", "_u"))
        for m in METRICS:
            rows.append(pd.DataFrame({"metric": m, "h": both.h, "f": (both[f"{m}_f"] - both[m]).abs(), "u": (both[f"{m}_u"] - both[m]).abs()}))
    expected = pd.concat(rows).dropna().groupby(["metric", "h"]).agg(n=("f", "size"), f=("f", "mean"), u=("u", "mean")).sort_index()
    assert len(expected) and list(got.index) == list(expected.index) and (got.n_pairs == expected.n).all()
    assert got.mae_model.to_numpy() == pytest.approx(expected.f.to_numpy()) and got.mae_baseline.to_numpy() == pytest.approx(expected.u.to_numpy())
