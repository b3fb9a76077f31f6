"""Rows that share a key are merged; the others stay where they are."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridcast.operators import cleaning, lookup, repeats
from gridcast.schema import LANDED_SCHEMAS, METRICS


@pytest.mark.parametrize("limit", [1_000_000, 0])
def test_repeats_merge_as_if_all_rows_were(spark, monkeypatch, limit):
    monkeypatch.setattr(repeats, "BROADCAST_KEYS", limit)
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (2, "c"), (None, "d"), (None, "d"), (3, None)], "k int, v string")
    got = repeats.merge_repeats(rows, ["k"], lambda r: r.distinct())
    assert sorted(map(str, got.collect())) == sorted(map(str, rows.distinct().collect()))


def landed(spark, days):
    at = dt.datetime(2025, 5, 1)
    rows = [(dt.date(2025, 4, d), 30.0, -15.0, *[float("nan") if v is None else v] * len(METRICS), at + dt.timedelta(hours=h), "f") for d, v, h in days]
    return spark.createDataFrame(rows, LANDED_SCHEMAS["daily_observations"])


def test_history_moves_no_day_that_landed_once(spark):
    history = cleaning.daily_history(landed(spark, [(1, 5.0, 0), (2, None, 0)]))
    assert "Exchange" not in history._jdf.queryExecution().executedPlan().toString()
    assert {r.date.day: r.temperature_2m_mean for r in history.collect()} == {1: 5.0, 2: None}


def test_history_compares_the_landings_of_a_repeated_day(spark):
    days = [(1, 5.0, 0), (2, 6.0, 0), (2, 7.0, 1), (3, 8.0, 0), (3, 9.0, 0), (4, 1.0, 0), (4, 1.0, 0)]
    history = cleaning.daily_history(landed(spark, days))
    assert {r.date.day: r.temperature_2m_mean for r in history.collect()} == {1: 5.0, 2: 7.0, 4: 1.0}


def test_requests_asked_once_are_not_moved(spark):
    at = dt.datetime(2025, 6, 11)
    rows = [(i, at, "daily", "2025-05-01", 30.0, -15.0, "all") for i in (1, 2)]
    requests = spark.createDataFrame(rows, LANDED_SCHEMAS["lookup_requests"])
    parsed = lookup.parse_requests(requests, "daily")
    assert "Exchange" not in parsed._jdf.queryExecution().executedPlan().toString()
    assert lookup.parse_requests(requests.union(requests.where(F.col("request_id") == 1)), "daily").count() == 2
