"""Batch lookups on small request tables built in the test, including odd requests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gridcast.operators import lookup
from gridcast.schema import DAILY_SCHEMA, METRICS

D = dt.date


def table(spark, items):
    return spark.createDataFrame([(d, la, lo, *([v] * len(METRICS))) for d, la, lo, v in items], DAILY_SCHEMA)


def requests(spark, items):
    return spark.createDataFrame(
        [(i, dt.datetime(2024, 3, 13), "daily", s, la, lo, m) for i, s, la, lo, m in items],
        "request_id long, received_at timestamp, kind string, selector string, latitude double, longitude double, metrics string",
    )


def test_daily_lookup_statuses(spark):
    history = table(spark, [(D(2024, 3, 9), 47.0, 5.0, 1.0), (D(2024, 3, 10), 47.0, 5.0, None), (D(2024, 3, 11), 47.0, 5.0, 5.0),
                            (D(2024, 3, 11), 49.0, 5.0, 7.0)])
    forecast = table(spark, [(D(2024, 3, 12), 47.125, 5.125, 10.0), (D(2024, 3, 13), 47.125, 5.125, 20.0)])
    reqs = requests(spark, [
        (1, "2024-03-11, 2024-03-11", 47.1, 5.1, "all"),
        (2, "2024-03-09:2024-03-13", 47.0, 5.0, "temperature_2m_mean"),
        (3, "2024-02-01", 47.0, 5.0, "all"),
        (4, "2024-02-30", 47.0, 5.0, "all"),
        (5, "2024-03-11", None, 5.0, "all"),
        (6, "2024-03-11", 48.0, 5.0, None),
        (7, "2024-03-11", 48.9, 5.0, " precipitation_sum , NOPE"),
    ])
    reqs = reqs.unionByName(reqs.where("request_id = 2"))
    cutoff = F.lit("2024-03-11").cast("date")
    got = {r.request_id: r for r in lookup.daily_lookup(reqs, history, forecast, cutoff).collect()}
    assert len(got) == 7
    assert (got[1].status, got[1].n_rows, got[1].temperature_2m_mean) == ("row", 1, 5.0)
    assert (got[2].status, got[2].n_rows) == ("means", 5)
    assert got[2].temperature_2m_mean == (1.0 + 5.0 + 10.0 + 20.0) / 4
    assert got[2].precipitation_sum is None
    assert (got[3].status, got[3].n_rows) == ("empty", 0)
    assert got[4].status == got[5].status == got[6].status == "invalid"
    assert (got[7].status, got[7].precipitation_sum, got[7].temperature_2m_mean) == ("row", 7.0, None)


def test_response_shape(spark):
    answers = spark.createDataFrame(
        [(1, "row", 1, *([1.0] + [None] * (len(METRICS) - 1))), (2, "means", 2, *([None] * (len(METRICS) - 1) + [3.0])), (3, "empty", 0, *([None] * len(METRICS)))],
        "request_id long, status string, n_rows int, " + ", ".join(f"{m} double" for m in METRICS),
    )
    got = {r.request_id: r for r in lookup.response_shape(answers).collect()}
    assert got[1].record.startswith('{"temperature_2m_mean":1.0,"temperature_2m_max":null') and got[1].means is None
    assert got[2].means == {"precipitation_hours": 3.0} and got[2].record is None
    assert got[3].record is None and got[3].means is None


def test_weekly_lookup_crosses_years(spark):
    rows = []
    for y, w, v in [(2020, 52, 1.0), (2020, 53, 2.0), (2021, 1, 3.0), (2021, 2, 4.0)]:
        rows.append((y, w, 1.0, 1.0, *([v] * len(METRICS))))
    schema = "year int, week int, latitude double, longitude double, " + ", ".join(f"{m} double" for m in METRICS)
    weekly = spark.createDataFrame(rows, schema)
    reqs = spark.createDataFrame(
        [(1, dt.datetime(2021, 1, 1), "weekly", "2021-01:2020-53", 1.2, 1.2, "all"), (2, dt.datetime(2021, 1, 1), "weekly", "2020-52", 1.2, 1.2, "all")],
        "request_id long, received_at timestamp, kind string, selector string, latitude double, longitude double, metrics string",
    )
    got = {r.request_id: r for r in lookup.weekly_lookup(reqs, weekly, weekly.limit(0), F.lit(202102)).collect()}
    assert (got[1].status, got[1].n_rows, got[1].temperature_2m_mean) == ("means", 2, 2.5)
    assert (got[2].status, got[2].n_rows) == ("row", 1)


def test_a_long_period_stays_one_row_for_each_span_of_days(spark):
    first = D(2023, 1, 1)
    history = table(spark, [(first + dt.timedelta(days=k), 47.0, 5.0, float(k)) for k in range(400)])
    reqs = requests(spark, [(1, "2023-01-02:2023-12-31", 47.1, 5.1, "all"), (2, "2022-01-01:2023-01-02", 47.0, 5.0, "all")])
    got = lookup.daily_lookup(reqs, history, history.limit(0), F.lit("2025-01-01").cast("date"))
    assert {r.request_id: (r.n_rows, r.temperature_2m_mean) for r in got.collect()} == {1: (364, 182.5), 2: (2, 0.5)}
    periods = spark.createDataFrame([(1, 47.0, 5.0, first, D(2023, 12, 31))], "request_id long, latitude double, longitude double, start date, end date")
    matched = lookup.in_periods(periods, history, lookup.DAILY_SPAN)
    assert matched.count() == 365
