"""Hand-worked cases for the documented boundaries of each operator."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridcast.functions import selectors, weeks
from gridcast.operators import catalog, cleaning, quality, rollup, series
from gridcast.schema import DAILY_SCHEMA, METRICS
from gridcast.sources import grid, responses

D = dt.date


def daily_rows(spark, rows):
    """rows: (date, lat, lon, value) with the value copied into every metric."""
    return spark.createDataFrame([(d, la, lo, *([v] * len(METRICS))) for d, la, lo, v in rows], DAILY_SCHEMA)


def one_location_ramp(spark):
    start = D(2020, 12, 26)
    return daily_rows(spark, [(start + dt.timedelta(days=i), 47.0, 5.0, float(i + 1)) for i in range(18)])


def test_iso_rollup_of_a_year_boundary(spark):
    got = {(r.year, r.week): r for r in rollup.weekly_rollup(one_location_ramp(spark)).collect()}
    assert sorted(got) == [(2020, 53), (2021, 1)]
    w53, w1 = got[(2020, 53)], got[(2021, 1)]
    assert (w53.precipitation_sum, w53.temperature_2m_mean, w53.temperature_2m_min, w53.temperature_2m_max) == (42, 6, 3, 9)
    assert (w1.precipitation_sum, w1.temperature_2m_mean, w1.temperature_2m_min, w1.temperature_2m_max) == (91, 13, 10, 16)


def test_legacy_rollup_of_a_year_boundary(spark):
    rows = sorted(rollup.weekly_rollup_legacy(one_location_ramp(spark)).collect(), key=lambda r: r.week_end)
    got = [(r.year, r.week, r.n_days, r.precipitation_sum, r.temperature_2m_mean, r.temperature_2m_min, r.temperature_2m_max) for r in rows]
    assert got == [(2021, 53, 6, 33, 5.5, 3, 8), (2021, 1, 7, 84, 12, 9, 15), (2021, 2, 1, 16, 16, 16, 16)]


def test_head_and_tail_are_the_days_outside_whole_weeks(spark):
    _, head, tail = rollup.split_complete_weeks(one_location_ramp(spark))
    assert sorted(r.date for r in head.collect()) == [D(2020, 12, 26), D(2020, 12, 27)]
    assert sorted(r.date for r in tail.collect()) == [D(2021, 1, 11), D(2021, 1, 12)]


def test_no_monday_leaves_main_and_head_empty(spark):
    df = daily_rows(spark, [(D(2024, 3, 10), 1.0, 1.0, 1.0), (D(2024, 3, 12), 1.0, 1.0, 2.0)])
    main, head, tail = rollup.split_complete_weeks(df)
    assert main.count() == 0 and head.count() == 0
    assert [r.date for r in tail.collect()] == [D(2024, 3, 12)]


def test_an_all_null_week_sums_to_zero(spark):
    rows = [(D(2024, 3, 4) + dt.timedelta(days=i), 1.0, 1.0, None) for i in range(7)]
    week = rollup.weekly_rollup(daily_rows(spark, rows)).first()
    assert week.precipitation_sum == 0 and week.precipitation_hours == 0
    assert all(getattr(week, m) is None for m in METRICS if m not in ("precipitation_sum", "precipitation_hours"))


def test_grid_of_a_box(spark):
    boxes = spark.createDataFrame(
        [(1, 55.5, 47.0, 5.0, 16.5, 2.0), (2, 50.0, 50.0, 8.0, 8.0, None), (3, 50.0, 50.0, 8.0, 9.0, None), (4, 40.0, 45.0, 1.0, 2.0, 1.0)],
        "box_id long, north double, south double, west double, east double, step double",
    )
    pts = grid.location_grid(boxes).collect()
    by_box = {}
    for p in pts:
        by_box.setdefault(p.box_id, []).append((p.latitude, p.longitude))
    assert len(by_box[1]) == 30 and min(by_box[1]) == (47.0, 5.0) and max(by_box[1]) == (55.0, 15.0)
    assert by_box[2] == [(50.0, 8.0)]
    assert 3 not in by_box and 4 not in by_box


def test_history_requests_split_by_calendar_year(spark):
    boxes = spark.createDataFrame(
        [(1, 1.5, 1.0, 1.0, 1.5, 1.0, D(2022, 11, 15))],
        "box_id long, north double, south double, west double, east double, step double, history_start date",
    )
    got = sorted((r.start_date, r.end_date) for r in grid.history_requests(boxes, "2024-02-12").collect())
    assert got == [(D(2022, 11, 15), D(2022, 12, 31)), (D(2023, 1, 1), D(2023, 12, 31)), (D(2024, 1, 1), D(2024, 2, 10))]


def test_forecast_request_window(spark):
    boxes = spark.createDataFrame(
        [(1, 1.5, 1.0, 1.0, 1.5, 1.0, 16, 1), (2, 1.5, 1.0, 1.0, 1.5, 1.0, 16, 6)],
        "box_id long, north double, south double, west double, east double, step double, forecast_days int, forecast_past_days int",
    )
    got = [(r.box_id, r.start_date, r.end_date) for r in grid.forecast_requests(boxes, "2024-03-13").collect()]
    assert got == [(1, D(2024, 3, 12), D(2024, 3, 28))]


def test_decode_binds_by_position_and_nan_becomes_null(spark):
    variables = [[1.0, float("nan"), 3.0]] + [[float(i)] * 3 for i in range(11)]
    df = spark.createDataFrame(
        [(7, "archive", 1.0, 2.0, 1704067200, 1704326400, 86400, variables, dt.datetime(2024, 1, 5))],
        "response_id long, kind string, latitude double, longitude double, time long, time_end long, interval int, "
        "variables array<array<double>>, fetched_at timestamp",
    )
    rows = sorted(responses.decode_responses(df).collect(), key=lambda r: r.date)
    assert [r.date for r in rows] == [D(2024, 1, 1), D(2024, 1, 2), D(2024, 1, 3)]
    assert [r.temperature_2m_mean for r in rows] == [1.0, None, 3.0]
    assert rows[0].precipitation_hours == 10.0


@pytest.mark.parametrize(
    "variables, interval, end, reason",
    [
        (None, 86400, 1704326400, "no_body"),
        ([[1.0, 2.0, 3.0]] * 11, 86400, 1704326400, "metric_count"),
        ([[1.0, 2.0]] * 12, 86400, 1704326400, "length"),
        ([[]] * 12, 86400, 1704067200, "bad_interval"),
        ([[1.0]] * 12, 0, 1704326400, "length"),
    ],
)
def test_malformed_reasons(spark, variables, interval, end, reason):
    df = spark.createDataFrame(
        [(7, "archive", 1.0, 2.0, 1704067200, end, interval, variables, dt.datetime(2024, 1, 5))],
        "response_id long, kind string, latitude double, longitude double, time long, time_end long, interval int, "
        "variables array<array<double>>, fetched_at timestamp",
    )
    assert [r.reason for r in responses.malformed_responses(df).collect()] == [reason]
    assert responses.decode_responses(df).count() == 0


def test_metric_text_selection(spark):
    df = daily_rows(spark, [(D(2024, 1, 1), 1.0, 1.0, 1.0)])
    assert catalog.select_metrics(df, " precipitation_sum, nope").columns == ["date", "latitude", "longitude", "precipitation_sum"]
    assert catalog.select_metrics(df, "all").columns == ["date", "latitude", "longitude", *METRICS]


def _parse(spark, fn, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    return [r.p.asDict() for r in df.select(fn(F.col("s")).alias("p")).collect()]


def test_date_selector_forms(spark):
    got = _parse(spark, selectors.parse_date_selector, ["2023-1-5", "2023-02-30", " 2024-03-14 : 2024-03-09 ", "2024-01-02, 2024-01-01,2024-01-02", "2024-01-01,", "latest"])
    assert got[0] == {"form": "single", "items": [D(2023, 1, 5)], "start": None, "end": None}
    assert got[1]["form"] == "invalid"
    assert got[2] == {"form": "range", "items": None, "start": D(2024, 3, 14), "end": D(2024, 3, 9)}
    assert got[3]["items"] == [D(2024, 1, 1), D(2024, 1, 2)]
    assert got[4]["form"] == "invalid" and got[5]["form"] == "invalid"


def test_week_selector_forms(spark):
    got = _parse(spark, selectors.parse_week_selector, ["2023-15 : 2023-20", "2023-5", "2023-54", "2023-07, 2023-03,  2023-07", "2023-07 ,2023-08", "2022-40"])
    assert got[0] == {"form": "range", "items": None, "start": 202315, "end": 202320}
    assert got[1]["form"] == "invalid" and got[2]["form"] == "invalid" and got[4]["form"] == "invalid"
    assert got[3] == {"form": "list", "items": [202303, 202307], "start": None, "end": None}
    assert got[5]["items"] == [202240]


def test_previous_week_and_cutoff(spark):
    r = spark.range(1).select(
        weeks.history_cutoff(weeks.as_date("2024-03-13")).alias("c"),
        weeks.previous_week_start(weeks.as_date("2024-03-13")).alias("p"),
    ).first()
    assert r.c == D(2024, 3, 11) and r.p == D(2024, 3, 4)


def test_missing_entries_and_dates(spark):
    df = daily_rows(spark, [(D(2024, 1, 1), 1.0, 1.0, 1.0), (D(2024, 1, 3), 1.0, 1.0, None), (D(2024, 1, 1), 2.0, 2.0, 1.0)])
    gaps = sorted((r.date.day, r.latitude) for r in quality.missing_entries(df, "2024-01-01", "2024-01-03").collect())
    assert gaps == [(2, 1.0), (2, 2.0), (3, 2.0)]
    assert [r.date for r in quality.missing_dates(df, "2024-01-01", "2024-01-03").collect()] == [D(2024, 1, 2)]
    assert quality.missing_entries(df, "2024-01-03", "2024-01-01").count() == 0


def test_differences_drop_rows_around_a_null(spark):
    vals = [1.0, 3.0, None, 8.0, 12.0]
    rows = [(2024, 10 + i, 1.0, 1.0, *([v] * len(METRICS))) for i, v in enumerate(vals)]
    weekly = spark.createDataFrame(rows, "year int, week int, latitude double, longitude double, " + ", ".join(f"{m} double" for m in METRICS))
    got = sorted((r.week, r.temperature_2m_mean) for r in series.weekly_differences(weekly).collect())
    assert got == [(11, 2.0), (14, 4.0)]


def test_means_skip_nulls(spark):
    df = spark.createDataFrame([(1, None), (1, 2.0), (1, 4.0)], "request_id long, v double")
    assert df.groupBy("request_id").agg(F.avg("v")).first()[1] == 3.0


def test_week_start_inverts_labels(spark):
    days = spark.range(0, 3000).select(F.date_add(F.lit("2015-01-01").cast("date"), F.col("id").cast("int")).alias("d"))
    labelled = days.select("d", weeks.iso_year("d").alias("y"), weeks.iso_week("d").alias("w"))
    bad = labelled.where(weeks.week_start("y", "w") != weeks.iso_week_start("d"))
    assert bad.count() == 0
    r = spark.range(1).select(weeks.week_start(F.lit(2023), F.lit(53)).alias("a"), weeks.week_start(F.lit(2020), F.lit(53)).alias("b")).first()
    assert r.a is None and r.b == D(2020, 12, 28)


def test_latest_landing_drops_disagreeing_keys(spark):
    rows = [
        (D(2024, 1, 1), 1.0, 1.0, 1.0, dt.datetime(2024, 1, 2)),
        (D(2024, 1, 1), 1.0, 1.0, 2.0, dt.datetime(2024, 1, 3)),
        (D(2024, 1, 2), 1.0, 1.0, 5.0, dt.datetime(2024, 1, 3)),
        (D(2024, 1, 2), 1.0, 1.0, 6.0, dt.datetime(2024, 1, 3)),
        (D(2024, 1, 3), 1.0, 1.0, float("nan"), dt.datetime(2024, 1, 4)),
        (D(2024, 1, 3), 1.0, 1.0, float("nan"), dt.datetime(2024, 1, 4)),
    ]
    df = spark.createDataFrame(
        [(d, la, lo, *([v] * len(METRICS)), t) for d, la, lo, v, t in rows],
        "date date, latitude double, longitude double, " + ", ".join(f"{m} double" for m in METRICS) + ", ingested_at timestamp",
    )
    got = {r.date: r.temperature_2m_mean for r in cleaning.latest_landing(df).collect()}
    assert got == {D(2024, 1, 1): 2.0, D(2024, 1, 3): None}
