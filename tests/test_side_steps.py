"""Writes that go with a job: quarantines, days outside whole weeks, batches stored whole or not at all, late rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from gridcast.functions.selectors import metric_names_from_text
from gridcast.operators import var
from gridcast.plans import history, provider
from gridcast.schema import DAILY_SCHEMA, METRICS, OBSERVATIONS_SCHEMA, RESPONSES_SCHEMA
from gridcast.session import new_work_dir
from gridcast.sources.store import TableStore
from gridcast.streaming import weekly


def day(spark, date, value=1.0, latitude=1.0):
    return spark.createDataFrame([(dt.date.fromisoformat(date), latitude, 2.0, *[value] * len(METRICS))], DAILY_SCHEMA)


@pytest.fixture
def store(spark):
    return TableStore(spark, new_work_dir(spark, "side-steps"))


def files_of(store, name, year):
    return sorted(f for f in store.read(name).inputFiles() if f"stored_year={year}/" in f)


def test_a_changed_week_leaves_the_files_of_other_years_alone(spark, store):
    days = day(spark, "2022-01-01").unionByName(day(spark, "2023-01-01")).unionByName(day(spark, "2024-01-01"))
    store.replace("daily_history", days)
    before = {year: files_of(store, "daily_history", year) for year in (2022, 2023, 2024)}
    result = store.upsert("daily_history", day(spark, "2023-01-01", 7.0).unionByName(day(spark, "2023-01-02")))
    after = {year: files_of(store, "daily_history", year) for year in (2022, 2023, 2024)}
    assert (result.n_added, result.n_replaced) == (1, 1)
    assert [year for year in before if before[year] != after[year]] == [2023]
    assert {str(r.date): r[METRICS[0]] for r in store.read("daily_history").collect()} == {
        "2022-01-01": 1.0, "2023-01-01": 7.0, "2023-01-02": 1.0, "2024-01-01": 1.0,
    }


def test_removing_a_years_last_row_empties_the_year(spark, store):
    store.replace("daily_history", day(spark, "2022-01-01").unionByName(day(spark, "2023-01-01")))
    store.restate("daily_history", day(spark, "2022-01-01"), day(spark, "2023-01-02"))
    assert sorted(str(r.date) for r in store.read("daily_history").collect()) == ["2023-01-01", "2023-01-02"]


def test_a_table_may_be_replaced_by_what_is_read_from_it(spark, store):
    store.replace("daily_history", day(spark, "2022-01-01").unionByName(day(spark, "2023-01-01")))
    store.replace("daily_history", store.read("daily_history").where("date > '2022-06-01'"))
    assert [str(r.date) for r in store.read("daily_history").collect()] == ["2023-01-01"]


def test_batches_add_up_and_conflicts_are_found_in_each(spark, store):
    for d in ("2024-01-01", "2024-01-02"):
        store.append("daily_history", day(spark, d))
    both = day(spark, "2024-01-02", 5.0).unionByName(day(spark, "2024-01-03"))
    assert store.append("daily_history", both, "ignore").n_added == 1
    assert {r.date.day: r[METRICS[0]] for r in store.read("daily_history").collect()} == {1: 1.0, 2: 1.0, 3: 1.0}


def test_quarantines_and_edge_days_are_written(spark, sf0001, store):
    weeks = history.weekly_rollup(spark, sf0001, store=store)
    head, tail = store.read_side_table("head_days"), store.read_side_table("tail_days")
    cleaned = store.read_side_table("cleaned_history")
    assert weeks.count() > 0 and 0 < head.count() + tail.count() < cleaned.count()
    plan = weeks._jdf.queryExecution().optimizedPlan().toString()
    assert "ingested_at" not in plan and "cleaned_history" in weeks.inputFiles()[0]


def test_undecodable_responses_are_quarantined_with_their_reason(spark, store):
    landed = new_work_dir(spark, "bodiless-response")
    response = (7, "archive", 1.0, 2.0, 1.0, 2.0, 0.0, 0, 86400, 86400, None, dt.datetime(2024, 1, 1))
    spark.createDataFrame([response], RESPONSES_SCHEMA).write.parquet(f"{landed}/provider_responses.parquet")
    assert provider.decode_responses(spark, landed, store=store).count() == 0
    assert [(r.response_id, r.reason) for r in store.read_side_table("quarantine").collect()] == [(7, "no_body")]


def test_metric_names_are_trimmed_of_all_white_space():
    assert metric_names_from_text(f"\t{METRICS[0]}\n, {METRICS[2]} ", METRICS) == [METRICS[0], METRICS[2]]


def test_one_infinite_value_spoils_one_location_only(spark):
    rng = np.random.default_rng(5)
    frames = []
    for latitude in (1.0, 2.0):
        frame = pd.DataFrame(rng.normal(size=(240, len(METRICS))), columns=list(METRICS))
        frame.insert(0, "longitude", 0.0)
        frame.insert(0, "latitude", latitude)
        frame.insert(0, "_monday", [dt.date(2020, 1, 6) + dt.timedelta(weeks=k) for k in range(240)])
        frames.append(frame)
    frames[1].loc[100, METRICS[3]] = np.inf
    diffs = spark.createDataFrame(pd.concat(frames))
    assert {r.latitude: r.status for r in var.train_models(diffs).collect()} == {1.0: "ok", 2.0: "singular"}
    assert {r.latitude: r.status for r in var.fit_var(diffs, 1).collect()} == {1.0: "ok", 2.0: "singular"}
    assert {r.latitude for r in var.select_lag_bic(diffs).where("chosen").collect()} == {1.0}


def test_late_days_of_a_closed_week_are_dropped(spark):
    """Six days of a week land, then a day that closes it, then the seventh."""
    landing = new_work_dir(spark, "late-days")
    batches = [[f"2024-01-0{k}" for k in range(1, 7)], ["2024-01-20"], ["2024-01-07", "2024-01-30"]]
    for k, days in enumerate(batches):
        rows = [(dt.date.fromisoformat(d), 1.0, 2.0, *[1.0] * len(METRICS), dt.datetime(2024, 2, 1, k), "made-up.csv") for d in days]
        spark.createDataFrame(rows, OBSERVATIONS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{landing}/{k}")
        weekly.stream_weekly_rollup(
            spark, f"{landing}/[0-9]/*.parquet", f"{landing}/out", f"{landing}/checkpoint", max_files_per_trigger=None
        ).awaitTermination()
    out = weekly.read_weekly_output(spark, f"{landing}/out").where("week = 1").collect()
    assert [r.precipitation_sum for r in out] == [6.0]


def test_results_do_not_depend_on_the_session_zone(spark, sf0001):
    expected = history.week_labels(spark, sf0001).count()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert history.week_labels(spark, sf0001).count() == expected
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
