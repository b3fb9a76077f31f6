"""Table store rules, service jobs that write tables, and streams that survive a restart."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from gridcast.plans import forecasting, history, lookups
from gridcast.schema import DAILY_SCHEMA, METRICS
from gridcast.session import new_work_dir
from gridcast.sources.store import KeyConflictError, TableRuleError, TableStore

D = dt.date


def rows(spark, items):
    return spark.createDataFrame([(d, 1.0, 1.0, *([v] * len(METRICS))) for d, v in items], DAILY_SCHEMA)


@pytest.fixture()
def store(spark):
    return TableStore(spark, new_work_dir(spark, "test-store"))


def test_append_conflict_rules(spark, store):
    store.replace("daily_history", rows(spark, [(D(2024, 1, 1), 1.0)]))
    batch = rows(spark, [(D(2024, 1, 1), 9.0), (D(2024, 1, 2), 2.0)])
    with pytest.raises(KeyConflictError):
        store.append("daily_history", batch, "error")
    assert store.read("daily_history").count() == 1
    store.append("daily_history", batch, "ignore")
    assert {r.date: r.temperature_2m_mean for r in store.read("daily_history").collect()} == {D(2024, 1, 1): 1.0, D(2024, 1, 2): 2.0}
    store.append("daily_history", batch, "replace")
    assert {r.date: r.temperature_2m_mean for r in store.read("daily_history").collect()} == {D(2024, 1, 1): 9.0, D(2024, 1, 2): 2.0}


def test_rule_breaking_batches_write_nothing(spark, store):
    dup = rows(spark, [(D(2024, 1, 1), 1.0), (D(2024, 1, 1), 2.0)])
    with pytest.raises(TableRuleError):
        store.replace("daily_history", dup)
    assert not store.exists("daily_history")


def test_status_of_a_fresh_store(spark, store):
    store.create_tables()
    got = {r.table_name: (r.exists, r.is_empty, r.needs_bootstrap) for r in store.status().collect()}
    assert got["daily_history"] == (True, True, True)


def test_lookups_answer_from_a_given_store(spark, sf001, store):
    from tests.frames import canonical

    forecasting.refresh_forecasts_in(store, history.clean_history(spark, sf001), 30)
    store.replace("daily_history", history.clean_history(spark, sf001))
    store.replace("daily_forecast", store.read("daily_history").limit(0))
    files = {name: store.read(name).inputFiles() for name in ("daily_history", "weekly_history", "weekly_forecast")}
    assert lookups.weekly_lookup(spark, sf001, store=store).where("status = 'row'").count() > 0
    answers = canonical(lookups.daily_lookup(spark, sf001, store=store).toPandas())
    assert len(answers) and files == {name: store.read(name).inputFiles() for name in files}


def test_model_store_upsert_keeps_other_locations(spark, sf001, store):
    models = forecasting.train_models(spark, sf001)
    forecasting.save_models(store, models)
    one = models.orderBy("latitude").limit(1).withColumn("lag", F.lit(99))
    forecasting.save_models(store, one)
    stored = {(r.latitude, r.longitude): r.lag for r in forecasting.load_models(store).collect()}
    assert len(stored) == models.count() and sorted(stored.values()).count(99) == 1
