"""Model-side reports on the landed tables: backtest, weekly batch check, status summary."""

from __future__ import annotations

from pyspark.sql import functions as F

from gridcast.plans import fetching, forecasting, lookups
from gridcast.schema import METRICS
from gridcast.sources import landed


def test_backtest_scores_every_metric_of_every_model(spark, sf001):
    scores = forecasting.forecast_backtest(spark, sf001).collect()
    locations = {(r.latitude, r.longitude) for r in scores}
    assert len(scores) == len(locations) * len(METRICS) and locations
    assert all(0 <= r.n_weeks <= 52 for r in scores)
    assert all(r.mae is None or r.mae >= abs(r.bias) - 1e-9 for r in scores)


def test_weekly_batch_check_flags_overlapping_sources(spark, sf001):
    found = fetching.weekly_key_violations(spark, sf001).collect()
    assert found and {r.rule for r in found} == {"duplicate_key"}
    assert all(r.n_rows == 2 for r in found)


def test_status_summary_counts_each_request_once(spark, sf001):
    summary = lookups.lookup_status_summary(spark, sf001)
    per_kind = {r.kind: r.n for r in summary.groupBy("kind").agg(F.sum("n_requests").alias("n")).collect()}
    reqs = landed.lookup_requests(spark, sf001)
    expected = {r.kind: r.n for r in reqs.groupBy("kind").agg(F.countDistinct("request_id").alias("n")).collect()}
    assert per_kind == expected
    assert {r.status for r in summary.collect()} <= {"row", "means", "empty", "invalid"}
