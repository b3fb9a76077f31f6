"""Physical plans: filters reach the scan, columns are pruned, and no row-at-a-time Python runs."""

from __future__ import annotations

from gridcast.plans import history, lookups


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_filter_reaches_the_scan(spark, sf001):
    text = plan_text(history.on_dates(spark, sf001))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date" in text


def test_projection_prunes_columns(spark, sf001):
    text = plan_text(history.metric_projection(spark, sf001))
    assert "ReadSchema: struct<date:date,latitude:double,longitude:double,precipitation_sum:double>" in text


def test_history_cutoff_reaches_the_scan(spark, sf001):
    text = plan_text(history.clean_history(spark, sf001))
    assert "LessThanOrEqual(date,2025-06-16)" in text


def test_lookup_plan_has_no_python_udf(spark, sf001):
    text = plan_text(lookups.daily_lookup(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_no_pairwise_joins_in_lookup_and_snapping(spark, sf001):
    for df in (lookups.daily_lookup(spark, sf001), lookups.nearest_location(spark, sf001)):
        df.write.format("noop").mode("overwrite").save()
        text = plan_text(df)
        assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


def test_points_are_not_multiplied_or_sorted_to_find_their_location(spark, sf001):
    text = plan_text(lookups.nearest_location(spark, sf001))
    assert "Window" not in text and "Generate" not in text and "SortAggregate" not in text


def test_request_demand_does_not_join_points_with_their_locations_again(spark, sf001):
    assert "SortMergeJoin" not in plan_text(lookups.request_demand_by_location(spark, sf001))
