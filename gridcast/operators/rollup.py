"""Weekly rollup of daily history, in ISO and legacy week modes.

Only whole weeks are rolled up: the table is trimmed to the span between its
first Monday and its last Sunday. The bounds are global, over the whole
table, and inner gaps are not checked, so a week with missing days is still
aggregated over the days present. The bounds are scalar subqueries, so the
trim is a filter on the same scan rather than a join.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions import weeks
from gridcast.schema import LOCATION, METRICS, WEEKLY_AGGREGATE


def weekly_aggregates(metrics: Iterable[str] = METRICS) -> list[Column]:
    """The weekly aggregate of each metric.

    Means, maxima and minima skip NULLs and are NULL when every day is NULL;
    sums skip NULLs and are 0 when every day is NULL.
    """
    out = []
    for m in metrics:
        kind = WEEKLY_AGGREGATE[m]
        if kind == "mean":
            expr = F.avg(m)
        elif kind == "max":
            expr = F.max(m)
        elif kind == "min":
            expr = F.min(m)
        else:
            expr = F.coalesce(F.sum(m), F.lit(0.0))
        out.append(expr.alias(m))
    return out


def complete_week_bounds(daily: DataFrame) -> tuple[Column, Column]:
    """Scalar columns for the first Monday and the last Sunday in ``daily``."""
    first_monday = daily.agg(F.min(F.when(F.dayofweek("date") == 2, F.col("date")))).scalar()
    last_sunday = daily.agg(F.max(F.when(F.dayofweek("date") == 1, F.col("date")))).scalar()
    return first_monday, last_sunday


def week_parts(daily: DataFrame) -> DataFrame:
    """``daily`` with boolean ``in_head``, ``in_main`` and ``in_tail`` columns.

    A comparison with a bound that does not exist is false: with no Monday,
    main and head are empty; with no Sunday, main and tail are empty.
    """
    m, s = complete_week_bounds(daily)
    d = F.col("date")
    return daily.select(
        *daily.columns,
        F.coalesce(d < m, F.lit(False)).alias("in_head"),
        F.coalesce((d >= m) & (d <= s), F.lit(False)).alias("in_main"),
        F.coalesce(d > s, F.lit(False)).alias("in_tail"),
    )


def split_complete_weeks(daily: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(main, head, tail)``: whole weeks, the days before the first Monday, the days after the last Sunday."""
    parts = week_parts(daily)
    cols = daily.columns
    return (
        parts.where("in_main").select(*cols),
        parts.where("in_head").select(*cols),
        parts.where("in_tail").select(*cols),
    )


def rollup_weeks(daily: DataFrame, metrics: Iterable[str] = METRICS) -> DataFrame:
    """ISO Monday-to-Sunday aggregates of already trimmed daily rows.

    Groups on the week's Monday and the location (one hash aggregation with a
    map-side partial step), then labels the Monday with its ISO year and week.
    """
    metrics = list(metrics)
    grouped = daily.groupBy(weeks.iso_week_start("date").alias("_monday"), *LOCATION).agg(*weekly_aggregates(metrics))
    return grouped.select(
        weeks.iso_year("_monday").alias("year"),
        weeks.iso_week("_monday").alias("week"),
        *LOCATION,
        *metrics,
    )


def weekly_rollup(daily: DataFrame, metrics: Iterable[str] = METRICS) -> DataFrame:
    """ISO weekly rows per location over the whole weeks of ``daily``."""
    main, _, _ = split_complete_weeks(daily)
    return rollup_weeks(main, metrics)


def weekly_rollup_with_edges(daily: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(weekly, head, tail)``: the rollup plus the daily rows left outside whole weeks."""
    main, head, tail = split_complete_weeks(daily)
    return rollup_weeks(main), head, tail


def rollup_weeks_legacy(daily: DataFrame, metrics: Iterable[str] = METRICS) -> DataFrame:
    """Legacy buckets of already trimmed daily rows.

    Each date joins the bucket ending on the first Sunday strictly after it;
    the label is that Sunday's calendar year and ISO week. Buckets with equal
    labels, such as the two labelled (2023, 52), stay separate rows.
    """
    metrics = list(metrics)
    grouped = daily.groupBy(weeks.legacy_week_end("date").alias("week_end"), *LOCATION).agg(
        F.count(F.lit(1)).alias("n_days"), *weekly_aggregates(metrics)
    )
    return grouped.select(
        "week_end",
        F.year("week_end").cast("int").alias("year"),
        F.weekofyear("week_end").cast("int").alias("week"),
        *LOCATION,
        "n_days",
        *metrics,
    )


def weekly_rollup_legacy(daily: DataFrame, metrics: Iterable[str] = METRICS) -> DataFrame:
    """Legacy weekly rows over the whole weeks of ``daily``."""
    main, _, _ = split_complete_weeks(daily)
    return rollup_weeks_legacy(main, metrics)



def legacy_key_collisions(legacy_weekly: DataFrame) -> DataFrame:
    """(year, week, location) labels that the legacy mode gives to two or more buckets.

    A label is shared by at most a handful of buckets, so collecting their
    week ends per group is bounded.
    """
    return (
        legacy_weekly.groupBy("year", "week", *LOCATION)
        .agg(F.count(F.lit(1)).alias("n_buckets"), F.sort_array(F.collect_list("week_end")).alias("week_ends"))
        .where(F.col("n_buckets") >= 2)
    )


def week_labels(dates: DataFrame) -> DataFrame:
    """Both week labels of each distinct date."""
    d = F.col("date")
    return dates.select("date").distinct().select(
        d,
        weeks.iso_week_end(d).alias("iso_week_end"),
        weeks.iso_year(d).alias("iso_year"),
        weeks.iso_week(d).alias("iso_week"),
        weeks.legacy_week_end(d).alias("legacy_week_end"),
        weeks.legacy_year(d).alias("legacy_year"),
        weeks.legacy_week(d).alias("legacy_week"),
    )
