"""Gap detection and health checks of daily history.

The expected calendar is generated per location with ``explode(sequence)``
and compared to the stored keys with an anti join, so the work is
proportional to locations times days and runs in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.weeks import as_date
from gridcast.schema import DAILY_KEY, LOCATION


def date_range(start, end):
    """Array of dates from ``start`` to ``end`` inclusive; empty when ``start`` is after ``end``."""
    s, e = as_date(start), as_date(end)
    return F.when(s <= e, F.sequence(s, e)).otherwise(F.array().cast("array<date>"))


def missing_entries(daily: DataFrame, start, end) -> DataFrame:
    """Every (date, location) in ``[start, end]`` with no row, for locations seen anywhere in ``daily``.

    A row whose metrics are all NULL still counts as present.
    """
    locs = daily.select(*LOCATION).distinct()
    spine = locs.select(F.explode(date_range(start, end)).alias("date"), *LOCATION)
    present = daily.select(*DAILY_KEY).where(F.col("date").between(as_date(start), as_date(end)))
    return spine.join(present, list(DAILY_KEY), "left_anti").select(*DAILY_KEY)


def missing_dates(daily: DataFrame, start, end) -> DataFrame:
    """Dates in ``[start, end]`` with no row at any location."""
    spark = daily.sparkSession
    spine = spark.range(1).select(F.explode(date_range(start, end)).alias("date"))
    present = daily.select("date").where(F.col("date").between(as_date(start), as_date(end))).distinct()
    return spine.join(present, ["date"], "left_anti")


def completeness(daily: DataFrame, start, end) -> DataFrame:
    """Per location the number of missing days and a pass flag, plus a summary row.

    The summary row has NULL coordinates, the total missing count, and passes
    only when every location passes; with no locations it passes with 0.
    """
    locs = daily.select(*LOCATION).distinct()
    gaps = missing_entries(daily, start, end).groupBy(*LOCATION).agg(F.count(F.lit(1)).alias("n_missing"))
    per_loc = locs.join(gaps, list(LOCATION), "left").select(
        *LOCATION, F.coalesce(F.col("n_missing"), F.lit(0)).cast("long").alias("n_missing")
    ).withColumn("passed", F.col("n_missing") == 0)
    summary = per_loc.agg(
        F.coalesce(F.sum("n_missing"), F.lit(0)).cast("long").alias("n_missing"),
        F.coalesce(F.bool_and("passed"), F.lit(True)).alias("passed"),
    ).select(
        F.lit(None).cast("double").alias("latitude"),
        F.lit(None).cast("double").alias("longitude"),
        "n_missing",
        "passed",
    )
    return per_loc.unionByName(summary)


def completeness_by_date(daily: DataFrame, start, end) -> DataFrame:
    """One row: the number of dates with no row anywhere, and whether it is zero."""
    n = missing_dates(daily, start, end).agg(F.count(F.lit(1)).cast("long").alias("n_missing"))
    return n.withColumn("passed", F.col("n_missing") == 0)
