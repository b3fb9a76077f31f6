"""Repair of stored histories after late and corrected daily rows, limited to the days and weeks they touch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions import weeks
from gridcast.operators.cleaning import null_safe_equal
from gridcast.operators.rollup import rollup_weeks, week_parts
from gridcast.schema import DAILY_KEY, METRICS, WEEKLY_KEY

ADDED, REMOVED, CHANGED = "added", "removed", "changed"


def changed_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Daily keys that only one of two histories has, or that differ in a metric; NULL equals NULL."""
    old, new = (d.select(*DAILY_KEY, F.struct(*METRICS).alias(name)) for d, name in ((before, "old"), (after, "new")))
    same = null_safe_equal([F.col(f"old.{m}") for m in METRICS], [F.col(f"new.{m}") for m in METRICS])
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    return old.join(new, list(DAILY_KEY), "full_outer").where(~(both & same)).select(*DAILY_KEY)


def weekly_changes(stored_weekly: DataFrame, before: DataFrame, after: DataFrame, days: DataFrame) -> DataFrame:
    """What the stored weeks need to match the daily history ``after``: ``change`` and the new values per week.

    ``before`` is the daily history that the stored weeks were made of, ``days`` the daily keys that
    changed since. Weeks are touched by such a day, or by a shift of the first or last whole week; only
    those are rolled up again.
    """
    def labelled(daily: DataFrame) -> DataFrame:
        return daily.select(weeks.iso_year("date").alias("year"), weeks.iso_week("date").alias("week"), "latitude", "longitude")

    old_parts, new_parts = week_parts(before), week_parts(after)
    whole = new_parts.where("in_main").select(*after.columns)
    bounds = [
        p.where("in_main").agg(F.min("date").alias("low"), F.max("date").alias("high")).first() for p in (old_parts, new_parts)
    ]

    def outside(daily: DataFrame, low, high) -> DataFrame:
        return daily if low is None else daily.where((F.col("date") < F.lit(low)) | (F.col("date") > F.lit(high)))

    shifted = outside(whole, *bounds[0]).unionByName(outside(old_parts.where("in_main").select(*before.columns), *bounds[1]))
    touched = labelled(days).unionByName(labelled(shifted)).distinct()
    in_week = whole.withColumns({"year": weeks.iso_year("date"), "week": weeks.iso_week("date")})
    restated = rollup_weeks(in_week.join(touched, list(WEEKLY_KEY), "left_semi"))
    old = stored_weekly.join(touched, list(WEEKLY_KEY), "left_semi").select(*WEEKLY_KEY, F.lit(True).alias("_old"))
    joined = restated.withColumn("_new", F.lit(True)).join(old, list(WEEKLY_KEY), "full_outer")
    change = F.when(F.col("_old").isNull(), ADDED).when(F.col("_new").isNull(), REMOVED).otherwise(CHANGED)
    return joined.select(*WEEKLY_KEY, change.alias("change"), *METRICS)
