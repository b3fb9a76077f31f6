"""Per-location weekly series operators: differences, their inverse, and the latest rows.

Every window is partitioned by location and ordered by the Monday of the
(year, week) label. A location holds at most one row per week, so each
window partition is bounded by the length of the calendar, not the data.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions import weeks
from gridcast.schema import LOCATION, METRICS


def with_monday(weekly: DataFrame) -> DataFrame:
    return weekly.withColumn("_monday", weeks.week_start("year", "week"))


def _series_window():
    return Window.partitionBy(*LOCATION).orderBy("_monday")


def weekly_differences(weekly: DataFrame, metrics: Iterable[str] = METRICS) -> DataFrame:
    """Each metric minus the previous row of its location, even across missing weeks.

    Rows with any NULL difference are dropped, so the first row of each
    location goes, and one NULL value removes two rows.
    """
    metrics = list(metrics)
    w = _series_window()
    framed = with_monday(weekly)
    diffs = framed.select(
        "year", "week", *LOCATION, *[(F.col(m) - F.lag(m).over(w)).alias(m) for m in metrics]
    )
    return diffs.dropna("any", subset=metrics)


def differences_with_levels(weekly: DataFrame, metrics: Iterable[str] = METRICS) -> DataFrame:
    """Difference rows that also carry the previous and current levels (``prev_<m>``, ``level_<m>``)."""
    metrics = list(metrics)
    w = _series_window()
    framed = with_monday(weekly)
    out = framed.select(
        "year",
        "week",
        "_monday",
        *LOCATION,
        *[(F.col(m) - F.lag(m).over(w)).alias(m) for m in metrics],
        *[F.lag(m).over(w).alias(f"prev_{m}") for m in metrics],
        *[F.col(m).alias(f"level_{m}") for m in metrics],
    )
    return out.dropna("any", subset=metrics)


def undifference(diffs: DataFrame, start_levels: DataFrame, metrics: Iterable[str] = METRICS) -> DataFrame:
    """Levels rebuilt as a starting level plus the running sum of differences.

    ``start_levels`` holds one row per location with the metric levels to
    start from. No clipping, so rainfall can go negative.
    """
    metrics = list(metrics)
    w = Window.partitionBy(*LOCATION).orderBy("_monday").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = start_levels.select(*LOCATION, *[F.col(m).alias(f"_start_{m}") for m in metrics])
    joined = with_monday(diffs).join(starts, list(LOCATION), "inner")
    return joined.select(
        "year", "week", *LOCATION, *[(F.col(f"_start_{m}") + F.sum(m).over(w)).alias(m) for m in metrics]
    )


def latest_rows(weekly: DataFrame, n: int) -> DataFrame:
    """The last ``n`` rows of every location in week order, rank 1 for the latest.

    A ``row_number`` filter that Spark turns into a per-partition group limit.
    """
    w = Window.partitionBy(*LOCATION).orderBy(F.col("_monday").desc())
    ranked = with_monday(weekly).withColumn("rank", F.row_number().over(w))
    cols = [c for c in weekly.columns if c not in ("year", "week", *LOCATION)]
    return ranked.where(F.col("rank") <= n).select(*LOCATION, F.col("rank").cast("int"), "year", "week", *cols)


def future_weeks(weekly: DataFrame, horizon: int) -> DataFrame:
    """For each location, the ``horizon`` Mondays after its last week, with ISO labels."""
    last = with_monday(weekly).groupBy(*LOCATION).agg(F.max("_monday").alias("_last"))
    steps = last.select(*LOCATION, "_last", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    monday = F.date_add(F.col("_last"), F.col("h") * 7)
    return steps.select(
        *LOCATION,
        F.col("h").cast("int").alias("h"),
        monday.alias("monday"),
        weeks.iso_year(monday).alias("year"),
        weeks.iso_week(monday).alias("week"),
    )


def weekly_anomalies(weekly: DataFrame, metrics: Iterable[str] = METRICS) -> DataFrame:
    """Each weekly value minus the mean of the same ISO week at that location over earlier years.

    The window is partitioned by location and week number and ordered by
    year, so each partition holds one row per year. Rows with no earlier year
    have ``n_prior_years = 0`` and NULL anomalies.
    """
    metrics = list(metrics)
    w = Window.partitionBy(*LOCATION, "week").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    return weekly.select(
        "year",
        "week",
        *LOCATION,
        F.count(F.lit(1)).over(w).alias("n_prior_years"),
        *[(F.col(m) - F.avg(m).over(w)).alias(m) for m in metrics],
    )
