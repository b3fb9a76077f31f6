"""Cleaning of landed daily rows: conforming, deduplication and per-key resolution.

The cleaned daily history keeps, for every (date, latitude, longitude), the
row of the latest landing. Exact repeats are harmless; a key whose latest
landings still disagree is left out, since no row can be trusted for it.
Coordinates are compared exactly, bit for bit: a value that went through
single precision is a different location.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.weeks import as_date
from gridcast.operators.repeats import merge_repeats
from gridcast.schema import DAILY_KEY, DAILY_SCHEMA, METRICS


def nan_to_null(c: Column | str) -> Column:
    """NULL for NaN, the value otherwise: Spark's avg and max would propagate NaN."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def metrics_as_null(df: DataFrame, metrics: Iterable[str] = METRICS) -> DataFrame:
    """Replace NaN by NULL in each metric column present in ``df``."""
    wanted = set(metrics)
    return df.select(*[nan_to_null(c).alias(c) if c in wanted else F.col(c) for c in df.columns])


def null_safe_equal(left: Iterable[Column], right: Iterable[Column]) -> Column:
    """True when every pair of columns is equal, NULL equal to NULL."""
    result = F.lit(True)
    for a, b in zip(left, right, strict=True):
        result = result & a.eqNullSafe(b)
    return result


def conform_daily(
    df: DataFrame, exclude: Iterable[str] = (), strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Fit records to the daily table schema by column name.

    Absent metrics become NULL and NaN becomes NULL; columns outside the
    schema are dropped, or rejected with ``strict``; ``exclude`` names columns
    dropped first. Returns ``(accepted, quarantine)`` where the quarantine holds
    the rows with a NULL date, latitude or longitude.
    """
    dropped = set(exclude)
    present = [c for c in df.columns if c not in dropped]
    unknown = [c for c in present if c not in DAILY_SCHEMA.names]
    if strict and unknown:
        raise ValueError(f"columns not in the daily schema: {unknown}")
    cols = []
    for field in DAILY_SCHEMA.fields:
        if field.name in present:
            value = F.col(field.name).cast(field.dataType)
            if field.name in METRICS:
                value = nan_to_null(value)
        else:
            value = F.lit(None).cast(field.dataType)
        cols.append(value.alias(field.name))
    shaped = df.select(*cols)
    bad_key = F.col("date").isNull() | F.col("latitude").isNull() | F.col("longitude").isNull()
    return shaped.where(~bad_key), shaped.where(bad_key)


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Drop rows equal to another in every column.

    Grouping treats NULLs as equal and normalises NaN, so NaNs are equal too.
    Rows sharing a key but differing elsewhere all survive.
    """
    return df.dropDuplicates()


def first_landing(df: DataFrame, also_by: Iterable[Column] = (), order_col: str = "ingested_at") -> DataFrame:
    """Per daily key, the metrics of the earliest landing; left out when landings of that time differ.

    ``also_by`` adds grouping columns, such as a stream's event-time window.
    """
    values = F.struct(*[nan_to_null(m).alias(m) for m in METRICS])
    newest_last = -F.unix_micros(F.col(order_col))
    agg = df.groupBy(*also_by, *DAILY_KEY).agg(
        F.min_by(values, F.struct(F.col(order_col), values)).alias("_lo"),
        F.max_by(values, F.struct(newest_last, values)).alias("_hi"),
    )
    agree = null_safe_equal([F.col(f"_hi.{m}") for m in METRICS], [F.col(f"_lo.{m}") for m in METRICS])
    return agg.where(agree).select(*DAILY_KEY, *[F.col(f"_lo.{m}").alias(m) for m in METRICS])


def latest_landing(df: DataFrame, order_col: str = "ingested_at", metrics: Iterable[str] = METRICS) -> DataFrame:
    """Per daily key, the metrics of the latest landing by ``order_col``.

    One partial and final aggregation on the key: the largest and the smallest
    metric vector among the latest landings are kept, and the key is left out
    when they differ. Exact repeats do not change either.
    """
    metrics = list(metrics)
    values = F.struct(*[nan_to_null(m).alias(m) for m in metrics])
    newest_first = -F.unix_micros(F.col(order_col))
    agg = df.groupBy(*DAILY_KEY).agg(
        F.max_by(values, F.struct(F.col(order_col), values)).alias("_hi"),
        F.min_by(values, F.struct(newest_first, values)).alias("_lo"),
    )
    agree = null_safe_equal([F.col(f"_hi.{m}") for m in metrics], [F.col(f"_lo.{m}") for m in metrics])
    return agg.where(agree).select(*DAILY_KEY, *[F.col(f"_hi.{m}").alias(m) for m in metrics])


def daily_history(observations: DataFrame, cutoff=None) -> DataFrame:
    """Cleaned daily history: NaN as NULL, latest landing per key, dates up to ``cutoff``.

    The date filter is applied before the aggregation, so it reaches the scan. Most keys landed once; only
    the rows of the others are brought together.
    """
    rows = observations.where(F.col("date").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    if cutoff is not None:
        rows = rows.where(F.col("date") <= as_date(cutoff))
    landed = metrics_as_null(rows.select(*DAILY_KEY, "ingested_at", *METRICS))
    latest = merge_repeats(landed, DAILY_KEY, lambda r: latest_landing(r).withColumn("ingested_at", F.lit(None).cast("timestamp")))
    return latest.drop("ingested_at")


def key_violations(observations: DataFrame) -> DataFrame:
    """Landed rows that break the daily table rules, with the rule broken.

    Rows are first made NaN-free and exact repeats counted once. ``null_key``
    marks a NULL date, latitude or longitude; ``duplicate_key`` marks every
    row of a key held by more than one distinct row.
    """
    distinct_rows = metrics_as_null(observations).dropDuplicates()
    null_key = F.col("date").isNull() | F.col("latitude").isNull() | F.col("longitude").isNull()
    per_key = distinct_rows.withColumn(
        "_n", F.count(F.lit(1)).over(_key_window())
    )
    rule = F.when(null_key, F.lit("null_key")).when(F.col("_n") > 1, F.lit("duplicate_key"))
    return (
        per_key.select(*DAILY_KEY, "ingested_at", rule.alias("rule"))
        .where(F.col("rule").isNotNull())
    )


def _key_window():
    from pyspark.sql import Window

    return Window.partitionBy(*DAILY_KEY)


def landings(observations: DataFrame, decoded_archive: DataFrame | None = None) -> DataFrame:
    """Every landing of a daily value: observation rows and decoded archive responses.

    Columns: the daily key, ``landed_at`` and the 12 metrics with NaN as NULL;
    exact repeats once.
    """
    obs = observations.select(
        *DAILY_KEY, F.col("ingested_at").alias("landed_at"), *[nan_to_null(m).alias(m) for m in METRICS]
    )
    if decoded_archive is not None:
        arc = decoded_archive.select(
            *DAILY_KEY, F.col("fetched_at").alias("landed_at"), *[nan_to_null(m).alias(m) for m in METRICS]
        )
        obs = obs.unionByName(arc)
    return obs.dropDuplicates()


def revised_values(landed: DataFrame) -> DataFrame:
    """Each metric value of a day and location that differs from the previous landing.

    Landings of a key are ordered by ``landed_at``; equal times are ordered by
    value, NULL first. NULL against a value counts as a change, NULL against
    NULL does not. Metrics are unpivoted so each (key, metric) is one small
    window partition.
    """
    from pyspark.sql import Window

    long = landed.unpivot(
        [*DAILY_KEY, "landed_at"], list(METRICS), "metric", "value"
    )
    w = Window.partitionBy(*DAILY_KEY, "metric").orderBy(F.col("landed_at"), F.col("value").asc_nulls_first())
    with_prev = long.select(
        *DAILY_KEY,
        "metric",
        F.lag("value").over(w).alias("old_value"),
        F.col("value").alias("new_value"),
        F.lag("landed_at").over(w).alias("old_landed_at"),
        F.col("landed_at").alias("new_landed_at"),
        F.row_number().over(w).alias("_rn"),
    )
    return with_prev.where(
        (F.col("_rn") > 1) & ~F.col("old_value").eqNullSafe(F.col("new_value"))
    ).drop("_rn")
