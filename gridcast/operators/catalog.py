"""Catalogue queries over the daily and weekly tables: projections, filters, spans."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions import selectors, weeks
from gridcast.schema import LOCATION, NON_METRIC_COLUMNS


def metric_names(df: DataFrame) -> list[str]:
    """Metric columns of a table: every column that is not a key, tag or landing column."""
    return [c for c in df.columns if c not in NON_METRIC_COLUMNS]


def period_columns(df: DataFrame) -> list[str]:
    return [c for c in ("date", "year", "week") if c in df.columns]


def select_metrics(df: DataFrame, metrics: str) -> DataFrame:
    """Period and location columns, then the metrics named by ``'all'`` or a comma list.

    Names are trimmed and case-sensitive; unknown names are ignored and a
    repeated name counts once. Values are unchanged.
    """
    chosen = selectors.metric_names_from_text(metrics, df.columns)
    return df.select(*period_columns(df), *LOCATION, *chosen)


def at_locations(df: DataFrame, points: DataFrame) -> DataFrame:
    """Rows of ``df`` whose coordinates equal one of ``points`` exactly.

    A left semi join: each row appears once however many points name it.
    """
    keys = points.select(*LOCATION).distinct()
    return df.join(keys, list(LOCATION), "left_semi").select(*df.columns)


def at_location(df: DataFrame, latitude: float, longitude: float) -> DataFrame:
    return df.where((F.col("latitude") == F.lit(latitude)) & (F.col("longitude") == F.lit(longitude)))


def _parsed_parameter(spark: SparkSession, parsed) -> dict:
    """Evaluate a parsed selector of a literal once, so filters can use plain literals."""
    row = spark.range(1).select(parsed.alias("p")).first()
    return row["p"].asDict()


def on_dates(df: DataFrame, selector: str) -> DataFrame:
    """Rows whose date matches a date selector: one date, a set, or an ordered inclusive range.

    The selector is parsed once and turned into ``=``, ``IN`` or ``BETWEEN`` on
    literals, which reach the Parquet scan as pushed filters.
    """
    spark = df.sparkSession
    sel = _parsed_parameter(spark, selectors.parse_date_selector(F.lit(selector)))
    d = F.col("date")
    if sel["form"] == selectors.RANGE:
        lo, hi = sorted([sel["start"], sel["end"]])
        return df.where(d.between(F.lit(lo), F.lit(hi)))
    if sel["form"] in (selectors.SINGLE, selectors.LIST):
        items = sel["items"]
        return df.where(d == F.lit(items[0])) if len(items) == 1 else df.where(d.isin(*items))
    return df.where(F.lit(False))


def in_weeks(df: DataFrame, selector: str) -> DataFrame:
    """Weekly rows whose (year, week) pair matches a week selector.

    A plain bound on ``year`` is added beside the encoded comparison, since
    only the plain column can be pushed to a scan.
    """
    spark = df.sparkSession
    sel = _parsed_parameter(spark, selectors.parse_week_selector(F.lit(selector)))
    key = weeks.week_key("year", "week")
    if sel["form"] == selectors.RANGE:
        lo, hi = sorted([sel["start"], sel["end"]])
        return df.where(F.col("year").between(lo // 100, hi // 100) & key.between(lo, hi))
    if sel["form"] in (selectors.SINGLE, selectors.LIST):
        items = sel["items"]
        years = sorted({i // 100 for i in items})
        return df.where(F.col("year").isin(*years) & key.isin(*items))
    return df.where(F.lit(False))


def locations(df: DataFrame) -> DataFrame:
    """Distinct stored coordinate pairs."""
    return df.select(*LOCATION).distinct()


def location_summary(df: DataFrame) -> DataFrame:
    """Per exact location: number of distinct dates, first and last date."""
    return df.groupBy(*LOCATION).agg(
        F.countDistinct("date").alias("n_days"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )


def dates(df: DataFrame) -> DataFrame:
    """Distinct dates present."""
    return df.select("date").distinct()


def date_summary(df: DataFrame) -> DataFrame:
    """Per distinct date: how many distinct exact locations have a row on it."""
    return df.groupBy("date").agg(F.countDistinct(*LOCATION).alias("n_locations"))


def daily_timespan(df: DataFrame) -> DataFrame:
    """One row: first and last date; NULLs for an empty table."""
    return df.agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def weekly_timespan(df: DataFrame) -> DataFrame:
    """One row: first and last (year, week) as ``YYYY-WW``; NULLs for an empty table."""
    pair = F.struct("year", "week")
    agg = df.agg(F.min(pair).alias("lo"), F.max(pair).alias("hi"))
    return agg.select(
        F.when(F.col("lo").isNotNull(), weeks.format_week("lo.year", "lo.week")).alias("first_week"),
        F.when(F.col("hi").isNotNull(), weeks.format_week("hi.year", "hi.week")).alias("last_week"),
    )


def named_timespans(tables: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """Daily timespans of several tables, one row per table name."""
    out = None
    for name, df in tables:
        row = daily_timespan(df).select(F.lit(name).alias("table_name"), "first_date", "last_date")
        out = row if out is None else out.unionByName(row)
    return out
