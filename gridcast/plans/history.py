"""Reports over the cleaned daily history and its weekly rollups.

Every function takes ``(spark, data_dir)`` where ``data_dir`` holds the landed
Parquet tables, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.weeks import as_date, history_cutoff
from gridcast.operators import catalog, cleaning, quality, rollup, series
from gridcast.plans import defaults
from gridcast.plans.sql_fragments import (
    METRIC_LIST,
    clean_history_cte,
    iso_weekly_cte,
    nan_as_null,
    weekly_aggregates_sql,
)
from gridcast.schema import LOCATION, METRICS
from gridcast.session import new_work_dir
from gridcast.sources import landed
from gridcast.sources.store import TableStore


def clean_history(spark: SparkSession, data_dir: str, as_of: str | None = defaults.AS_OF) -> DataFrame:
    """Daily history as the service stores it for ``as_of``: cleaned, up to the cutoff."""
    obs = landed.observations(spark, data_dir)
    cutoff = None if as_of is None else history_cutoff(as_date(as_of))
    return cleaning.daily_history(obs, cutoff)


def stored_history(spark: SparkSession, data_dir: str, as_of: str = defaults.AS_OF, store: TableStore | None = None) -> DataFrame:
    """The cleaned history written once; the bounds of its whole weeks and the weeks themselves both read it."""
    store = store or TableStore(spark, new_work_dir(spark, "history"))
    return store.keep("cleaned_history", clean_history(spark, data_dir, as_of))


def weekly_history(spark: SparkSession, data_dir: str, as_of: str = defaults.AS_OF) -> DataFrame:
    """ISO weekly rollup of the cleaned history for ``as_of``."""
    return rollup.weekly_rollup(stored_history(spark, data_dir, as_of))


def weekly_rollup(
    spark: SparkSession, data_dir: str, as_of: str = defaults.AS_OF, store: TableStore | None = None
) -> DataFrame:
    """ISO Monday-to-Sunday weeks per location over whole weeks of cleaned history.

    The days before the first and after the last whole week go to the side tables
    ``head_days`` and ``tail_days`` of ``store``.
    """
    store = store or TableStore(spark, new_work_dir(spark, "weekly-rollup"))
    weekly, head, tail = rollup.weekly_rollup_with_edges(stored_history(spark, data_dir, as_of, store))
    store.write_side_table("head_days", head)
    store.write_side_table("tail_days", tail)
    return weekly


WEEKLY_ROLLUP_SQL = f"""
WITH {clean_history_cte()},
{iso_weekly_cte()}
SELECT year, week, latitude, longitude, {METRIC_LIST} FROM w
"""


def weekly_rollup_legacy(spark: SparkSession, data_dir: str, as_of: str = defaults.AS_OF) -> DataFrame:
    """Legacy Sunday-to-Saturday buckets labelled by the closing Sunday's year and ISO week."""
    return rollup.weekly_rollup_legacy(stored_history(spark, data_dir, as_of))


WEEKLY_ROLLUP_LEGACY_SQL = f"""
WITH {clean_history_cte()},
b AS (
  SELECT min(CASE WHEN isodow(date) = 1 THEN date END) AS m,
         max(CASE WHEN isodow(date) = 7 THEN date END) AS s
  FROM h
),
main AS (SELECT h.* FROM h, b WHERE date >= b.m AND date <= b.s),
bucketed AS (SELECT *, CAST(date + CAST(7 - isodow(date) % 7 AS INTEGER) AS DATE) AS week_end FROM main)
SELECT week_end, CAST(year(week_end) AS INT) AS year, CAST(week(week_end) AS INT) AS week,
       latitude, longitude, count(*) AS n_days,
       {weekly_aggregates_sql()}
FROM bucketed
GROUP BY week_end, latitude, longitude
"""


def split_complete_weeks(spark: SparkSession, data_dir: str, as_of: str = defaults.AS_OF) -> DataFrame:
    """Each history key flagged as head (before the first Monday), main, or tail (after the last Sunday)."""
    parts = rollup.week_parts(stored_history(spark, data_dir, as_of))
    return parts.select("date", "latitude", "longitude", "in_head", "in_main", "in_tail")


SPLIT_COMPLETE_WEEKS_SQL = f"""
WITH {clean_history_cte()},
b AS (
  SELECT min(CASE WHEN isodow(date) = 1 THEN date END) AS m,
         max(CASE WHEN isodow(date) = 7 THEN date END) AS s
  FROM h
)
SELECT date, latitude, longitude,
       coalesce(date < b.m, false) AS in_head,
       coalesce(date >= b.m AND date <= b.s, false) AS in_main,
       coalesce(date > b.s, false) AS in_tail
FROM h, b
"""


def legacy_key_collisions(spark: SparkSession, data_dir: str, as_of: str = defaults.AS_OF) -> DataFrame:
    """Legacy weekly labels held by two or more buckets of one location."""
    return rollup.legacy_key_collisions(weekly_rollup_legacy(spark, data_dir, as_of))


LEGACY_KEY_COLLISIONS_SQL = f"""
WITH lw AS ({WEEKLY_ROLLUP_LEGACY_SQL})
SELECT year, week, latitude, longitude, count(*) AS n_buckets, list(week_end ORDER BY week_end) AS week_ends
FROM lw GROUP BY year, week, latitude, longitude HAVING count(*) >= 2
"""


def week_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISO and legacy week labels of every distinct landed date."""
    return rollup.week_labels(landed.observations(spark, data_dir))


WEEK_LABELS_SQL = """
SELECT date,
       CAST(date + CAST((7 - isodow(date)) AS INTEGER) AS DATE) AS iso_week_end,
       CAST(isoyear(date) AS INT) AS iso_year,
       CAST(week(date) AS INT) AS iso_week,
       CAST(date + CAST(7 - isodow(date) % 7 AS INTEGER) AS DATE) AS legacy_week_end,
       CAST(year(date + CAST(7 - isodow(date) % 7 AS INTEGER)) AS INT) AS legacy_year,
       CAST(week(date + CAST(7 - isodow(date) % 7 AS INTEGER)) AS INT) AS legacy_week
FROM (SELECT DISTINCT date FROM daily_observations)
"""


def deduplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows with exact repeats dropped; rows differing in any column all stay."""
    return cleaning.deduplicate_rows(landed.observations(spark, data_dir))


DEDUPLICATE_ROWS_SQL = "SELECT DISTINCT * FROM daily_observations"


def conform_daily(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Landed rows fitted by name to the daily history schema; rows with a NULL key go to ``store``'s ``quarantine``."""
    accepted, rejected = cleaning.conform_daily(landed.observations(spark, data_dir))
    store = store or TableStore(spark, new_work_dir(spark, "conform-daily"))
    store.write_side_table("quarantine", rejected)
    return accepted


CONFORM_DAILY_SQL = f"""
SELECT date, latitude, longitude, {nan_as_null()}
FROM daily_observations
WHERE date IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
"""


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows with a NULL key or sharing a key with a differing row."""
    return cleaning.key_violations(landed.observations(spark, data_dir))


KEY_VIOLATIONS_SQL = f"""
WITH d AS (
  SELECT DISTINCT date, latitude, longitude, {nan_as_null()}, ingested_at, source_file FROM daily_observations
),
n AS (SELECT *, count(*) OVER (PARTITION BY date, latitude, longitude) AS _n FROM d)
SELECT date, latitude, longitude, ingested_at,
       CASE WHEN date IS NULL OR latitude IS NULL OR longitude IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS rule
FROM n
WHERE date IS NULL OR latitude IS NULL OR longitude IS NULL OR _n > 1
"""


def weekly_timespan(spark: SparkSession, data_dir: str, as_of: str = defaults.AS_OF) -> DataFrame:
    """First and last ISO week of weekly history as ``YYYY-WW``."""
    return catalog.weekly_timespan(weekly_history(spark, data_dir, as_of))


WEEKLY_TIMESPAN_SQL = f"""
WITH {clean_history_cte()},
{iso_weekly_cte()},
k AS (SELECT min(year * 100 + week) AS lo, max(year * 100 + week) AS hi FROM w)
SELECT CASE WHEN lo IS NOT NULL THEN printf('%04d-%02d', lo // 100, lo % 100) END AS first_week,
       CASE WHEN hi IS NOT NULL THEN printf('%04d-%02d', hi // 100, hi % 100) END AS last_week
FROM k
"""


def distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct exact coordinate pairs with their number of days and first and last date."""
    return catalog.location_summary(landed.observations(spark, data_dir))


DISTINCT_LOCATIONS_SQL = """
SELECT latitude, longitude, count(DISTINCT date) AS n_days, min(date) AS first_date, max(date) AS last_date
FROM daily_observations GROUP BY latitude, longitude
"""


def distinct_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct landed dates with the number of exact locations on each."""
    return catalog.date_summary(landed.observations(spark, data_dir))


DISTINCT_DATES_SQL = """
SELECT date, count(DISTINCT (latitude, longitude)) AS n_locations FROM daily_observations GROUP BY date
"""


def metric_projection(spark: SparkSession, data_dir: str, metrics: str = " precipitation_sum, nope") -> DataFrame:
    """Landed rows projected to date, location and the metrics named in ``metrics``."""
    obs = landed.observations(spark, data_dir)
    return catalog.select_metrics(obs.drop("ingested_at", "source_file"), metrics)


METRIC_PROJECTION_SQL = "SELECT date, latitude, longitude, precipitation_sum FROM daily_observations"


def on_dates(spark: SparkSession, data_dir: str, selector: str = "2024-02-28:2024-03-02") -> DataFrame:
    """Landed rows whose date matches a date selector."""
    return catalog.on_dates(landed.observations(spark, data_dir), selector)


ON_DATES_SQL = """
SELECT * FROM daily_observations WHERE date BETWEEN DATE '2024-02-28' AND DATE '2024-03-02'
"""


def in_weeks(spark: SparkSession, data_dir: str, selector: str = "2023-50:2024-03") -> DataFrame:
    """Weekly history rows whose (year, week) matches a week selector."""
    return catalog.in_weeks(weekly_history(spark, data_dir), selector)


IN_WEEKS_SQL = f"""
WITH {clean_history_cte()},
{iso_weekly_cte()}
SELECT year, week, latitude, longitude, {METRIC_LIST} FROM w
WHERE year * 100 + week BETWEEN 202350 AND 202403
"""


def missing_entries(
    spark: SparkSession, data_dir: str, start: str = defaults.HISTORY_START, end: str = defaults.HISTORY_END
) -> DataFrame:
    """Every (date, location) of ``[start, end]`` without a landed row, for locations seen anywhere."""
    return quality.missing_entries(landed.observations(spark, data_dir), start, end)


def _missing_entries_sql(start: str = defaults.HISTORY_START, end: str = defaults.HISTORY_END) -> str:
    return f"""
SELECT CAST(d.date AS DATE) AS date, l.latitude, l.longitude
FROM (SELECT DISTINCT latitude, longitude FROM daily_observations) l,
     (SELECT unnest(generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 DAY)) AS date) d
WHERE NOT EXISTS (
  SELECT 1 FROM daily_observations o
  WHERE o.date = CAST(d.date AS DATE) AND o.latitude = l.latitude AND o.longitude = l.longitude
)
"""


MISSING_ENTRIES_SQL = _missing_entries_sql()


def missing_dates(
    spark: SparkSession, data_dir: str, start: str = defaults.HISTORY_START, end: str = defaults.HISTORY_END
) -> DataFrame:
    """Dates of ``[start, end]`` with no landed row at any location."""
    return quality.missing_dates(landed.observations(spark, data_dir), start, end)


MISSING_DATES_SQL = f"""
SELECT CAST(d.date AS DATE) AS date
FROM (SELECT unnest(generate_series(DATE '{defaults.HISTORY_START}', DATE '{defaults.HISTORY_END}', INTERVAL 1 DAY)) AS date) d
WHERE CAST(d.date AS DATE) NOT IN (SELECT date FROM daily_observations)
"""


def completeness(
    spark: SparkSession, data_dir: str, start: str = defaults.HISTORY_START, end: str = defaults.HISTORY_END
) -> DataFrame:
    """Per location: missing days in ``[start, end]`` and a pass flag, plus a summary row."""
    return quality.completeness(landed.observations(spark, data_dir), start, end)


COMPLETENESS_SQL = f"""
WITH g AS ({MISSING_ENTRIES_SQL}),
per AS (
  SELECT l.latitude, l.longitude, CAST(count(g.date) AS BIGINT) AS n_missing
  FROM (SELECT DISTINCT latitude, longitude FROM daily_observations) l
  LEFT JOIN g ON g.latitude = l.latitude AND g.longitude = l.longitude
  GROUP BY l.latitude, l.longitude
)
SELECT latitude, longitude, n_missing, n_missing = 0 AS passed FROM per
UNION ALL
SELECT NULL, NULL, CAST(coalesce(sum(n_missing), 0) AS BIGINT), coalesce(bool_and(n_missing = 0), true) FROM per
"""


def completeness_by_date(
    spark: SparkSession, data_dir: str, start: str = defaults.HISTORY_START, end: str = defaults.HISTORY_END
) -> DataFrame:
    """Number of dates in ``[start, end]`` with no row anywhere, and whether it is zero."""
    return quality.completeness_by_date(landed.observations(spark, data_dir), start, end)


COMPLETENESS_BY_DATE_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n_missing, count(*) = 0 AS passed FROM ({MISSING_DATES_SQL})
"""


def weekly_differences(spark: SparkSession, data_dir: str, as_of: str = defaults.AS_OF) -> DataFrame:
    """Week-over-week change of every metric per location."""
    return series.weekly_differences(weekly_history(spark, data_dir, as_of))


WEEKLY_DIFFERENCES_SQL = f"""
WITH {clean_history_cte()},
{iso_weekly_cte()},
d AS (
  SELECT year, week, latitude, longitude,
         {", ".join(f"{m} - lag({m}) OVER (PARTITION BY latitude, longitude ORDER BY monday) AS {m}" for m in METRICS)}
  FROM w
)
SELECT * FROM d WHERE {" AND ".join(f"{m} IS NOT NULL" for m in METRICS)}
"""


def undifference(spark: SparkSession, data_dir: str, as_of: str = defaults.AS_OF) -> DataFrame:
    """Weekly levels rebuilt from differences and the level of the week before the first difference."""
    w = weekly_history(spark, data_dir, as_of)
    d = series.differences_with_levels(w)
    starts = d.groupBy(*LOCATION).agg(
        F.min_by(F.struct(*[F.col(f"prev_{m}").alias(m) for m in METRICS]), F.col("_monday")).alias("_s")
    ).select(*LOCATION, *[F.col(f"_s.{m}").alias(m) for m in METRICS])
    return series.undifference(d.select("year", "week", *LOCATION, *METRICS), starts)


UNDIFFERENCE_SQL = f"""
WITH {clean_history_cte()},
{iso_weekly_cte()},
d AS (
  SELECT year, week, monday, latitude, longitude,
         {", ".join(f"{m} - lag({m}) OVER (PARTITION BY latitude, longitude ORDER BY monday) AS {m}" for m in METRICS)},
         {", ".join(f"lag({m}) OVER (PARTITION BY latitude, longitude ORDER BY monday) AS prev_{m}" for m in METRICS)}
  FROM w
),
dd AS (SELECT * FROM d WHERE {" AND ".join(f"{m} IS NOT NULL" for m in METRICS)}),
s AS (
  SELECT latitude, longitude, {", ".join(f"arg_min(prev_{m}, monday) AS s_{m}" for m in METRICS)}
  FROM dd GROUP BY latitude, longitude
)
SELECT year, week, dd.latitude, dd.longitude,
       {", ".join(f"s_{m} + sum({m}) OVER (PARTITION BY dd.latitude, dd.longitude ORDER BY monday ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {m}" for m in METRICS)}
FROM dd JOIN s ON dd.latitude = s.latitude AND dd.longitude = s.longitude
"""


def latest_rows(spark: SparkSession, data_dir: str, n: int = 6, as_of: str = defaults.AS_OF) -> DataFrame:
    """The last ``n`` weekly rows of every location, rank 1 for the latest."""
    return series.latest_rows(weekly_history(spark, data_dir, as_of), n)


LATEST_ROWS_SQL = f"""
WITH {clean_history_cte()},
{iso_weekly_cte()},
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY latitude, longitude ORDER BY monday DESC) AS INT) AS rank FROM w)
SELECT latitude, longitude, rank, year, week, {METRIC_LIST} FROM r WHERE rank <= 6
"""


def future_weeks(spark: SparkSession, data_dir: str, horizon: int = defaults.FORECAST_HORIZON) -> DataFrame:
    """The ``horizon`` weeks after each location's last weekly history week."""
    return series.future_weeks(weekly_history(spark, data_dir), horizon)


FUTURE_WEEKS_SQL = f"""
WITH {clean_history_cte()},
{iso_weekly_cte()},
l AS (SELECT latitude, longitude, max(monday) AS m FROM w GROUP BY latitude, longitude),
f AS (SELECT latitude, longitude, CAST(h AS INT) AS h, CAST(m + CAST(7 * h AS INTEGER) AS DATE) AS monday
      FROM l, (SELECT unnest(range(1, {defaults.FORECAST_HORIZON} + 1)) AS h))
SELECT latitude, longitude, h, monday, CAST(isoyear(monday) AS INT) AS year, CAST(week(monday) AS INT) AS week FROM f
"""


def weekly_anomalies(spark: SparkSession, data_dir: str, as_of: str = defaults.AS_OF) -> DataFrame:
    """Weekly history against each location's climatology of the same ISO week in earlier years."""
    return series.weekly_anomalies(weekly_history(spark, data_dir, as_of))


WEEKLY_ANOMALIES_SQL = f"""
WITH {clean_history_cte()},
{iso_weekly_cte()}
SELECT year, week, latitude, longitude,
       count(*) OVER p AS n_prior_years,
       {", ".join(f"{m} - avg({m}) OVER p AS {m}" for m in METRICS)}
FROM w
WINDOW p AS (PARTITION BY latitude, longitude, week ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
