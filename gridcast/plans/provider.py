"""Reports over landed provider responses: decoding, quarantine, forecasts and their skill."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.weeks import as_date, history_cutoff
from gridcast.operators import catalog, cleaning, rollup, timeline
from gridcast.plans import defaults
from gridcast.plans.history import clean_history
from gridcast.plans.sql_fragments import METRIC_LIST, clean_history_cte, iso_weekly_cte, nan_sql
from gridcast.schema import METRICS, PROVIDER_SOURCE
from gridcast.session import new_work_dir
from gridcast.sources import landed
from gridcast.sources import responses as resp
from gridcast.sources.store import TableStore


def decode_responses(
    spark: SparkSession, data_dir: str, kind: str | None = None, store: TableStore | None = None
) -> DataFrame:
    """Daily rows of every well-formed landed response, metrics bound by position.

    The others go to the side table ``quarantine`` of ``store``, with the reason.
    """
    store = store or TableStore(spark, new_work_dir(spark, "decode-responses"))
    store.write_side_table("quarantine", malformed_responses(spark, data_dir))
    return resp.decode_responses(landed.responses(spark, data_dir), kind)


_N_INSTANTS = """CASE WHEN "interval" > 0 THEN CASE WHEN time_end > time THEN (time_end - time + "interval" - 1) // "interval" ELSE 0 END
            WHEN "interval" = 0 AND time_end <= time THEN 0 END"""

RESPONSES_CHECKED_CTE = f"""
r_distinct AS (SELECT DISTINCT ON (response_id) * FROM provider_responses ORDER BY response_id),
r_n AS (SELECT *, {_N_INSTANTS} AS n FROM r_distinct),
r_checked AS (
  SELECT *,
         CASE WHEN variables IS NULL THEN 'no_body'
              WHEN len(variables) <> 12 THEN 'metric_count'
              WHEN n IS NULL OR len(list_filter(variables, lambda x: x IS NULL OR len(x) <> n)) > 0 THEN 'length'
              WHEN "interval" <= 0 OR time_end <= time THEN 'bad_interval'
         END AS reason
  FROM r_n
),
r_decoded AS (
  SELECT response_id, kind,
         CAST(DATE '1970-01-01' + CAST((time + k * "interval") // 86400 AS INTEGER) AS DATE) AS date,
         latitude, longitude, fetched_at,
         {", ".join(nan_sql(f"variables[{i + 1}][k + 1]") + f" AS {m}" for i, m in enumerate(METRICS))}
  FROM (SELECT *, unnest(range(0, n)) AS k FROM r_checked WHERE reason IS NULL)
)"""

DECODE_RESPONSES_SQL = f"WITH {RESPONSES_CHECKED_CTE}\nSELECT * FROM r_decoded"


def malformed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed responses that cannot be decoded, with the first reason that applies."""
    return resp.malformed_responses(landed.responses(spark, data_dir))


MALFORMED_RESPONSES_SQL = f"""
WITH {RESPONSES_CHECKED_CTE}
SELECT response_id, kind, latitude, longitude, fetched_at, reason FROM r_checked WHERE reason IS NOT NULL
"""


def daily_forecast(spark: SparkSession, data_dir: str, as_of: str = defaults.AS_OF) -> DataFrame:
    """The daily forecast for ``as_of``: the latest landing of each day of that run."""
    return resp.daily_forecast(landed.responses(spark, data_dir), as_of)


def _daily_forecast_cte(as_of: str = defaults.AS_OF) -> str:
    first = dt.date.fromisoformat(as_of) - dt.timedelta(days=1)
    lo = resp.epoch_day(first)
    return f"""
f_rows AS (
  SELECT * FROM r_decoded
  WHERE kind = 'forecast' AND response_id IN (
    SELECT response_id FROM r_checked WHERE time >= {lo} AND time < {lo + 86400})
),
f AS (
  SELECT date, latitude, longitude, {METRIC_LIST} FROM (
    SELECT *, row_number() OVER (PARTITION BY date, latitude, longitude ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM f_rows) WHERE rn = 1
)"""


DAILY_FORECAST_SQL = f"WITH {RESPONSES_CHECKED_CTE},{_daily_forecast_cte()}\nSELECT * FROM f"


def daily_timespan(spark: SparkSession, data_dir: str, as_of: str = defaults.AS_OF) -> DataFrame:
    """First and last date of the daily history and of the daily forecast."""
    h = clean_history(spark, data_dir, as_of)
    f = daily_forecast(spark, data_dir, as_of)
    return catalog.named_timespans([("daily_history", h), ("daily_forecast", f)])


DAILY_TIMESPAN_SQL = f"""
WITH {clean_history_cte()},{RESPONSES_CHECKED_CTE},{_daily_forecast_cte()}
SELECT 'daily_history' AS table_name, min(date) AS first_date, max(date) AS last_date FROM h
UNION ALL
SELECT 'daily_forecast', min(date), max(date) FROM f
"""


def timeline_union(spark: SparkSession, data_dir: str, as_of: str = defaults.AS_OF) -> DataFrame:
    """History up to the cutoff, then forecast after it, as one tagged daily timeline."""
    h = clean_history(spark, data_dir, as_of)
    f = daily_forecast(spark, data_dir, as_of)
    return timeline.timeline(h, f, history_cutoff(as_date(as_of)))


TIMELINE_UNION_SQL = f"""
WITH {clean_history_cte()},{RESPONSES_CHECKED_CTE},{_daily_forecast_cte()}
SELECT 'history' AS part, date, latitude, longitude, {METRIC_LIST} FROM h WHERE date <= DATE '{defaults.HISTORY_END}'
UNION ALL
SELECT 'forecast', date, latitude, longitude, {METRIC_LIST} FROM f WHERE date > DATE '{defaults.HISTORY_END}'
"""


def weekly_provider_forecast(spark: SparkSession, data_dir: str, as_of: str = defaults.AS_OF) -> DataFrame:
    """The provider's latest daily forecast rolled up to whole ISO weeks, tagged as provider data."""
    weekly = rollup.weekly_rollup(daily_forecast(spark, data_dir, as_of))
    return weekly.withColumn("source", F.lit(PROVIDER_SOURCE))


WEEKLY_PROVIDER_FORECAST_SQL = f"""
WITH {RESPONSES_CHECKED_CTE},{_daily_forecast_cte()},
{iso_weekly_cte("f", "fw")}
SELECT year, week, latitude, longitude, {METRIC_LIST}, 'OpenMeteo' AS source FROM fw
"""


def provider_forecast_error(spark: SparkSession, data_dir: str, as_of: str = defaults.AS_OF) -> DataFrame:
    """Mean absolute error and bias of the provider's daily forecast by metric and lead time."""
    decoded = resp.decode_responses(landed.responses(spark, data_dir), "forecast")
    actual = clean_history(spark, data_dir, as_of)
    return timeline.forecast_error(decoded, actual)


PROVIDER_FORECAST_ERROR_SQL = f"""
WITH {clean_history_cte()},{RESPONSES_CHECKED_CTE},
fc AS (
  SELECT DISTINCT d.date, d.latitude, d.longitude,
         CAST(d.date - (DATE '1970-01-01' + CAST(c.time // 86400 AS INTEGER) + 1) AS INT) AS lead,
         {", ".join("d." + m for m in METRICS)}
  FROM r_decoded d JOIN r_checked c ON c.response_id = d.response_id
  WHERE d.kind = 'forecast'
),
pairs AS (
  SELECT fc.lead, m.metric, m.f, m.a FROM fc JOIN h ON h.date = fc.date AND h.latitude = fc.latitude AND h.longitude = fc.longitude,
  LATERAL (SELECT * FROM (VALUES {", ".join(f"('{m}', fc.{m}, h.{m})" for m in METRICS)}) v(metric, f, a)) m
  WHERE m.f IS NOT NULL AND m.a IS NOT NULL
)
SELECT metric, lead, count(*) AS n_pairs, avg(abs(f - a)) AS mae, avg(f - a) AS bias FROM pairs GROUP BY metric, lead
"""


def revised_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every metric value of a day and location that changed between landings."""
    obs = landed.observations(spark, data_dir)
    archive = resp.decode_responses(landed.responses(spark, data_dir), "archive")
    return cleaning.revised_values(cleaning.landings(obs, archive))


REVISED_VALUES_SQL = f"""
WITH {RESPONSES_CHECKED_CTE},
l AS (
  SELECT DISTINCT * FROM (
    SELECT date, latitude, longitude, ingested_at AS landed_at, {", ".join(nan_sql(m) + " AS " + m for m in METRICS)}
    FROM daily_observations
    UNION ALL
    SELECT date, latitude, longitude, fetched_at, {METRIC_LIST} FROM r_decoded WHERE kind = 'archive')
),
u AS (
  SELECT l.date, l.latitude, l.longitude, l.landed_at, v.metric, v.value
  FROM l, LATERAL (SELECT * FROM (VALUES {", ".join(f"('{m}', l.{m})" for m in METRICS)}) t(metric, value)) v
),
o AS (
  SELECT *,
         lag(value) OVER w AS old_value, lag(landed_at) OVER w AS old_landed_at, row_number() OVER w AS rn
  FROM u WINDOW w AS (PARTITION BY date, latitude, longitude, metric ORDER BY landed_at, value NULLS FIRST)
)
SELECT date, latitude, longitude, metric, old_value, value AS new_value, old_landed_at, landed_at AS new_landed_at
FROM o WHERE rn > 1 AND old_value IS DISTINCT FROM value
"""
