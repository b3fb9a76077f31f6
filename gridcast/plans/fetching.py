"""Fetch planning over the grid configuration, and reports over the fetch log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gridcast.operators import fetchlog, schedule
from gridcast.plans import defaults
from gridcast.sources import grid, landed


def location_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every configured bounding box expanded into its grid points."""
    return grid.location_grid(landed.grid_boxes(spark, data_dir))


_GRID_SQL = """
g_boxes AS (
  SELECT *, coalesce(step, 2.0) AS s,
         north = south AND east = west AS pt
  FROM grid_boxes
  WHERE north IS NOT NULL AND south IS NOT NULL AND west IS NOT NULL AND east IS NOT NULL
),
g_i AS (
  SELECT box_id, i FROM (
    SELECT box_id, south, north, s, pt, unnest(range(0, CAST(CASE WHEN pt THEN 1 WHEN north > south AND s > 0 THEN ceil((north - south) / s) + 1 ELSE 0 END AS BIGINT))) AS i
    FROM g_boxes)
  WHERE pt OR south + i * s < north
),
g_j AS (
  SELECT box_id, j FROM (
    SELECT box_id, west, east, s, pt, unnest(range(0, CAST(CASE WHEN pt THEN 1 WHEN east > west AND s > 0 THEN ceil((east - west) / s) + 1 ELSE 0 END AS BIGINT))) AS j
    FROM g_boxes)
  WHERE pt OR west + j * s < east
),
g AS (
  SELECT b.box_id, CAST(i AS INT) AS i, CAST(j AS INT) AS j, b.south + i * b.s AS latitude, b.west + j * b.s AS longitude
  FROM g_boxes b JOIN g_i ON g_i.box_id = b.box_id JOIN g_j ON g_j.box_id = b.box_id
)"""

LOCATION_GRID_SQL = f"WITH {_GRID_SQL}\nSELECT * FROM g"


def history_requests(spark: SparkSession, data_dir: str, as_of: str = defaults.AS_OF) -> DataFrame:
    """The archive fetch plan: one request per grid point and calendar year of the history window."""
    return grid.history_requests(landed.grid_boxes(spark, data_dir), as_of)


def _history_requests_sql(as_of: str = defaults.AS_OF) -> str:
    return f"""
hr AS (
  SELECT g.box_id, g.latitude, g.longitude,
         greatest(b.history_start, make_date(CAST(y AS BIGINT), 1, 1)) AS start_date,
         least(DATE '{as_of}' - 2, make_date(CAST(y AS BIGINT), 12, 31)) AS end_date,
         'archive' AS kind
  FROM g JOIN grid_boxes b ON b.box_id = g.box_id,
       (SELECT unnest(range(1900, 2200)) AS y) years
  WHERE b.history_start IS NOT NULL AND b.history_start <= DATE '{as_of}' - 2
    AND y BETWEEN year(b.history_start) AND year(DATE '{as_of}' - 2)
)"""


HISTORY_REQUESTS_SQL = f"WITH {_GRID_SQL},{_history_requests_sql()}\nSELECT * FROM hr"


def forecast_requests(spark: SparkSession, data_dir: str, as_of: str = defaults.AS_OF) -> DataFrame:
    """The daily forecast fetch plan: one request per grid point around ``as_of``."""
    return grid.forecast_requests(landed.grid_boxes(spark, data_dir), as_of)


def fetch_schedule(spark: SparkSession, data_dir: str, as_of: str = defaults.AS_OF) -> DataFrame:
    """The earliest start of every planned archive and forecast request within the provider's quotas."""
    requests = history_requests(spark, data_dir, as_of).unionByName(forecast_requests(spark, data_dir, as_of))
    return schedule.fetch_schedule(requests, dt.date.fromisoformat(as_of)).select(
        "kind", "box_id", "latitude", "longitude", "start_date", "end_date", "starts_at"
    )


def _forecast_requests_sql(as_of: str = defaults.AS_OF) -> str:
    return f"""
fr AS (
  SELECT g.box_id, g.latitude, g.longitude,
         CAST(DATE '{as_of}' - CAST(coalesce(b.forecast_past_days, 1) AS INTEGER) AS DATE) AS start_date,
         CAST(DATE '{as_of}' + CAST(coalesce(b.forecast_days, 16) - 1 AS INTEGER) AS DATE) AS end_date,
         'forecast' AS kind
  FROM g JOIN grid_boxes b ON b.box_id = g.box_id
  WHERE coalesce(b.forecast_past_days, 1) BETWEEN 1 AND 5 AND coalesce(b.forecast_days, 16) > 0
)"""


FORECAST_REQUESTS_SQL = f"WITH {_GRID_SQL},{_forecast_requests_sql()}\nSELECT * FROM fr"


def planned_request_cost(spark: SparkSession, data_dir: str, as_of: str = defaults.AS_OF) -> DataFrame:
    """Planned archive and forecast requests and their quota cost by kind."""
    boxes = landed.grid_boxes(spark, data_dir)
    planned = grid.history_requests(boxes, as_of).unionByName(grid.forecast_requests(boxes, as_of))
    return grid.request_cost(planned)


PLANNED_REQUEST_COST_SQL = f"""
WITH {_GRID_SQL},{_history_requests_sql()},{_forecast_requests_sql()},
r AS (SELECT kind FROM hr UNION ALL SELECT kind FROM fr)
SELECT kind, count(*) AS n_requests,
       count(*) * CASE kind WHEN 'archive' THEN 31.3 WHEN 'forecast' THEN 1.2 ELSE 0.0 END AS cost_units
FROM r GROUP BY kind
"""


def fetch_cost_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quota units spent per UTC day and kind, from every fetch attempt."""
    return fetchlog.fetch_cost_by_day(landed.fetch_log(spark, data_dir))


FETCH_COST_BY_DAY_SQL = """
SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day, kind, count(*) AS n_calls,
       count(*) FILTER (WHERE http_status = 200) AS n_ok,
       count(*) - count(*) FILTER (WHERE http_status = 200) AS n_failed,
       count(*) * CASE kind WHEN 'archive' THEN 31.3 WHEN 'forecast' THEN 1.2 ELSE 0.0 END AS cost_units
FROM fetch_log GROUP BY 1, 2
"""


def fetch_quota_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider calls per UTC minute, hour and day, flagged when over the quota."""
    return fetchlog.fetch_quota_windows(landed.fetch_log(spark, data_dir))


FETCH_QUOTA_WINDOWS_SQL = """
WITH t AS (SELECT timezone('UTC', requested_at) AS ts, http_status FROM fetch_log),
w AS (
  SELECT 'minute' AS wname, date_trunc('minute', ts) AS window_start, http_status FROM t
  UNION ALL SELECT 'hour', date_trunc('hour', ts), http_status FROM t
  UNION ALL SELECT 'day', date_trunc('day', ts), http_status FROM t
)
SELECT wname AS "window", window_start, count(*) AS n_calls, count(*) FILTER (WHERE http_status = 429) AS n_rate_limited,
       count(*) > CASE wname WHEN 'minute' THEN 600 WHEN 'hour' THEN 5000 ELSE 10000 END AS over_limit
FROM w GROUP BY wname, window_start
"""


def provider_outages(spark: SparkSession, data_dir: str, quiet: str = "10 minutes") -> DataFrame:
    """Spells in which calls of one kind kept failing, with all calls made meanwhile."""
    log = landed.fetch_log(spark, data_dir)
    return fetchlog.with_calls(fetchlog.outages(log, quiet), log)


PROVIDER_OUTAGES_SQL = """
WITH f AS (SELECT kind, requested_at AS t FROM fetch_log WHERE http_status IS NULL OR http_status NOT IN (200, 429)),
cut AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY kind ORDER BY t) >= INTERVAL 10 MINUTE, true) AS new FROM f),
spell AS (SELECT *, sum(new::INT) OVER (PARTITION BY kind ORDER BY t) AS n FROM cut),
o AS (SELECT kind, min(t) AS started_at, max(t) AS ended_at, count(*) AS n_failed FROM spell GROUP BY kind, n)
SELECT *, (SELECT count(*) FROM fetch_log l WHERE l.kind = o.kind AND l.requested_at BETWEEN started_at AND ended_at) AS n_calls FROM o
"""


def unanswered_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested fetch windows that never got a successful answer."""
    return fetchlog.unanswered_fetches(landed.fetch_log(spark, data_dir))


UNANSWERED_FETCHES_SQL = """
WITH r AS (
  SELECT *,
         count(*) OVER k AS n_attempts,
         max(requested_at) OVER k AS last_requested_at,
         count(*) FILTER (WHERE http_status = 200) OVER k AS n_ok,
         row_number() OVER (PARTITION BY kind, latitude, longitude, start_date, end_date
                            ORDER BY requested_at DESC, attempt_id DESC) AS rn
  FROM fetch_log
  WINDOW k AS (PARTITION BY kind, latitude, longitude, start_date, end_date)
)
SELECT kind, latitude, longitude, start_date, end_date, n_attempts, last_requested_at,
       http_status AS last_status, error AS last_error
FROM r WHERE rn = 1 AND n_ok = 0
"""


def fetch_provider_data(spark: SparkSession, data_dir: str, as_of: str = defaults.AS_OF, transport=None) -> DataFrame:
    """Fetch the planned archive and forecast requests through a transport, within the provider's limits.

    Without a transport the landed responses are replayed by a join, which needs
    no network access.
    """
    import os

    from gridcast.session import new_work_dir
    from gridcast.sources.fetch import fetch_to_landing, land, replay

    boxes = landed.grid_boxes(spark, data_dir)
    planned = grid.history_requests(boxes, as_of).unionByName(grid.forecast_requests(boxes, as_of))
    planned = planned.select("kind", "latitude", "longitude", "start_date", "end_date").distinct()
    landing = os.path.join(new_work_dir(spark, "fetch"), "landing")
    if transport is None:
        return land(replay(planned, landed.responses(spark, data_dir)), landing)
    return fetch_to_landing(planned, transport, landing)


def weekly_key_violations(spark: SparkSession, data_dir: str, horizon: int = 4, as_of: str = defaults.AS_OF) -> DataFrame:
    """Check a combined weekly forecast batch, provider weeks plus model weeks, against the table rules."""
    from gridcast.plans.forecasting import refresh_forecasts
    from gridcast.plans.provider import weekly_provider_forecast
    from gridcast.schema import WEEKLY_KEY
    from gridcast.sources.store import violations

    batch = weekly_provider_forecast(spark, data_dir, as_of).unionByName(refresh_forecasts(spark, data_dir, horizon))
    return violations(batch, WEEKLY_KEY, check_source=True)
