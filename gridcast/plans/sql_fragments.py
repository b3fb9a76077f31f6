"""Shared pieces of the DuckDB check SQL that tests compare the jobs with.

Each fragment is a CTE over the landed tables registered as views under their
own names. They restate the documented semantics in plain SQL, independent of
the Spark code.
"""

from __future__ import annotations

from gridcast.schema import METRICS

METRIC_LIST = ", ".join(METRICS)


def nan_sql(expr: str) -> str:
    """``expr`` with NaN as NULL; NaN is the one double that is neither finite nor infinite."""
    return f"CASE WHEN isfinite({expr}) OR isinf({expr}) THEN {expr} END"


def nan_as_null(prefix: str = "") -> str:
    return ", ".join(f"{nan_sql(prefix + m)} AS {m}" for m in METRICS)


def clean_history_cte(cutoff: str | None = "2025-06-16", extra: str | None = None) -> str:
    """CTE ``h``: latest landing per (date, latitude, longitude), disagreeing keys left out."""
    conds = ([f"date <= DATE '{cutoff}'"] if cutoff else []) + ([extra] if extra else [])
    where = ("WHERE " + " AND ".join(conds)) if conds else ""
    return f"""
obs AS (
  SELECT date, latitude, longitude, {nan_as_null()}, ingested_at
  FROM daily_observations {where}
),
obs_latest AS (
  SELECT *, max(ingested_at) OVER (PARTITION BY date, latitude, longitude) AS _mx FROM obs
),
obs_cand AS (
  SELECT DISTINCT date, latitude, longitude, {METRIC_LIST} FROM obs_latest WHERE ingested_at = _mx
),
h AS (
  SELECT date, latitude, longitude, {METRIC_LIST}
  FROM (SELECT *, count(*) OVER (PARTITION BY date, latitude, longitude) AS _n FROM obs_cand)
  WHERE _n = 1
)"""


def weekly_aggregates_sql(prefix: str = "") -> str:
    from gridcast.schema import WEEKLY_AGGREGATE

    parts = []
    for m in METRICS:
        kind = WEEKLY_AGGREGATE[m]
        if kind == "mean":
            parts.append(f"avg({prefix}{m}) AS {m}")
        elif kind == "max":
            parts.append(f"max({prefix}{m}) AS {m}")
        elif kind == "min":
            parts.append(f"min({prefix}{m}) AS {m}")
        else:
            parts.append(f"coalesce(sum({prefix}{m}), 0.0) AS {m}")
    return ", ".join(parts)


def iso_weekly_cte(source: str = "h", name: str = "w") -> str:
    """CTE ``name``: ISO weekly rollup of the whole weeks of ``source``."""
    return f"""
{name}_bounds AS (
  SELECT min(CASE WHEN isodow(date) = 1 THEN date END) AS m,
         max(CASE WHEN isodow(date) = 7 THEN date END) AS s
  FROM {source}
),
{name} AS (
  SELECT CAST(isoyear(date) AS INT) AS year, CAST(week(date) AS INT) AS week, latitude, longitude,
         CAST(date_trunc('week', date) AS DATE) AS monday,
         {weekly_aggregates_sql()}
  FROM {source}, {name}_bounds
  WHERE date >= {name}_bounds.m AND date <= {name}_bounds.s
  GROUP BY ALL
)"""


DATE_TEXT_RE = "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
WEEK_RE = "(19|20)[0-9]{2}-(0[1-9]|[1-4][0-9]|5[0-3])"


def date_sql(expr: str) -> str:
    """A date from ``yyyy-M-d`` text, NULL when malformed or not on the calendar."""
    return f"CASE WHEN regexp_full_match({expr}, '{DATE_TEXT_RE}') THEN TRY_CAST({expr} AS DATE) END"


def parsed_daily_cte(name: str = "pd") -> str:
    """CTE ``name``: one row per distinct daily request with form, items, start, end and the raw columns."""
    return f"""
{name}_r AS (SELECT DISTINCT * FROM lookup_requests WHERE kind = 'daily'),
{name}_0 AS (SELECT request_id, latitude, longitude, metrics, trim(selector) AS s FROM {name}_r),
{name}_1 AS (
  SELECT *, strpos(s, ':') AS colon,
         {date_sql("trim(split_part(s, ':', 1))")} AS a,
         {date_sql("trim(substr(s, strpos(s, ':') + 1))")} AS b,
         list_transform(string_split(s, ','), lambda x: {date_sql("trim(x)")}) AS parts,
         {date_sql("s")} AS single
  FROM {name}_0
),
{name}_2 AS (
  SELECT *, CASE WHEN s IS NULL THEN 'invalid'
                 WHEN colon > 0 THEN CASE WHEN a IS NOT NULL AND b IS NOT NULL THEN 'range' ELSE 'invalid' END
                 WHEN strpos(s, ',') > 0 THEN CASE WHEN len(list_filter(parts, lambda d: d IS NULL)) = 0 THEN 'list' ELSE 'invalid' END
                 WHEN single IS NOT NULL THEN 'single' ELSE 'invalid' END AS form
  FROM {name}_1
),
{name} AS (
  SELECT request_id, latitude, longitude, metrics, form,
         CASE WHEN form = 'list' THEN list_sort(list_distinct(parts)) WHEN form = 'single' THEN [single] END AS items,
         CASE WHEN form = 'range' THEN a END AS start,
         CASE WHEN form = 'range' THEN b END AS "end"
  FROM {name}_2
)"""


def parsed_weekly_cte(name: str = "pw") -> str:
    """CTE ``name``: one row per distinct weekly request with form, items, start, end (weeks as year*100+week)."""
    w = WEEK_RE
    return f"""
{name}_r AS (SELECT DISTINCT * FROM lookup_requests WHERE kind = 'weekly'),
{name}_0 AS (
  SELECT request_id, latitude, longitude, metrics, trim(selector) AS s,
         list_transform(regexp_extract_all(trim(selector), '([0-9]{{4}}-[0-9]{{2}})', 1), lambda x: CAST(replace(x, '-', '') AS INTEGER)) AS codes
  FROM {name}_r
),
{name}_1 AS (
  SELECT *, CASE WHEN s IS NULL THEN 'invalid'
                 WHEN regexp_full_match(s, '{w}') THEN 'single'
                 WHEN regexp_full_match(s, '{w}(, *{w})+') THEN 'list'
                 WHEN regexp_full_match(s, '{w} *: *{w}') THEN 'range'
                 ELSE 'invalid' END AS form
  FROM {name}_0
),
{name} AS (
  SELECT request_id, latitude, longitude, metrics, form,
         CASE WHEN form IN ('single', 'list') THEN list_sort(list_distinct(codes)) END AS items,
         CASE WHEN form = 'range' THEN codes[1] END AS start,
         CASE WHEN form = 'range' THEN codes[2] END AS "end"
  FROM {name}_1
)"""


def date_routes_cte(parsed: str, cutoff: str, name: str = "rd") -> str:
    """CTE ``name``: (request_id, target, start, end) intervals of a parsed daily CTE at ``cutoff``."""
    c = f"DATE '{cutoff}'"
    return f"""
{name}_range AS (
  SELECT request_id, least(start, "end") AS lo, greatest(start, "end") AS hi FROM {parsed} WHERE form = 'range'
),
{name} AS (
  SELECT request_id, 'history' AS target, lo AS start, least(hi, {c}) AS "end" FROM {name}_range WHERE lo <= least(hi, {c})
  UNION ALL
  SELECT request_id, 'forecast', greatest(lo, CAST({c} + 1 AS DATE)), hi FROM {name}_range WHERE greatest(lo, CAST({c} + 1 AS DATE)) <= hi
  UNION ALL
  SELECT request_id, CASE WHEN d <= {c} THEN 'history' ELSE 'forecast' END, d, d
  FROM (SELECT request_id, unnest(items) AS d FROM {parsed} WHERE form IN ('single', 'list'))
)"""


def nearest_cte(points: str, locations: str, name: str) -> str:
    """CTE ``name``: (req_latitude, req_longitude, latitude, longitude) by brute force over all pairs."""
    return f"""
{name} AS (
  SELECT req_latitude, req_longitude,
         arg_min(latitude, (d2, latitude, longitude)) AS latitude,
         arg_min(longitude, (d2, latitude, longitude)) AS longitude
  FROM (
    SELECT p.req_latitude, p.req_longitude, l.latitude, l.longitude,
           (p.req_latitude - l.latitude) * (p.req_latitude - l.latitude)
           + (p.req_longitude - l.longitude) * (p.req_longitude - l.longitude) AS d2
    FROM (SELECT DISTINCT req_latitude, req_longitude FROM {points}) p,
         (SELECT DISTINCT latitude, longitude FROM {locations}) l
  )
  GROUP BY req_latitude, req_longitude
)"""


def requested_metrics_sql(expr: str) -> str:
    names = ", ".join(f"'{m}'" for m in METRICS)
    return (
        f"CASE WHEN {expr} IS NULL THEN NULL WHEN trim({expr}) = 'all' THEN [{names}] "
        f"ELSE list_filter(list_transform(string_split({expr}, ','), lambda x: trim(x)), lambda x: list_contains([{names}], x)) END"
    )
