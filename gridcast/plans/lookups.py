"""Request-side jobs: selector parsing, routing, point snapping and batch lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions import selectors, weeks
from gridcast.functions.weeks import as_date, history_cutoff
from gridcast.operators import catalog, known, lookup, places, routing
from gridcast.operators.cleaning import nan_to_null
from gridcast.operators.nearest import nearest_location as nearest
from gridcast.operators.nearest import with_nearest
from gridcast.plans import defaults
from gridcast.plans.history import clean_history
from gridcast.plans.places import UNIFIED_CTE, unify_locations
from gridcast.plans.provider import RESPONSES_CHECKED_CTE, _daily_forecast_cte, daily_forecast
from gridcast.plans.sql_fragments import (
    METRIC_LIST,
    clean_history_cte,
    date_routes_cte,
    nan_as_null,
    nearest_cte,
    parsed_daily_cte,
    parsed_weekly_cte,
    requested_metrics_sql,
)
from gridcast.schema import DAILY_KEY, LOCATION, METRICS
from gridcast.session import new_work_dir
from gridcast.sources import grid, landed
from gridcast.sources.responses import decode_responses
from gridcast.sources.store import TableStore


def nearest_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct requested point snapped to the nearest stored location."""
    reqs = landed.lookup_requests(spark, data_dir)
    points = reqs.select(F.col("latitude").alias("req_latitude"), F.col("longitude").alias("req_longitude")).where(
        F.col("req_latitude").isNotNull() & F.col("req_longitude").isNotNull()
    )
    return nearest(points, landed.observations(spark, data_dir))


NEAREST_LOCATION_SQL = """
WITH p AS (SELECT DISTINCT latitude AS req_latitude, longitude AS req_longitude FROM lookup_requests
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
l AS (SELECT DISTINCT latitude, longitude FROM daily_observations),
c AS (SELECT p.*, l.*, (req_latitude - latitude) * (req_latitude - latitude)
                     + (req_longitude - longitude) * (req_longitude - longitude) AS d2 FROM p, l)
SELECT req_latitude, req_longitude, arg_min(latitude, (d2, latitude, longitude)) AS latitude,
       arg_min(longitude, (d2, latitude, longitude)) AS longitude, sqrt(min(d2)) AS distance
FROM c GROUP BY req_latitude, req_longitude
"""


def at_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows at the stored locations nearest the configured grid points."""
    obs = landed.observations(spark, data_dir)
    pts = grid.location_grid(landed.grid_boxes(spark, data_dir)).select(
        F.col("latitude").alias("req_latitude"), F.col("longitude").alias("req_longitude")
    )
    snapped = nearest(pts, obs)
    return catalog.at_locations(obs, snapped.select(*LOCATION))


def parse_date_selectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each daily request's raw period text as a single date, a date set or a range."""
    reqs = lookup.distinct_requests(landed.lookup_requests(spark, data_dir), "daily")
    return reqs.select("request_id", selectors.parse_date_selector("selector").alias("s")).select("request_id", "s.*")


def parse_week_selectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each weekly request's raw period text as one week, a week set or a range."""
    reqs = lookup.distinct_requests(landed.lookup_requests(spark, data_dir), "weekly")
    return reqs.select("request_id", selectors.parse_week_selector("selector").alias("s")).select("request_id", "s.*")


def route_dates(spark: SparkSession, data_dir: str, as_of: str = defaults.AS_OF) -> DataFrame:
    """Each daily request's dates split between history and forecast at the cutoff."""
    reqs = lookup.distinct_requests(landed.lookup_requests(spark, data_dir), "daily")
    parsed = reqs.select("request_id", selectors.parse_date_selector("selector").alias("sel"))
    return routing.route_dates(parsed, history_cutoff(as_date(as_of))).select("request_id", "target", "start", "end")


def week_cutoff(as_of) -> F.Column:
    """The last ISO week served from history, as year * 100 + week."""
    c = history_cutoff(as_date(as_of))
    return weeks.week_key(weeks.iso_year(c), weeks.iso_week(c))


def route_weeks(spark: SparkSession, data_dir: str, as_of: str = defaults.AS_OF) -> DataFrame:
    """Each weekly request's weeks split between weekly history and forecast at the cutoff week."""
    reqs = lookup.distinct_requests(landed.lookup_requests(spark, data_dir), "weekly")
    parsed = reqs.select("request_id", selectors.parse_week_selector("selector").alias("sel"))
    return routing.route_weeks(parsed, week_cutoff(as_of)).select("request_id", "target", "start", "end")


def cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service cutoffs for each UTC day on which requests arrived."""
    days = landed.lookup_requests(spark, data_dir).select(F.to_date("received_at").alias("as_of")).distinct()
    c = history_cutoff(F.col("as_of"))
    prev = weeks.previous_week_start(F.col("as_of"))
    return days.select(
        "as_of",
        c.alias("cutoff"),
        weeks.iso_year(c).alias("cutoff_year"),
        weeks.iso_week(c).alias("cutoff_week"),
        prev.alias("prev_week_start"),
        F.date_add(prev, 6).alias("prev_week_end"),
    )


def week_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monday of every ISO week label named by a valid weekly selector."""
    parsed = parse_week_selectors(spark, data_dir)
    codes = F.filter(
        F.concat(F.coalesce(F.col("items"), F.array().cast("array<int>")), F.array("start", "end")),
        lambda x: x.isNotNull(),
    )
    labels = parsed.where(F.col("form") != selectors.INVALID).select(F.explode(codes).alias("k")).distinct()
    y, w = (F.col("k") / 100).cast("int"), (F.col("k") % 100).cast("int")
    monday = weeks.week_start(y, w)
    return labels.select(y.alias("year"), w.alias("week"), monday.alias("monday"), monday.isNotNull().alias("valid"))


def daily_service_tables(spark: SparkSession, data_dir: str, as_of: str = defaults.AS_OF) -> TableStore:
    """A fresh store holding the daily history and daily forecast the service answers from."""
    store = TableStore(spark, new_work_dir(spark, "service-tables"))
    store.replace("daily_history", clean_history(spark, data_dir, as_of))
    store.replace("daily_forecast", daily_forecast(spark, data_dir, as_of))
    return store


def daily_lookup(spark: SparkSession, data_dir: str, as_of: str = defaults.AS_OF, store: TableStore | None = None) -> DataFrame:
    """Answer every daily lookup request from history up to the cutoff and the forecast after it.

    The tables are those of ``store``, as maintenance left them; without one they are built first.
    """
    reqs = landed.lookup_requests(spark, data_dir)
    store = store or daily_service_tables(spark, data_dir, as_of)
    return lookup.daily_lookup(reqs, store.read("daily_history"), store.read("daily_forecast"), history_cutoff(as_date(as_of)))


def period_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per daily request, means over all history rows its dates name at its snapped location."""
    reqs = landed.lookup_requests(spark, data_dir)
    store = TableStore(spark, new_work_dir(spark, "period-means"))
    store.replace("daily_history", clean_history(spark, data_dir, None))
    return lookup.period_means(reqs, store.read("daily_history"))


def response_shape(spark: SparkSession, data_dir: str, as_of: str = defaults.AS_OF) -> DataFrame:
    """Daily lookup answers as a full JSON record or a map of non-NULL means."""
    return lookup.response_shape(daily_lookup(spark, data_dir, as_of))


def request_demand_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many requests each stored location serves after snapping."""
    reqs = lookup.distinct_requests(landed.lookup_requests(spark, data_dir)).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ).select("request_id", "kind", F.col("latitude").alias("req_latitude"), F.col("longitude").alias("req_longitude"))
    per_point = reqs.groupBy("req_latitude", "req_longitude").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(F.col("kind") == "daily", 1)).alias("n_daily"),
        F.count(F.when(F.col("kind") == "weekly", 1)).alias("n_weekly"),
    )
    served = with_nearest(per_point, landed.observations(spark, data_dir), points=reqs)
    return served.groupBy(*LOCATION).agg(
        *[F.sum(c).alias(c) for c in ("n_requests", "n_daily", "n_weekly")], F.count(F.lit(1)).alias("n_points")
    )


def weekly_lookup(spark: SparkSession, data_dir: str, as_of: str = defaults.AS_OF, store: TableStore | None = None) -> DataFrame:
    """Answer every weekly lookup request from weekly history and the model forecast.

    The tables are those of ``store``, as maintenance left them; without one they are built and the models trained first.
    """
    from gridcast.plans.forecasting import refresh_forecasts_in

    reqs = landed.lookup_requests(spark, data_dir)
    if store is None:
        store = TableStore(spark, new_work_dir(spark, "weekly-service-tables"))
        refresh_forecasts_in(store, clean_history(spark, data_dir, as_of), defaults.FORECAST_HORIZON)
    return lookup.weekly_lookup(reqs, store.read("weekly_history"), store.read("weekly_forecast"), week_cutoff(as_of))


def lookup_status_summary(spark: SparkSession, data_dir: str, as_of: str = defaults.AS_OF) -> DataFrame:
    """Lookup answers counted by kind and status, to watch invalid and empty requests."""
    d = daily_lookup(spark, data_dir, as_of).withColumn("kind", F.lit("daily"))
    w = weekly_lookup(spark, data_dir, as_of).withColumn("kind", F.lit("weekly"))
    both = d.unionByName(w)
    return both.groupBy("kind", "status").agg(
        F.count(F.lit(1)).alias("n_requests"), F.sum("n_rows").cast("long").alias("total_rows")
    )


PARSE_DATE_SELECTORS_SQL = f"""
WITH {parsed_daily_cte()}
SELECT request_id, form, items, start, "end" FROM pd
"""

PARSE_WEEK_SELECTORS_SQL = f"""
WITH {parsed_weekly_cte()}
SELECT request_id, form, items, start, "end" FROM pw
"""

ROUTE_DATES_SQL = f"""
WITH {parsed_daily_cte()},{date_routes_cte("pd", defaults.HISTORY_END)}
SELECT request_id, target, start, "end" FROM rd
"""

ROUTE_WEEKS_SQL = f"""
WITH {parsed_weekly_cte()},
c AS (SELECT CAST(isoyear(DATE '{defaults.HISTORY_END}') * 100 + week(DATE '{defaults.HISTORY_END}') AS INTEGER) AS c,
             CAST(isoyear(DATE '{defaults.HISTORY_END}' + 7) * 100 + week(DATE '{defaults.HISTORY_END}' + 7) AS INTEGER) AS nxt),
rg AS (SELECT request_id, least(start, "end") AS lo, greatest(start, "end") AS hi FROM pw WHERE form = 'range')
SELECT request_id, 'history' AS target, lo AS start, least(hi, c.c) AS "end" FROM rg, c WHERE lo <= least(hi, c.c)
UNION ALL
SELECT request_id, 'forecast', greatest(lo, c.nxt), hi FROM rg, c WHERE greatest(lo, c.nxt) <= hi AND hi > c.c
UNION ALL
SELECT request_id, CASE WHEN k <= c.c THEN 'history' ELSE 'forecast' END, k, k
FROM (SELECT request_id, unnest(items) AS k FROM pw WHERE form IN ('single', 'list')), c
"""

CUTOFFS_SQL = """
WITH d AS (SELECT DISTINCT CAST(timezone('UTC', received_at) AS DATE) AS as_of FROM lookup_requests)
SELECT as_of, CAST(as_of - 2 AS DATE) AS cutoff,
       CAST(isoyear(as_of - 2) AS INTEGER) AS cutoff_year, CAST(week(as_of - 2) AS INTEGER) AS cutoff_week,
       CAST(date_trunc('week', as_of) - INTERVAL 7 DAY AS DATE) AS prev_week_start,
       CAST(date_trunc('week', as_of) - INTERVAL 1 DAY AS DATE) AS prev_week_end
FROM d
"""

WEEK_START_SQL = f"""
WITH {parsed_weekly_cte()},
k AS (
  SELECT DISTINCT k FROM (
    SELECT unnest(items) AS k FROM pw WHERE form IN ('single', 'list')
    UNION ALL SELECT start FROM pw WHERE form = 'range'
    UNION ALL SELECT "end" FROM pw WHERE form = 'range')
),
m AS (
  SELECT CAST(k // 100 AS INTEGER) AS year, CAST(k % 100 AS INTEGER) AS week,
         CASE WHEN k % 100 <= week(make_date(CAST(k // 100 AS BIGINT), 12, 28))
              THEN CAST(date_trunc('week', make_date(CAST(k // 100 AS BIGINT), 1, 4)) + INTERVAL (7 * (k % 100 - 1)) DAY AS DATE) END AS monday
  FROM k
)
SELECT year, week, monday, monday IS NOT NULL AS valid FROM m
"""


def _matches_sql(routes: str, parsed: str, table: str, snap: str, name: str) -> str:
    return f"""
{name} AS (
  SELECT r.request_id, t.*
  FROM {routes} r
  JOIN {parsed} q ON q.request_id = r.request_id
  JOIN {snap} s ON s.req_latitude = q.latitude AND s.req_longitude = q.longitude
  JOIN {table} t ON t.latitude = s.latitude AND t.longitude = s.longitude AND t.date BETWEEN r.start AND r."end"
)"""


PERIOD_MEANS_SQL = f"""
WITH {clean_history_cte(None)},{parsed_daily_cte()},
ok AS (SELECT * FROM pd WHERE form <> 'invalid' AND latitude IS NOT NULL AND longitude IS NOT NULL),
{date_routes_cte("ok", "9999-12-31")},
pts AS (SELECT latitude AS req_latitude, longitude AS req_longitude FROM ok),
{nearest_cte("pts", "h", "snap")},
{_matches_sql("rd", "ok", "h", "snap", "mt")},
agg AS (SELECT request_id, count(*) AS n_rows, {", ".join(f"avg({m}) AS {m}" for m in METRICS)} FROM mt GROUP BY request_id)
SELECT ok.request_id, CAST(coalesce(agg.n_rows, 0) AS BIGINT) AS n_rows, {", ".join("agg." + m for m in METRICS)}
FROM ok LEFT JOIN agg ON agg.request_id = ok.request_id
"""


DAILY_LOOKUP_SQL = f"""
WITH {clean_history_cte()},{RESPONSES_CHECKED_CTE},{_daily_forecast_cte()},{parsed_daily_cte()},
q AS (
  SELECT *, {requested_metrics_sql("metrics")} AS req_metrics,
         form <> 'invalid' AND latitude IS NOT NULL AND longitude IS NOT NULL AND metrics IS NOT NULL AS valid
  FROM pd
),
ok AS (SELECT * FROM q WHERE valid),
{date_routes_cte("ok", defaults.HISTORY_END)},
hpts AS (SELECT ok.latitude AS req_latitude, ok.longitude AS req_longitude FROM ok JOIN rd USING (request_id) WHERE rd.target = 'history'),
fpts AS (SELECT ok.latitude AS req_latitude, ok.longitude AS req_longitude FROM ok JOIN rd USING (request_id) WHERE rd.target = 'forecast'),
{nearest_cte("hpts", "h", "hsnap")},
{nearest_cte("fpts", "f", "fsnap")},
rh AS (SELECT * FROM rd WHERE target = 'history'),
rf AS (SELECT * FROM rd WHERE target = 'forecast'),
{_matches_sql("rh", "ok", "h", "hsnap", "mh")},
{_matches_sql("rf", "ok", "f", "fsnap", "mf")},
mt AS (SELECT request_id, {METRIC_LIST} FROM mh UNION ALL SELECT request_id, {METRIC_LIST} FROM mf),
agg AS (SELECT request_id, count(*) AS n_rows, {", ".join(f"avg({m}) AS {m}" for m in METRICS)} FROM mt GROUP BY request_id)
SELECT q.request_id,
       CASE WHEN NOT q.valid THEN 'invalid' WHEN coalesce(agg.n_rows, 0) = 0 THEN 'empty'
            WHEN agg.n_rows = 1 THEN 'row' ELSE 'means' END AS status,
       CAST(CASE WHEN q.valid THEN coalesce(agg.n_rows, 0) ELSE 0 END AS INTEGER) AS n_rows,
       {", ".join(f"CASE WHEN q.valid AND list_contains(q.req_metrics, '{m}') THEN agg.{m} END AS {m}" for m in METRICS)}
FROM q LEFT JOIN agg ON agg.request_id = q.request_id
"""


def lookup_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every daily lookup with the values known when it arrived, measured or forecast."""
    observed = landed.observations(spark, data_dir)
    decoded = decode_responses(landed.responses(spark, data_dir))
    landings = places.unify_coordinates(observed).select(
        *DAILY_KEY, F.col("ingested_at").alias("landed_at"), F.lit(False).alias("is_forecast"), *[nan_to_null(m).alias(m) for m in METRICS]
    ).unionByName(
        places.at_places(decoded, observed).select(
            *DAILY_KEY, F.col("fetched_at").alias("landed_at"), (F.col("kind") == "forecast").alias("is_forecast"), *METRICS
        )
    )
    return known.lookup_as_known(landed.lookup_requests(spark, data_dir), landings, unify_locations(spark, data_dir))


LOOKUP_AS_KNOWN_SQL = f"""
WITH {UNIFIED_CTE},{RESPONSES_CHECKED_CTE},{parsed_daily_cte()},
q AS (
  SELECT *, {requested_metrics_sql("metrics")} AS req_metrics,
         form <> 'invalid' AND latitude IS NOT NULL AND longitude IS NOT NULL AND metrics IS NOT NULL AS valid
  FROM pd JOIN (SELECT DISTINCT request_id, received_at FROM lookup_requests) USING (request_id)
),
ok AS (SELECT * FROM q WHERE valid),
{date_routes_cte("ok", "9999-12-30")},
pts AS (SELECT latitude AS req_latitude, longitude AS req_longitude FROM ok),
{nearest_cte("pts", "h", "snap")},
lands AS (
  SELECT date, latitude, longitude, ingested_at AS landed_at, false AS forecast, {nan_as_null()} FROM placed
  UNION
  SELECT date, place_latitude, place_longitude, fetched_at, kind = 'forecast', {METRIC_LIST}
  FROM r_decoded r JOIN (SELECT DISTINCT latitude::FLOAT AS a, longitude::FLOAT AS b, place_latitude, place_longitude FROM place)
    ON r.latitude::FLOAT = a AND r.longitude::FLOAT = b
),
seen AS (
  SELECT ok.request_id, l.*, bool_and(forecast) OVER (PARTITION BY ok.request_id, date) AS only_forecasts
  FROM ok JOIN rd USING (request_id)
  JOIN snap s ON s.req_latitude = ok.latitude AND s.req_longitude = ok.longitude
  JOIN lands l ON l.latitude = s.latitude AND l.longitude = s.longitude AND date BETWEEN rd.start AND rd."end" AND landed_at <= received_at
),
latest AS (
  SELECT DISTINCT request_id, date, forecast, {METRIC_LIST}
  FROM (SELECT *, max(landed_at) OVER (PARTITION BY request_id, date) AS newest FROM seen WHERE forecast = only_forecasts)
  WHERE landed_at = newest
),
answered AS (SELECT * FROM latest QUALIFY count(*) OVER (PARTITION BY request_id, date) = 1),
agg AS (
  SELECT request_id, count(*) AS n_rows, count(*) FILTER (WHERE forecast) AS n_forecast, {", ".join(f"avg({m}) AS {m}" for m in METRICS)}
  FROM answered GROUP BY request_id
)
SELECT q.request_id,
       CASE WHEN NOT valid THEN 'invalid' WHEN n_rows IS NULL THEN 'empty' WHEN n_rows = 1 THEN 'row' ELSE 'means' END AS status,
       coalesce(n_rows, 0)::INTEGER AS n_rows, coalesce(n_forecast, 0)::INTEGER AS n_forecast,
       {", ".join(f"CASE WHEN list_contains(q.req_metrics, '{m}') THEN agg.{m} END AS {m}" for m in METRICS)}
FROM q LEFT JOIN agg ON agg.request_id = q.request_id
"""


REQUEST_DEMAND_BY_LOCATION_SQL = f"""
WITH r AS (SELECT DISTINCT request_id, kind, latitude AS req_latitude, longitude AS req_longitude FROM lookup_requests
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
{nearest_cte("r", "daily_observations", "snap")}
SELECT s.latitude, s.longitude, count(*) AS n_requests,
       count(*) FILTER (WHERE r.kind = 'daily') AS n_daily, count(*) FILTER (WHERE r.kind = 'weekly') AS n_weekly,
       count(DISTINCT (r.req_latitude, r.req_longitude)) AS n_points
FROM r JOIN snap s ON s.req_latitude = r.req_latitude AND s.req_longitude = r.req_longitude
GROUP BY s.latitude, s.longitude
"""


def _at_location_sql() -> str:
    from gridcast.plans.fetching import _GRID_SQL

    return f"""
WITH {_GRID_SQL},
pts AS (SELECT latitude AS req_latitude, longitude AS req_longitude FROM g),
{nearest_cte("pts", "daily_observations", "snap")}
SELECT * FROM daily_observations o
WHERE EXISTS (SELECT 1 FROM snap s WHERE s.latitude = o.latitude AND s.longitude = o.longitude)
"""


AT_LOCATION_SQL = _at_location_sql()


RESPONSE_SHAPE_SQL = f"""
WITH a AS ({DAILY_LOOKUP_SQL})
SELECT request_id, status,
       CASE WHEN status = 'row' THEN to_json(struct_pack({", ".join(f"{m} := {m}" for m in METRICS)}))::VARCHAR END AS record,
       CASE WHEN status = 'means' THEN map_from_entries(list_filter(
            [{", ".join(f"struct_pack(k := '{m}', v := {m})" for m in METRICS)}], lambda x: x.v IS NOT NULL)) END AS means
FROM a
"""


def weekly_lookup_provider(spark: SparkSession, data_dir: str, as_of: str = defaults.AS_OF) -> DataFrame:
    """Answer every weekly request with the provider's weekly forecast serving the weeks after the cutoff."""
    from gridcast.operators import rollup

    reqs = landed.lookup_requests(spark, data_dir)
    store = daily_service_tables(spark, data_dir, as_of)
    store.replace("weekly_history", rollup.weekly_rollup(store.read("daily_history")))
    store.replace(
        "weekly_forecast", rollup.weekly_rollup(store.read("daily_forecast")).withColumn("source", F.lit("OpenMeteo"))
    )
    return lookup.weekly_lookup(reqs, store.read("weekly_history"), store.read("weekly_forecast"), week_cutoff(as_of))


def _weekly_lookup_provider_sql() -> str:
    from gridcast.plans.sql_fragments import iso_weekly_cte

    end = defaults.HISTORY_END

    def matches(routes: str, snap: str, table: str, name: str) -> str:
        return f"""
{name} AS (
  SELECT r.request_id, t.*
  FROM {routes} r
  JOIN ok q ON q.request_id = r.request_id
  JOIN {snap} s ON s.req_latitude = q.latitude AND s.req_longitude = q.longitude
  JOIN {table} t ON t.latitude = s.latitude AND t.longitude = s.longitude
                AND t.year * 100 + t.week BETWEEN r.start AND r."end"
)"""

    return f"""
WITH {clean_history_cte()},{iso_weekly_cte()},{RESPONSES_CHECKED_CTE},{_daily_forecast_cte()},{iso_weekly_cte("f", "fw")},
{parsed_weekly_cte()},
q AS (
  SELECT *, {requested_metrics_sql("metrics")} AS req_metrics,
         form <> 'invalid' AND latitude IS NOT NULL AND longitude IS NOT NULL AND metrics IS NOT NULL AS valid
  FROM pw
),
ok AS (SELECT * FROM q WHERE valid),
c AS (SELECT CAST(isoyear(DATE '{end}') * 100 + week(DATE '{end}') AS INTEGER) AS c),
rg AS (SELECT request_id, least(start, "end") AS lo, greatest(start, "end") AS hi FROM ok WHERE form = 'range'),
rw AS (
  SELECT request_id, 'history' AS target, lo AS start, least(hi, c.c) AS "end" FROM rg, c WHERE lo <= least(hi, c.c)
  UNION ALL
  SELECT request_id, 'forecast', greatest(lo, c.c + 1), hi FROM rg, c WHERE hi > c.c
  UNION ALL
  SELECT request_id, CASE WHEN k <= c.c THEN 'history' ELSE 'forecast' END, k, k
  FROM (SELECT request_id, unnest(items) AS k FROM ok WHERE form IN ('single', 'list')), c
),
hpts AS (SELECT ok.latitude AS req_latitude, ok.longitude AS req_longitude FROM ok JOIN rw USING (request_id) WHERE rw.target = 'history'),
fpts AS (SELECT ok.latitude AS req_latitude, ok.longitude AS req_longitude FROM ok JOIN rw USING (request_id) WHERE rw.target = 'forecast'),
{nearest_cte("hpts", "w", "hsnap")},
{nearest_cte("fpts", "fw", "fsnap")},
rh AS (SELECT * FROM rw WHERE target = 'history'),
rf AS (SELECT * FROM rw WHERE target = 'forecast'),
{matches("rh", "hsnap", "w", "mh")},
{matches("rf", "fsnap", "fw", "mf")},
mt AS (SELECT request_id, {METRIC_LIST} FROM mh UNION ALL SELECT request_id, {METRIC_LIST} FROM mf),
agg AS (SELECT request_id, count(*) AS n_rows, {", ".join(f"avg({m}) AS {m}" for m in METRICS)} FROM mt GROUP BY request_id)
SELECT q.request_id,
       CASE WHEN NOT q.valid THEN 'invalid' WHEN coalesce(agg.n_rows, 0) = 0 THEN 'empty'
            WHEN agg.n_rows = 1 THEN 'row' ELSE 'means' END AS status,
       CAST(CASE WHEN q.valid THEN coalesce(agg.n_rows, 0) ELSE 0 END AS INTEGER) AS n_rows,
       {", ".join(f"CASE WHEN q.valid AND list_contains(q.req_metrics, '{m}') THEN agg.{m} END AS {m}" for m in METRICS)}
FROM q LEFT JOIN agg ON agg.request_id = q.request_id
"""


WEEKLY_LOOKUP_PROVIDER_SQL = _weekly_lookup_provider_sql()
