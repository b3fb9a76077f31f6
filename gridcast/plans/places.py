"""Reports on places: one unbroken history for each, and their heat waves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcast.functions.weeks import as_date, history_cutoff
from gridcast.operators import cleaning, places
from gridcast.plans import defaults
from gridcast.plans.sql_fragments import METRIC_LIST, clean_history_cte
from gridcast.session import new_work_dir
from gridcast.sources import landed
from gridcast.sources.store import TableStore


def unify_locations(spark: SparkSession, data_dir: str, as_of: str = defaults.AS_OF) -> DataFrame:
    """Cleaned daily history with the rows of one place under one pair of coordinates."""
    placed = places.unify_coordinates(landed.observations(spark, data_dir))
    return cleaning.daily_history(placed, history_cutoff(as_date(as_of)))


def heat_waves(spark: SparkSession, data_dir: str, min_days: int = 3) -> DataFrame:
    """Runs of days far warmer than usual for the place and month."""
    store = TableStore(spark, new_work_dir(spark, "heat-waves"))
    return places.heat_waves(store.keep("unified_history", unify_locations(spark, data_dir)), min_days)


def heat_wave_regions(spark: SparkSession, data_dir: str, reach: float = 0.35) -> DataFrame:
    """Heat waves of neighbouring locations joined into regional events."""
    store = TableStore(spark, new_work_dir(spark, "heat-wave-regions"))
    return places.heat_wave_regions(store.keep("heat_waves", heat_waves(spark, data_dir)), reach)


UNIFIED_CTE = f"""
place AS (
  SELECT latitude, longitude, first_value(latitude) OVER w AS place_latitude, first_value(longitude) OVER w AS place_longitude
  FROM (SELECT latitude, longitude, count(*) AS n FROM daily_observations GROUP BY latitude, longitude)
  WINDOW w AS (PARTITION BY latitude::FLOAT, longitude::FLOAT ORDER BY n DESC, latitude, longitude)
),
placed AS (
  SELECT o.* REPLACE (place_latitude AS latitude, place_longitude AS longitude)
  FROM daily_observations o JOIN place p ON o.latitude = p.latitude AND o.longitude = p.longitude
),
{clean_history_cte().replace("FROM daily_observations", "FROM placed")}"""

UNIFY_LOCATIONS_SQL = f"WITH {UNIFIED_CTE}\nSELECT date, latitude, longitude, {METRIC_LIST} FROM h"

HEAT_WAVES_SQL = f"""
WITH {UNIFIED_CTE},
d AS (SELECT date, latitude, longitude, temperature_2m_max AS t FROM h WHERE temperature_2m_max IS NOT NULL),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY latitude, longitude, month(date) ORDER BY t) AS up_to,
         count(*) OVER (PARTITION BY latitude, longitude, month(date)) AS n FROM d
),
hot AS (
  SELECT r.* FROM ranked r
  WHERE t > (SELECT min(t) FROM ranked u WHERE u.latitude = r.latitude AND u.longitude = r.longitude
             AND month(u.date) = month(r.date) AND 10 * up_to >= 9 * n)
),
runs AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY latitude, longitude ORDER BY date) AS INTEGER) AS run FROM hot)
SELECT latitude, longitude, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS n_days, max(t) AS peak
FROM runs GROUP BY latitude, longitude, run HAVING count(*) >= 3
"""
