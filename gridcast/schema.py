"""Column names, weekly aggregates and declared schemas of the weather tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 12 daily metrics, in storage order.
METRICS: tuple[str, ...] = (
    "temperature_2m_mean",
    "temperature_2m_max",
    "temperature_2m_min",
    "cloud_cover_mean",
    "cloud_cover_max",
    "cloud_cover_min",
    "wind_speed_10m_mean",
    "wind_speed_10m_min",
    "wind_speed_10m_max",
    "sunshine_duration",
    "precipitation_sum",
    "precipitation_hours",
)

# How each metric rolls up from days to a week: sunshine is averaged, not summed.
WEEKLY_AGGREGATE: dict[str, str] = {
    "temperature_2m_mean": "mean",
    "temperature_2m_max": "max",
    "temperature_2m_min": "min",
    "cloud_cover_mean": "mean",
    "cloud_cover_max": "max",
    "cloud_cover_min": "min",
    "wind_speed_10m_mean": "mean",
    "wind_speed_10m_min": "min",
    "wind_speed_10m_max": "max",
    "sunshine_duration": "mean",
    "precipitation_sum": "sum",
    "precipitation_hours": "sum",
}

LOCATION: tuple[str, str] = ("latitude", "longitude")
DAILY_KEY: tuple[str, str, str] = ("date", "latitude", "longitude")
WEEKLY_KEY: tuple[str, str, str, str] = ("year", "week", "latitude", "longitude")

# Columns that are never metrics, whatever table they appear in.
NON_METRIC_COLUMNS: frozenset[str] = frozenset(
    {"idx", "date", "year", "week", "latitude", "longitude", "source", "ingested_at", "source_file"}
)

# Allowed values of the weekly forecast's source tag: provider data or model output.
PROVIDER_SOURCE = "OpenMeteo"
MODEL_SOURCE = "WeeklyForecastModel"
SOURCES: tuple[str, str] = (PROVIDER_SOURCE, MODEL_SOURCE)

# Quota units charged by the provider per request: an archive request covers
# one location-year (charged in full even for part of a year), a forecast one location.
ARCHIVE_COST = 31.3
FORECAST_COST = 1.2
REQUEST_COST: dict[str, float] = {"archive": ARCHIVE_COST, "forecast": FORECAST_COST}

# Provider call limits per calendar minute, hour and day.
QUOTA_LIMITS: dict[str, int] = {"minute": 600, "hour": 5000, "day": 10000}

DEFAULT_STEP = 2.0
DEFAULT_FORECAST_DAYS = 16
DEFAULT_PAST_DAYS = 1

SERVICE_TABLES: tuple[str, ...] = ("daily_history", "daily_forecast", "weekly_history", "weekly_forecast")


def _metric_fields() -> list[T.StructField]:
    return [T.StructField(m, T.DoubleType(), True) for m in METRICS]


LOCATION_FIELDS = [
    T.StructField("latitude", T.DoubleType(), False),
    T.StructField("longitude", T.DoubleType(), False),
]

DAILY_SCHEMA = T.StructType([T.StructField("date", T.DateType(), False), *LOCATION_FIELDS, *_metric_fields()])

WEEKLY_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType(), False),
        T.StructField("week", T.IntegerType(), False),
        *LOCATION_FIELDS,
        *_metric_fields(),
    ]
)

WEEKLY_FORECAST_SCHEMA = T.StructType([*WEEKLY_SCHEMA.fields, T.StructField("source", T.StringType(), False)])

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "daily_history": DAILY_SCHEMA,
    "daily_forecast": DAILY_SCHEMA,
    "weekly_history": WEEKLY_SCHEMA,
    "weekly_forecast": WEEKLY_FORECAST_SCHEMA,
}

TABLE_KEYS: dict[str, tuple[str, ...]] = {
    "daily_history": DAILY_KEY,
    "daily_forecast": DAILY_KEY,
    "weekly_history": WEEKLY_KEY,
    "weekly_forecast": WEEKLY_KEY,
}

# Landed inputs, read with these declared schemas rather than inferred ones.
OBSERVATIONS_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
        *_metric_fields(),
        T.StructField("ingested_at", T.TimestampType(), True),
        T.StructField("source_file", T.StringType(), True),
    ]
)

RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType(), True),
        T.StructField("kind", T.StringType(), True),
        T.StructField("request_latitude", T.DoubleType(), True),
        T.StructField("request_longitude", T.DoubleType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
        T.StructField("elevation", T.DoubleType(), True),
        T.StructField("time", T.LongType(), True),
        T.StructField("time_end", T.LongType(), True),
        T.StructField("interval", T.IntegerType(), True),
        T.StructField("variables", T.ArrayType(T.ArrayType(T.DoubleType(), True), True), True),
        T.StructField("fetched_at", T.TimestampType(), True),
    ]
)

FETCH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("attempt_id", T.LongType(), True),
        T.StructField("kind", T.StringType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
        T.StructField("start_date", T.DateType(), True),
        T.StructField("end_date", T.DateType(), True),
        T.StructField("requested_at", T.TimestampType(), True),
        T.StructField("attempt", T.IntegerType(), True),
        T.StructField("http_status", T.IntegerType(), True),
        T.StructField("error", T.StringType(), True),
        T.StructField("response_id", T.LongType(), True),
    ]
)

GRID_BOXES_SCHEMA = T.StructType(
    [
        T.StructField("box_id", T.LongType(), True),
        T.StructField("label", T.StringType(), True),
        T.StructField("north", T.DoubleType(), True),
        T.StructField("south", T.DoubleType(), True),
        T.StructField("west", T.DoubleType(), True),
        T.StructField("east", T.DoubleType(), True),
        T.StructField("step", T.DoubleType(), True),
        T.StructField("history_start", T.DateType(), True),
        T.StructField("forecast_days", T.IntegerType(), True),
        T.StructField("forecast_past_days", T.IntegerType(), True),
    ]
)

LOOKUP_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("kind", T.StringType(), True),
        T.StructField("selector", T.StringType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
        T.StructField("metrics", T.StringType(), True),
    ]
)

LANDED_SCHEMAS: dict[str, T.StructType] = {
    "daily_observations": OBSERVATIONS_SCHEMA,
    "provider_responses": RESPONSES_SCHEMA,
    "fetch_log": FETCH_LOG_SCHEMA,
    "grid_boxes": GRID_BOXES_SCHEMA,
    "lookup_requests": LOOKUP_REQUESTS_SCHEMA,
}

# A fitted model per location; coefs are flattened as [lag][equation][variable].
MODEL_SCHEMA = T.StructType(
    [
        T.StructField("latitude", T.DoubleType(), False),
        T.StructField("longitude", T.DoubleType(), False),
        T.StructField("n_obs", T.IntegerType(), True),
        T.StructField("max_lags", T.IntegerType(), True),
        T.StructField("lag", T.IntegerType(), True),
        T.StructField("bic", T.DoubleType(), True),
        T.StructField("intercept", T.ArrayType(T.DoubleType()), True),
        T.StructField("coefs", T.ArrayType(T.DoubleType()), True),
        T.StructField("status", T.StringType(), True),
    ]
)
