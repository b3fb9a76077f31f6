"""Model jobs: lag selection, fitting, the model store, forecasts and their backtest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions.weeks import week_key
from gridcast.operators import series, skill, updating, var
from gridcast.plans.history import WEEKLY_DIFFERENCES_SQL
from gridcast.plans import defaults
from gridcast.plans.history import weekly_history
from gridcast.schema import LOCATION, METRICS, MODEL_SCHEMA
from gridcast.session import new_work_dir
from gridcast.sources.store import TableStore

MODELS = "models"


def max_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest lag order each location's weekly differences support."""
    return var.max_lags(series.weekly_differences(weekly_history(spark, data_dir)))


def select_lag_bic(spark: SparkSession, data_dir: str) -> DataFrame:
    """BIC of every candidate lag order per location and the chosen order."""
    return var.select_lag_bic(series.weekly_differences(weekly_history(spark, data_dir)))


def fit_var(spark: SparkSession, data_dir: str, lag: int = 1) -> DataFrame:
    """Least-squares VAR at a fixed lag for every location."""
    return var.fit_var(series.weekly_differences(weekly_history(spark, data_dir)), lag)


def save_models(store: TableStore, models: DataFrame) -> None:
    """Store models by location; saving again replaces only those locations' models."""
    store.upsert(MODELS, models.select(*MODEL_SCHEMA.names))


def load_models(store: TableStore, locations: DataFrame | None = None) -> DataFrame:
    """Stored models, optionally only at the exact coordinates of ``locations``."""
    models = store.read(MODELS)
    if locations is None:
        return models
    return models.join(locations.select(*LOCATION).distinct(), list(LOCATION), "left_semi")


def train_and_store(store: TableStore, weekly: DataFrame) -> DataFrame:
    """Fit one model per location of ``weekly`` and store it; returns the stored models."""
    save_models(store, var.train_models(series.weekly_differences(weekly)))
    return load_models(store)


def train_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store one VAR on weekly differences for every location in weekly history."""
    store = TableStore(spark, new_work_dir(spark, "train-models"))
    return train_and_store(store, weekly_history(spark, data_dir))


def forecast_var(spark: SparkSession, data_dir: str, horizon: int = 12, held_back: int = 8) -> DataFrame:
    """Lag-1 models of the full history, forecast from history without its last ``held_back`` weeks."""
    weekly = weekly_history(spark, data_dir)
    models = var.fit_var(series.weekly_differences(weekly), 1)
    return var.forecast_var(hold_back(weekly, held_back)[0], models, horizon)


def upsert_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored lag-1 models, then lag-2 models saved over those of the locations south of the mean latitude."""
    diffs = series.weekly_differences(weekly_history(spark, data_dir))
    store = TableStore(spark, new_work_dir(spark, "upsert-models"))
    unset = {"max_lags": F.lit(None).cast("int"), "bic": F.lit(None).cast("double")}
    save_models(store, var.fit_var(diffs, 1).withColumns(unset))
    stored = load_models(store)
    south = stored.where(F.col("latitude") < stored.agg(F.avg("latitude")).first()[0])
    batch = store.keep("second_batch", var.fit_var(diffs.join(south.select(*LOCATION), list(LOCATION), "left_semi"), 2))
    save_models(store, batch.withColumns(unset))
    origin = batch.select(*LOCATION, F.lit("batch").alias("origin"))
    return load_models(store).join(origin, list(LOCATION), "left").select(
        *LOCATION, "n_obs", "lag", "intercept", "coefs", "status", F.coalesce("origin", F.lit("store")).alias("origin")
    )


def model_forecast(weekly: DataFrame, models: DataFrame, horizon: int) -> DataFrame:
    """Weekly forecast rows of every ``ok`` model in the weekly forecast table's shape."""
    steps = var.forecast_var(weekly, models, horizon)
    return steps.select("year", "week", *LOCATION, *METRICS, "source")


def refresh_forecasts_in(store: TableStore, daily_history: DataFrame, horizon: int) -> None:
    """Build weekly history from ``daily_history``, train and store models, and replace the weekly forecast."""
    from gridcast.operators import rollup

    store.replace("weekly_history", rollup.weekly_rollup(daily_history))
    stored_weekly = store.read("weekly_history")
    models = train_and_store(store, stored_weekly)
    store.replace("weekly_forecast", model_forecast(stored_weekly, models, horizon))


def refresh_forecasts(spark: SparkSession, data_dir: str, horizon: int = defaults.FORECAST_HORIZON) -> DataFrame:
    """Replace the weekly forecast with every stored model's forecast of the weeks after its history."""
    from gridcast.plans.history import clean_history

    store = TableStore(spark, new_work_dir(spark, "refresh-forecasts"))
    refresh_forecasts_in(store, clean_history(spark, data_dir), horizon)
    return store.read("weekly_forecast")


def forecast_stored_models(
    spark: SparkSession, data_dir: str, trained_through: str = "2024-52", horizon: int = defaults.FORECAST_HORIZON
) -> DataFrame:
    """Replace the weekly forecast from models stored earlier, starting at the newest weekly history.

    The models know the weeks up to the ISO week ``trained_through`` and are not fitted again.
    """
    store = TableStore(spark, new_work_dir(spark, "stored-models"))
    store.replace("weekly_history", weekly_history(spark, data_dir))
    weekly = store.read("weekly_history")
    last = int(trained_through.replace("-", ""))
    train_and_store(store, weekly.where(week_key(F.col("year"), F.col("week")) <= last))
    store.replace("weekly_forecast", model_forecast(weekly, load_models(store), horizon))
    return store.read("weekly_forecast")


def update_models(spark: SparkSession, data_dir: str, trained_through: str = "2024-52", lag: int = 1, weeks_at_once: int = 13) -> DataFrame:
    """Models stored with the weeks up to the ISO week ``trained_through``, then brought up to date.

    Later weeks are added in order, ``weeks_at_once`` at a time; each step reads the models stored by the step
    before and its own weeks only. ``n_added`` counts a location's differences since ``trained_through``.
    """
    store = TableStore(spark, new_work_dir(spark, "update-models"))
    store.replace("weekly_history", weekly_history(spark, data_dir))
    weekly, last = store.read("weekly_history"), int(trained_through.replace("-", ""))
    key = week_key(F.col("year"), F.col("week"))
    stored = first = store.keep("model_sums_0", updating.add_weeks(None, weekly.where(key <= last), lag))
    later = sorted(r.key for r in weekly.select(key.alias("key")).where(F.col("key") > last).distinct().collect())
    for step, k in enumerate(range(0, len(later), weeks_at_once), 1):
        some = later[k : k + weeks_at_once]
        stored = store.keep(f"model_sums_{step}", updating.add_weeks(stored, weekly.where(key.between(some[0], some[-1])), lag))
    before = first.select(*LOCATION, F.col("n_obs").alias("n_before"))
    models = updating.solve_models(stored).join(before, list(LOCATION), "left")
    return models.withColumn("n_added", F.col("n_obs").cast("long") - F.coalesce("n_before", F.lit(0))).drop("n_before")


def forecast_ranges(
    spark: SparkSession, data_dir: str, horizon: int = defaults.FORECAST_HORIZON, nominal: float = 0.95, store: TableStore | None = None
) -> DataFrame:
    """Every weekly model forecast with the range in which the value will probably lie.

    The side table ``range_coverage`` reports how often the last 52 weeks of each location lay in the ranges
    of models fitted without them.
    """
    store = store or TableStore(spark, new_work_dir(spark, "forecast-ranges"))
    store.replace("weekly_history", weekly_history(spark, data_dir))
    weekly = store.read("weekly_history")
    train, test = hold_back(weekly, 52)
    held = store.keep("held_back_models", var.train_models(series.weekly_differences(train)))
    store.write_side_table("range_coverage", var.range_coverage(var.forecast_ranges(train, held, 52, nominal), test, nominal))
    return var.forecast_ranges(weekly, train_and_store(store, weekly), horizon, nominal)


def hold_back(weekly: DataFrame, n: int) -> tuple[DataFrame, DataFrame]:
    """Weekly history without each location's last ``n`` rows, and these rows."""
    newest_first = Window.partitionBy(*LOCATION).orderBy(F.col("_monday").desc())
    ranked = series.with_monday(weekly).withColumn("_rank", F.row_number().over(newest_first))
    return ranked.where(F.col("_rank") > n).drop("_rank", "_monday"), ranked.where(F.col("_rank") <= n).drop("_rank", "_monday")


def forecast_backtest(spark: SparkSession, data_dir: str, test_weeks: int = 52) -> DataFrame:
    """Fit on weekly history without each location's last ``test_weeks`` rows and score the forecast of them."""
    train, test = hold_back(weekly_history(spark, data_dir), test_weeks)
    models = train_and_store(TableStore(spark, new_work_dir(spark, "backtest")), train)
    fc = var.forecast_var(train, models, test_weeks)
    pairs = fc.select("year", "week", *LOCATION, *[F.col(m).alias(f"f_{m}") for m in METRICS]).join(
        test.select("year", "week", *LOCATION, *[F.col(m).alias(f"a_{m}") for m in METRICS]),
        ["year", "week", *LOCATION],
        "inner",
    )
    stacked = pairs.select(
        *LOCATION,
        F.inline(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"f_{m}").alias("f"), F.col(f"a_{m}").alias("a")) for m in METRICS])
        ),
    ).where(F.col("a").isNotNull() & F.col("f").isNotNull())
    scored = stacked.groupBy(*LOCATION, "metric").agg(
        F.count(F.lit(1)).alias("n_weeks"),
        F.avg(F.abs(F.col("f") - F.col("a"))).alias("mae"),
        F.avg(F.col("f") - F.col("a")).alias("bias"),
    )
    ok = models.where(F.col("status") == var.OK).select(*LOCATION)
    every_metric = ok.select(*LOCATION, F.explode(F.array(*[F.lit(m) for m in METRICS])).alias("metric"))
    return every_metric.join(scored, [*LOCATION, "metric"], "left").select(
        *LOCATION, "metric", F.coalesce(F.col("n_weeks"), F.lit(0)).cast("long").alias("n_weeks"), "mae", "bias"
    )


def forecast_horizon_skill(spark: SparkSession, data_dir: str, trained_through: str = "2023-52", horizon: int = 52) -> DataFrame:
    """Errors of stored models and of the average of past years, by metric and weeks ahead.

    The models and the averages know the weeks up to the ISO week ``trained_through``; every later week
    starts a forecast.
    """
    store = TableStore(spark, new_work_dir(spark, "horizon-skill"))
    store.replace("weekly_history", weekly_history(spark, data_dir))
    weekly, last = store.read("weekly_history"), int(trained_through.replace("-", ""))
    models = train_and_store(store, weekly.where(week_key(F.col("year"), F.col("week")) <= last))
    return skill.horizon_skill(weekly, models, last, horizon)


MAX_LAGS_SQL = f"""
WITH d AS ({WEEKLY_DIFFERENCES_SQL})
SELECT latitude, longitude, count(*) AS n,
       CAST(least(156, greatest(1, trunc((count(*) - 20) / 156.0))) AS INTEGER) AS max_lags
FROM d GROUP BY latitude, longitude
"""
