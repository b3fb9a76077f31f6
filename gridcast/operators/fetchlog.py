"""Analytics over the provider fetch log: cost, quota windows and unanswered requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.schema import QUOTA_LIMITS
from gridcast.sources.grid import unit_price

REQUEST_KEY = ("kind", "latitude", "longitude", "start_date", "end_date")


def fetch_cost_by_day(log: DataFrame) -> DataFrame:
    """Calls, successes, failures and quota units per UTC day and kind; every attempt is charged."""
    ok = F.coalesce(F.col("http_status") == 200, F.lit(False))
    agg = log.groupBy(F.to_date("requested_at").alias("day"), "kind").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count(F.when(ok, 1)).alias("n_ok"),
    )
    return agg.select(
        "day",
        "kind",
        "n_calls",
        "n_ok",
        (F.col("n_calls") - F.col("n_ok")).alias("n_failed"),
        (F.col("n_calls") * unit_price(F.col("kind"))).alias("cost_units"),
    )


def fetch_quota_windows(log: DataFrame) -> DataFrame:
    """Calls per aligned UTC minute, hour and day, against the provider's limits.

    Each call is tagged with its three windows and counted in one aggregation,
    whose map-side partial step keeps a busy day from landing on one task.
    """
    ts = F.col("requested_at")
    windows = F.array(
        *[F.struct(F.lit(name).alias("window"), F.date_trunc(name, ts).alias("window_start")) for name in QUOTA_LIMITS]
    )
    tagged = log.select(F.inline(windows), F.col("http_status"))
    agg = tagged.groupBy("window", "window_start").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count(F.when(F.col("http_status") == 429, 1)).alias("n_rate_limited"),
    )
    limit = F.lit(None).cast("long")
    for name, value in QUOTA_LIMITS.items():
        limit = F.when(F.col("window") == name, F.lit(value)).otherwise(limit)
    return agg.select("window", "window_start", "n_calls", "n_rate_limited", (F.col("n_calls") > limit).alias("over_limit"))


def failed(log: DataFrame) -> DataFrame:
    """Attempts that got no answer; a refusal for a rate limit is one.

    The condition names the time, which keeps it behind a stream's watermark: successful attempts move that too.
    """
    answered = F.coalesce(F.col("http_status").isin(200, 429), F.lit(False))
    return log.where(F.when(F.col("requested_at").isNotNull(), ~answered))


def outages(log: DataFrame, quiet: str = "10 minutes") -> DataFrame:
    """Spells of failures of one kind, each less than ``quiet`` after the one before; ``log`` may be a stream."""
    # Failures merge into one session up to its very end, so it ends just before ``quiet`` is over.
    gap = F.session_window("requested_at", f"{quiet} -1 microseconds")
    return failed(log).groupBy("kind", gap).agg(
        F.min("requested_at").alias("started_at"), F.max("requested_at").alias("ended_at"), F.count(F.lit(1)).alias("n_failed")
    ).select("kind", "started_at", "ended_at", "n_failed")


def with_calls(spells: DataFrame, log: DataFrame) -> DataFrame:
    """Outages with ``n_calls``, all attempts of their kind while they lasted.

    Both sides meet hour by hour, so that a kind with most of the attempts is spread over its hours.
    """
    hour = F.date_trunc("hour", "requested_at").alias("hour")
    hours = F.sequence(F.date_trunc("hour", "started_at"), F.date_trunc("hour", "ended_at"), F.expr("INTERVAL 1 HOUR"))
    calls = spells.select("*", F.explode(hours).alias("hour")).join(log.select("kind", "requested_at", hour), ["kind", "hour"])
    during = calls.where(F.col("requested_at").between(F.col("started_at"), F.col("ended_at")))
    return during.groupBy(*spells.columns).agg(F.count(F.lit(1)).alias("n_calls"))


def unanswered_fetches(log: DataFrame) -> DataFrame:
    """Requested windows none of whose attempts succeeded, with the latest attempt's outcome."""
    ok = F.coalesce(F.col("http_status") == 200, F.lit(False))
    agg = log.groupBy(*REQUEST_KEY).agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.max("requested_at").alias("last_requested_at"),
        F.max_by(F.struct("http_status", "error"), F.struct("requested_at", "attempt_id")).alias("_last"),
        F.bool_or(ok).alias("_any_ok"),
    )
    return agg.where(~F.col("_any_ok")).select(
        *REQUEST_KEY,
        "n_attempts",
        "last_requested_at",
        F.col("_last.http_status").alias("last_status"),
        F.col("_last.error").alias("last_error"),
    )
