"""Batch answers to "these metrics, near this point, over this period" requests.

A whole table of requests is answered in one plan: selectors are parsed,
periods routed to history or forecast, points snapped to each table's
nearest stored location, the periods joined with the table's rows there, and
the matched rows averaged per request. Periods are clipped to the table's own
date span, so a request never meets more rows than the table holds for one
location; the join key (location, span of days) spreads even the most popular
point over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions import selectors, weeks
from gridcast.operators import routing
from gridcast.operators.nearest import with_nearest
from gridcast.operators.repeats import merge_repeats
from gridcast.schema import LOCATION, METRICS
from gridcast.session import written

ROW, MEANS, EMPTY, INVALID = "row", "means", "empty", "invalid"
REQ_POINT = ("req_latitude", "req_longitude")


def distinct_requests(requests: DataFrame, kind: str | None = None) -> DataFrame:
    """One row per ``request_id``.

    Replays of a request are exact copies, so a distinct over all columns
    removes them with a plain hash aggregation (and a map-side partial step
    that folds replays before the shuffle).
    """
    if kind is not None:
        requests = requests.where(F.col("kind") == kind)
    return requests.distinct()


def _places(names: Column) -> Column:
    """The places of metric ``names`` in the schema, from 1: a few bytes for each request."""
    known = F.array(*map(F.lit, METRICS))
    return F.transform(names, lambda m: F.array_position(known, m).cast("byte"))


def parse_requests(requests: DataFrame, kind: str, keep: tuple[str, ...] = ("as_of",)) -> DataFrame:
    """Requests of ``kind`` with the parsed selector ``sel``, ``req_metrics`` (places in the schema) and a ``valid`` flag.

    Columns named in ``keep`` stay if present, such as ``as_of``, the service day of each request, for cutoffs
    that depend on it.
    """
    asked = requests.where(F.col("kind") == kind)
    reqs = merge_repeats(asked, ["request_id"], distinct_requests).select(
        "request_id",
        *[c for c in requests.columns if c in keep],
        "selector",
        F.col("latitude").alias("req_latitude"),
        F.col("longitude").alias("req_longitude"),
        _places(selectors.requested_metrics(F.col("metrics"))).alias("req_metrics"),
    )
    if kind == "daily":
        parsed = selectors.with_date_selector(reqs, "selector").drop("selector")
    else:
        parsed = reqs.select("*", selectors.parse_week_selector(F.col("selector")).alias("sel")).drop("selector")
    valid = (
        (F.col("sel.form") != selectors.INVALID)
        & F.col("req_latitude").isNotNull()
        & F.col("req_longitude").isNotNull()
        & F.col("req_metrics").isNotNull()
    )
    return parsed.withColumn("valid", valid)


def snap_points(intervals: DataFrame, table: DataFrame) -> DataFrame:
    """``intervals`` with ``latitude, longitude`` of the table location nearest each request point.

    Each row finds its location by itself, so a point that carries a large share of all requests needs no care.
    """
    return with_nearest(intervals, table).drop("distance")


# Days that meet in one step of a join between periods and a table's rows.
DAILY_SPAN, WEEKLY_SPAN = 32, 224


def in_periods(periods: DataFrame, table: DataFrame, days: int) -> DataFrame:
    """``periods`` joined with the rows of ``table`` at their location from date ``start`` to date ``end``.

    ``table`` has the location and ``date``. Both sides meet on the location and a span of ``days`` days rather
    than on each date: a period is moved once for each span it touches, and its rows come out side by side, so
    that a mean over them is mostly formed before anything is moved again.
    """
    def span(date: str) -> Column:
        return F.floor(F.unix_date(date) / days)

    parts = periods.where(F.col("start") <= F.col("end")).withColumn("_span", F.explode(F.sequence(span("start"), span("end"))))
    met = parts.join(table.withColumn("_span", span("date")), [*LOCATION, "_span"])
    return met.where(F.col("date").between(F.col("start"), F.col("end"))).drop("_span", "start", "end")


def daily_matches(intervals: DataFrame, table: DataFrame, metrics=METRICS) -> DataFrame:
    """Rows of a daily ``table`` matched by ``(request_id, req point, start, end)`` date intervals.

    Intervals are clipped to the table's first and last date before they meet its rows.
    """
    metrics = list(metrics)
    lo = table.agg(F.min("date")).scalar()
    hi = table.agg(F.max("date")).scalar()
    periods = snap_points(intervals, table).select(
        "request_id", *LOCATION, F.greatest("start", lo).alias("start"), F.least("end", hi).alias("end")
    )
    return in_periods(periods, table.select("date", *LOCATION, *metrics), DAILY_SPAN).select("request_id", *metrics)


def _first_monday_from(key: Column) -> Column:
    """Monday of the first valid ISO week at or after an encoded week."""
    y, w = F.floor(key / 100).cast("int"), (key % 100).cast("int")
    return F.coalesce(weeks.week_start(y, w), weeks.week_start(y + 1, F.lit(1)))


def _last_monday_to(key: Column) -> Column:
    """Monday of the last valid ISO week at or before an encoded week."""
    y, w = F.floor(key / 100).cast("int"), (key % 100).cast("int")
    return F.coalesce(weeks.week_start(y, w), weeks.week_start(y, F.lit(52)))


def weekly_matches(intervals: DataFrame, table: DataFrame, metrics=METRICS) -> DataFrame:
    """Rows of a weekly ``table`` matched by encoded week intervals, clipped to the table's span."""
    metrics = list(metrics)
    monday = weeks.week_start("year", "week")
    lo = table.agg(F.min(monday)).scalar()
    hi = table.agg(F.max(monday)).scalar()
    periods = snap_points(intervals, table).select(
        "request_id", *LOCATION,
        F.greatest(_first_monday_from(F.col("start")), lo).alias("start"),
        F.least(_last_monday_to(F.col("end")), hi).alias("end"),
    )
    weeks_held = table.select(monday.alias("date"), *LOCATION, *metrics)
    return in_periods(periods, weeks_held, WEEKLY_SPAN).select("request_id", *metrics)


def per_request_means(matches: DataFrame, metrics=METRICS) -> DataFrame:
    """Matched row count and the mean of each metric's non-NULL values per request."""
    return matches.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.avg(m).alias(m) for m in metrics]
    )


def answer(parsed: DataFrame, means: DataFrame, metrics=METRICS, counts: tuple[str, ...] = ()) -> DataFrame:
    """One row per request: status, ``n_rows``, further ``counts`` of ``means`` and the requested metrics (others NULL).

    The service day ``as_of`` comes with it if the requests have one.
    """
    joined = parsed.join(means, ["request_id"], "left")
    n = F.coalesce(F.col("n_rows"), F.lit(0))
    status = (
        F.when(~F.col("valid"), F.lit(INVALID))
        .when(n == 0, F.lit(EMPTY))
        .when(n == 1, F.lit(ROW))
        .otherwise(F.lit(MEANS))
    )

    def wanted(m: str) -> Column:
        return F.col("valid") & F.array_contains(F.col("req_metrics"), F.lit(METRICS.index(m) + 1).cast("byte"))

    return joined.select(
        "request_id",
        *[c for c in parsed.columns if c == "as_of"],
        status.alias("status"),
        F.when(F.col("valid"), n).otherwise(F.lit(0)).cast("int").alias("n_rows"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in counts],
        *[F.when(wanted(m), F.col(m)).alias(m) for m in metrics],
    )


def daily_lookup(requests: DataFrame, history: DataFrame, forecast: DataFrame, cutoff: Column) -> DataFrame:
    """Answer every daily request: history up to ``cutoff``, forecast after it, one row or means.

    The parsed request table feeds both snaps, both match branches and the
    final answer, so it is written once rather than parsed five times.
    """
    parsed = written(parse_requests(requests, "daily"), "parsed-requests")
    intervals = routing.route_dates(parsed.where("valid"), cutoff).select("request_id", *REQ_POINT, "target", "start", "end")
    h = daily_matches(intervals.where(F.col("target") == routing.HISTORY), history)
    f = daily_matches(intervals.where(F.col("target") == routing.FORECAST), forecast)
    return answer(parsed, per_request_means(h.unionByName(f)))


def weekly_lookup(requests: DataFrame, history: DataFrame, forecast: DataFrame, cutoff_key: Column) -> DataFrame:
    """Answer every weekly request from weekly history up to the cutoff week and the forecast after it."""
    parsed = written(parse_requests(requests, "weekly"), "parsed-requests")
    intervals = routing.route_weeks(parsed.where("valid"), cutoff_key).select("request_id", *REQ_POINT, "target", "start", "end")
    h = weekly_matches(intervals.where(F.col("target") == routing.HISTORY), history)
    f = weekly_matches(intervals.where(F.col("target") == routing.FORECAST), forecast)
    return answer(parsed, per_request_means(h.unionByName(f)))


def period_means(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Means over history rows named by each valid daily request's dates at its snapped location.

    Unlike a lookup, no cutoff applies, metrics text is not needed, and
    requests matching nothing keep ``n_rows = 0`` with NULL means.
    """
    parsed = written(parse_requests(requests, "daily"), "parsed-requests")
    ok = parsed.where(
        (F.col("sel.form") != selectors.INVALID) & F.col("req_latitude").isNotNull() & F.col("req_longitude").isNotNull()
    )
    far_future = F.lit("9999-12-31").cast("date")
    intervals = routing.route_dates(ok, far_future).select("request_id", *REQ_POINT, "start", "end")
    means = per_request_means(daily_matches(intervals, history))
    return ok.select("request_id").join(means, ["request_id"], "left").select(
        "request_id", F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"), *METRICS
    )


def response_shape(answers: DataFrame, metrics=METRICS) -> DataFrame:
    """Answers in the fixed response form.

    ``record`` is a JSON object with every metric name in schema order, NULLs
    written as null, for a single-row answer; ``means`` is a map holding only
    the non-NULL metrics, for a means answer.
    """
    metrics = list(metrics)
    record = F.to_json(F.struct(*[F.col(m) for m in metrics]), {"ignoreNullFields": "false"})
    full = F.map_from_arrays(F.array(*[F.lit(m) for m in metrics]), F.array(*[F.col(m).cast("double") for m in metrics]))
    return answers.select(
        "request_id",
        "status",
        F.when(F.col("status") == ROW, record).alias("record"),
        F.when(F.col("status") == MEANS, F.map_filter(full, lambda k, v: v.isNotNull())).alias("means"),
    )
