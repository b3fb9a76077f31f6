"""Lookups answered with the values that were known when they arrived.

A day's value at a location changes with every landing. Each landing opens a stretch of time that the next
one closes, and in that stretch one row is known: the latest landing that is not a forecast, or the latest
forecast while there is no other. A request reads the row of the stretch in which it arrived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.operators import lookup, routing
from gridcast.schema import DAILY_KEY, LOCATION, METRICS
from gridcast.session import written


def known_values(landings: DataFrame) -> DataFrame:
    """One row per daily key and stretch of time with a known value.

    ``landings`` has the daily key, ``landed_at``, ``is_forecast`` and the metrics. The row holds from
    ``landed_at`` until before ``until`` (NULL: still). Stretches whose latest landings differ are left out.
    """
    values = F.struct(*METRICS)

    def landed(which: Column) -> Column:
        low, high = F.min(F.when(which, values)), F.max(F.when(which, values))
        return F.when(low.isNotNull(), F.struct(low.eqNullSafe(high).alias("agree"), low.alias("row")))

    at_once = landings.groupBy(*DAILY_KEY, "landed_at").agg(
        landed(~F.col("is_forecast")).alias("_measured"), landed(F.col("is_forecast")).alias("_forecast")
    )
    # One key's landings: a day is fetched a bounded number of times.
    by_time = Window.partitionBy(*DAILY_KEY).orderBy("landed_at")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = at_once.select(
        *DAILY_KEY, "landed_at", F.lead("landed_at").over(by_time).alias("until"),
        F.last("_measured", ignorenulls=True).over(so_far).alias("_measured"),
        F.last("_forecast", ignorenulls=True).over(so_far).alias("_forecast"),
    )
    known = latest.withColumn("_known", F.coalesce("_measured", "_forecast")).where("_known.agree")
    return known.select(*DAILY_KEY, "landed_at", "until", F.col("_measured").isNull().alias("is_forecast"), "_known.row.*")


def lookup_as_known(requests: DataFrame, landings: DataFrame, locations: DataFrame) -> DataFrame:
    """Answer every daily request from the values known at its ``received_at``.

    Each request reads the location of ``locations`` nearest its point. ``n_forecast`` of its ``n_rows`` dates
    are answered by a forecast. Requests meet the values on location and a span of days, so that a popular
    location is spread over its history.
    """
    parsed = written(lookup.parse_requests(requests, "daily", keep=("received_at",)), "parsed-requests")
    known = written(known_values(landings), "known-values")
    first, last = known.agg(F.min("date")).scalar(), known.agg(F.max("date")).scalar()
    no_cutoff = F.lit("9999-12-30").cast("date")
    intervals = routing.route_dates(parsed.where("valid"), no_cutoff)
    snapped = lookup.snap_points(intervals.select("request_id", "received_at", *lookup.REQ_POINT, "start", "end"), locations)
    periods = snapped.withColumns({"start": F.greatest("start", first), "end": F.least("end", last)}).drop(*lookup.REQ_POINT)
    then = (F.col("received_at") >= F.col("landed_at")) & (F.col("until").isNull() | (F.col("received_at") < F.col("until")))
    matches = lookup.in_periods(periods, known, lookup.DAILY_SPAN).where(then)
    means = matches.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if("is_forecast").alias("n_forecast"), *[F.avg(m).alias(m) for m in METRICS]
    )
    return lookup.answer(parsed, means, counts=("n_forecast",))
