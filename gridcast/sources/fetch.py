"""Fetching planned requests from the weather provider through a pluggable transport.

Requests are spread over a fixed number of Spark tasks with ``mapInPandas``;
each task calls the transport for its requests and keeps its share of the
provider's per-minute, per-hour and per-day call limits, so the job as a
whole stays within them. Responses come back in the landed response schema,
ready to be written to the landing folder and decoded by
:func:`gridcast.sources.responses.decode_responses`.

A transport is any picklable object with ``fetch(request: dict) -> list[dict]``
returning zero or more responses; an absent response is skipped. The HTTP
client and its cache belong to the transport. A call refused because of a limit
is made again once that limit's window has passed; a request that fails
otherwise costs no other request its answer and is asked again by the next run.
"""

from __future__ import annotations

import logging
import time
from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.schema import QUOTA_LIMITS, RESPONSES_SCHEMA
from gridcast.session import ship_package

WINDOW_SECONDS = {"minute": 60, "hour": 3600, "day": 86400}
# Seconds to wait after a refusal, by the limit that its message names, and after any other limit.
LIMIT_PAUSES = {"minutely": 61, "hourly": 3601, "daily": 86401}
OTHER_PAUSE = 300
ATTEMPTS = 3
POINT = ["kind", "request_latitude", "request_longitude"]
REQUEST_COLUMNS = ["kind", "latitude", "longitude", "start_date", "end_date"]

log = logging.getLogger(__name__)


class NoDataError(RuntimeError):
    """Not a single response came back for the planned requests."""


class RateLimiter:
    """Sliding-window limits on calls, one share of the provider quota per task."""

    def __init__(self, limits: dict[str, int], share: int, clock=time.monotonic, sleep=time.sleep):
        self.limits = {WINDOW_SECONDS[k]: max(1, v // max(1, share)) for k, v in limits.items()}
        self.calls: deque[float] = deque()
        self.clock, self.sleep = clock, sleep

    def wait(self) -> None:
        while True:
            now = self.clock()
            while self.calls and now - self.calls[0] >= max(self.limits):
                self.calls.popleft()
            delay = 0.0
            for span, limit in self.limits.items():
                recent = [t for t in self.calls if now - t < span]
                if len(recent) >= limit:
                    delay = max(delay, span - (now - recent[-limit]))
            if delay <= 0:
                self.calls.append(now)
                return
            self.sleep(delay)


def pause_after(error: Exception) -> int | None:
    """Seconds to wait before a refused call is made again; None if no limit was the reason."""
    message = str(error).lower()
    if "limit" not in message:
        return None
    return next((seconds for name, seconds in LIMIT_PAUSES.items() if name in message), OTHER_PAUSE)


def ask(transport, request: dict, limiter: RateLimiter) -> list[dict]:
    """The provider's responses to one request; none if it fails or is refused ``ATTEMPTS`` times."""
    for attempt in range(1, ATTEMPTS + 1):
        limiter.wait()
        try:
            return transport.fetch(request) or []
        except Exception as error:
            pause = pause_after(error)
            log.warning("attempt %d of %s failed: %s", attempt, request, error)
            if pause is None:
                return []
            if attempt < ATTEMPTS:
                limiter.sleep(pause)
    return []


def fetch(requests: DataFrame, transport, partitions: int = 8, limits: dict[str, int] | None = None, sleep=time.sleep) -> DataFrame:
    """Responses of the provider for every planned request.

    ``requests`` has ``kind, latitude, longitude, start_date, end_date``.
    ``partitions`` caps the number of concurrent callers; each gets
    ``1/partitions`` of every limit in ``limits`` (the provider's by default).
    """
    ship_package(requests.sparkSession)
    limits = dict(QUOTA_LIMITS if limits is None else limits)
    share = partitions

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        limiter = RateLimiter(limits, share, sleep=sleep)
        for batch in batches:
            out = []
            for request in batch[REQUEST_COLUMNS].to_dict("records"):
                out.extend(ask(transport, request, limiter))
            if out:
                yield pd.DataFrame(out, columns=RESPONSES_SCHEMA.names)

    spread = requests.select(*REQUEST_COLUMNS).repartition(partitions, "latitude", "longitude", "start_date")
    return spread.mapInPandas(run, RESPONSES_SCHEMA)


def land(responses: DataFrame, landing: str) -> DataFrame:
    """Add responses to ``landing`` and return all that lie there.

    Raises :class:`NoDataError` when there are none.
    """
    responses.write.mode("append").parquet(landing)
    landed = responses.sparkSession.read.schema(RESPONSES_SCHEMA).parquet(landing)
    if landed.limit(1).count() == 0:
        raise NoDataError("the provider returned no data for any planned request")
    return landed


def fetch_to_landing(
    requests: DataFrame, transport, landing: str, partitions: int = 8, limits: dict[str, int] | None = None, sleep=time.sleep
) -> DataFrame:
    """Fetch what ``landing`` does not answer yet, add the responses, and return all that lie there.

    Landing first means a repeated action or a retried downstream task never
    calls the provider again, and a repeated run asks for what is missing
    only. Raises :class:`NoDataError` when nothing came back.
    """
    spark = requests.sparkSession
    spark.createDataFrame([], RESPONSES_SCHEMA).write.mode("ignore").parquet(landing)
    landed = spark.read.schema(RESPONSES_SCHEMA).parquet(landing)
    return land(fetch(unanswered(requests, landed), transport, partitions, limits, sleep), landing)


def _asked(requests: DataFrame) -> tuple[DataFrame, Column]:
    """Requests by grid point and window, and whether a response lies in that window."""
    asked = requests.select(
        "kind", F.col("latitude").alias("request_latitude"), F.col("longitude").alias("request_longitude"),
        F.unix_date("start_date").cast("long").alias("first_day"), F.unix_date("end_date").cast("long").alias("last_day"),
    )
    start, end = F.col("first_day") * 86400, (F.col("last_day") + 1) * 86400
    return asked, F.when(F.col("kind") == "archive", (F.col("time") >= start) & (F.col("time_end") <= end)).otherwise(F.col("time") == start)


def unanswered(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Requests to which none of ``responses`` is an answer."""
    asked, inside = _asked(requests)
    answered = asked.join(responses.select(*POINT, "time", "time_end"), POINT).where(inside).select(*asked.columns)
    return asked.join(answered.distinct(), asked.columns, "left_anti").select(
        "kind", F.col("request_latitude").alias("latitude"), F.col("request_longitude").alias("longitude"),
        *[F.date_from_unix_date(F.col(d).cast("int")).alias(name) for d, name in (("first_day", "start_date"), ("last_day", "end_date"))],
    )


def replay(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Answers to ``requests`` from landed ``responses``, for reruns and tests without network access.

    An archive request gets the landed archive responses for its grid point
    whose days fall inside its window; a forecast request gets the landed
    forecast responses for its grid point that start on the window's first
    day, which is the run the provider served for that window. A response
    that landed twice answers a request once.
    """
    asked, inside = _asked(requests)
    answers = responses.join(asked, POINT).where(inside).dropDuplicates([*POINT, "first_day", "last_day", "response_id"])
    return answers.select(*RESPONSES_SCHEMA.names)
