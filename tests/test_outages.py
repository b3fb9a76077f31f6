"""Outages in batch and as a stream, on failures at the edge of the quiet time."""

from __future__ import annotations

import datetime as dt

import pytest

from gridcast.operators import fetchlog
from gridcast.schema import FETCH_LOG_SCHEMA
from gridcast.streaming import outages

START = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
# Made-up attempts: seconds after the start, status.
ATTEMPTS = [(0, 500), (599, None), (600, 200), (1198, 500), (1799, 500), (2398, 500), (2398, 200), (2998, 500), (9000, 429), (9600, 200), (20000, 200)]
OUTAGES = [(0, 1198, 3, 4), (1799, 2398, 2, 3), (2998, 2998, 1, 1)]


def attempts(spark, rows):
    times = [(k, START + dt.timedelta(seconds=s), status) for k, (s, status) in enumerate(rows)]
    records = [(k, "archive", 1.0, 1.0, None, None, t, 1, status, None, None) for k, t, status in times]
    return spark.createDataFrame(records, FETCH_LOG_SCHEMA)


def seconds(rows):
    begin = START.replace(tzinfo=None)
    return sorted((int((r.started_at - begin).total_seconds()), int((r.ended_at - begin).total_seconds()), r.n_failed, r.n_calls) for r in rows)


def test_a_failure_after_the_quiet_time_starts_a_new_outage(spark):
    log = attempts(spark, ATTEMPTS)
    assert seconds(fetchlog.with_calls(fetchlog.outages(log), log).collect()) == OUTAGES


@pytest.mark.parametrize("parts", [1, 4])
def test_the_stream_reports_the_same_outages(spark, tmp_path, parts):
    log, reports, checkpoint = (str(tmp_path / name) for name in ("log", "reports", "checkpoint"))
    size = -(-len(ATTEMPTS) // parts)
    for k in range(parts):
        attempts(spark, ATTEMPTS[k * size : (k + 1) * size]).coalesce(1).write.mode("append").parquet(log)
    for _ in range(2):
        outages.stream_outages(spark, log, reports, checkpoint, max_files_per_trigger=1).awaitTermination()
    assert seconds(spark.read.parquet(reports).collect()) == OUTAGES
