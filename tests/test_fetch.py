"""The provider connector: per-task rate limits and replayed fetches."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from gridcast.plans import fetching
from gridcast.sources import fetch, landed
from gridcast.sources.fetch import RateLimiter


class FakeClock:
    def __init__(self):
        self.now = 0.0
        self.slept = []

    def clock(self):
        return self.now

    def sleep(self, seconds):
        self.slept.append(seconds)
        self.now += seconds


def test_limiter_keeps_each_window_under_its_share():
    fake = FakeClock()
    limiter = RateLimiter({"minute": 4, "hour": 6}, share=2, clock=fake.clock, sleep=fake.sleep)
    times = []
    for _ in range(4):
        limiter.wait()
        times.append(fake.now)
        fake.now += 1.0
    # two calls per minute for this task, three per hour
    assert times[:2] == [0.0, 1.0]
    assert times[2] >= 60.0
    assert times[3] >= 3600.0


def test_replayed_fetch_lands_every_planned_response(spark, sf001):
    responses = fetching.fetch_provider_data(spark, sf001)
    kinds = {r.kind: r.n for r in responses.groupBy("kind").agg(F.count("*").alias("n")).collect()}
    assert kinds.get("archive", 0) > 0 and kinds.get("forecast", 0) > 0
    assert responses.select("response_id").distinct().count() == responses.count()
    landed = spark.read.parquet(os.path.join(sf001, "provider_responses.parquet"))
    assert responses.join(landed.select("response_id").distinct(), ["response_id"], "left_anti").count() == 0


def test_replay_is_a_join_by_point_and_window(spark, sf001):
    responses = landed.responses(spark, sf001)
    some = responses.where("kind = 'archive'").orderBy("response_id").first()
    day = f"date_from_unix_date({some.time} div 86400)"
    last = f"date_from_unix_date({some.time_end} div 86400)"
    point = f"'archive' AS kind, {some.request_latitude}D AS latitude, {some.request_longitude}D AS longitude"
    ask = lambda start, end: spark.sql(f"SELECT {point}, {start} AS start_date, {end} AS end_date")
    answers = fetch.replay(ask(day, last), responses.unionAll(responses))
    assert [r.response_id for r in answers.collect()].count(some.response_id) == 1
    assert "Python" not in (plan := answers._jdf.queryExecution().toString()) and "InPandas" not in plan
    late = fetch.replay(ask(f"date_add({day}, 1)", last), responses)
    assert late.where(F.col("response_id") == some.response_id).count() == 0


class Provider:
    """A made-up provider: refuses one point once, fails at another while ``down`` exists, and notes every call."""

    def __init__(self, folder):
        self.folder = str(folder)

    def fetch(self, request):
        latitude, start = request["latitude"], request["start_date"]
        with open(os.path.join(self.folder, f"calls-{os.getpid()}"), "a") as f:
            f.write(f"{latitude}\n")
        refused = os.path.join(self.folder, "refused")
        if latitude == 3.0 and not os.path.exists(refused):
            open(refused, "w").close()
            raise RuntimeError("Minutely API request limit exceeded. Please try again in one minute.")
        if latitude == 5.0 and os.path.exists(os.path.join(self.folder, "down")):
            raise RuntimeError("Internal Server Error")
        day = int(dt.datetime.combine(start, dt.time(), dt.timezone.utc).timestamp())
        return [{
            "response_id": int(latitude), "kind": "archive", "request_latitude": latitude, "request_longitude": 0.0, "latitude": latitude,
            "longitude": 0.0, "elevation": 0.0, "time": day, "time_end": day + 86400, "interval": 86400, "variables": [[1.0]] * 12,
            "fetched_at": dt.datetime(2024, 1, 5),
        }]

    def calls(self):
        return Counter(float(x) for name in os.listdir(self.folder) if name.startswith("calls") for x in open(os.path.join(self.folder, name)))


def test_refused_and_failed_requests_are_asked_again_and_answered_ones_are_not(spark, tmp_path):
    provider, landing, pauses = Provider(tmp_path), str(tmp_path / "landing"), str(tmp_path / "pauses")
    (tmp_path / "down").touch()
    planned = spark.createDataFrame(
        [("archive", float(k), 0.0, dt.date(2024, 1, 1), dt.date(2024, 1, 1)) for k in range(8)],
        "kind string, latitude double, longitude double, start_date date, end_date date",
    )

    def note(seconds):
        with open(pauses, "a") as f:
            f.write(f"{seconds}\n")

    first = fetch.fetch_to_landing(planned, provider, landing, partitions=2, sleep=note)
    assert sorted(r.response_id for r in first.collect()) == [0, 1, 2, 3, 4, 6, 7]
    assert provider.calls() == Counter({k: 2 if k == 3 else 1 for k in range(8)})
    assert open(pauses).read().split() == ["61"]
    (tmp_path / "down").rename(tmp_path / "up")
    second = fetch.fetch_to_landing(planned, provider, landing, partitions=2, sleep=note)
    assert sorted(r.response_id for r in second.collect()) == list(range(8))
    assert provider.calls() == Counter({k: 2 if k in (3, 5) else 1 for k in range(8)})
