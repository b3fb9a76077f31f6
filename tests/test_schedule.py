"""Start times of planned requests against a plan made one request at a time."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from gridcast.operators import schedule
from gridcast.plans import fetching
from gridcast.schema import QUOTA_LIMITS, REQUEST_COST


def one_by_one(prices: list[Decimal], limits: dict[str, int]) -> list[int]:
    """Minute of each request, each at the first minute that keeps all limits."""
    minute, starts, spent = 0, [], {}
    for price in prices:
        while any(spent.get((w, minute // n), 0) + price > limits[w] for w, n in schedule.WINDOWS.items()):
            minute += 1
        for w, n in schedule.WINDOWS.items():
            spent[w, minute // n] = spent.get((w, minute // n), 0) + price
        starts.append(minute)
    return starts


@pytest.mark.parametrize("seed", range(40))
def test_starts_equal_a_plan_made_one_by_one(seed):
    r = random.Random(seed)
    limits = dict(zip(QUOTA_LIMITS, sorted(r.randint(40, 900) for _ in range(3))))
    prices = {"archive": r.choice([31.3, 7.7, 1.0]), "forecast": r.choice([1.2, 0.5, 12.0])}
    counts = {kind: r.randint(0, 120) for kind in prices}
    plans = schedule.plan_kinds(counts, prices, limits)
    starts = [schedule.start_of(plans[kind], k) for kind, n in counts.items() for k in range(n)]
    assert starts == one_by_one([Decimal(str(prices[kind])) for kind, n in counts.items() for _ in range(n)], limits)


def test_no_window_of_the_schedule_is_over_its_limit(spark, sf001):
    rows = fetching.fetch_schedule(spark, sf001).collect()
    rows.sort(key=lambda r: (list(REQUEST_COST).index(r.kind), r.latitude, r.longitude, r.start_date, r.box_id))
    expected = one_by_one([Decimal(str(REQUEST_COST[r.kind])) for r in rows], QUOTA_LIMITS)
    midnight = dt.datetime(2025, 6, 18)
    assert len(rows) == fetching.history_requests(spark, sf001).count() + fetching.forecast_requests(spark, sf001).count()
    assert [(r.starts_at.replace(tzinfo=None) - midnight).total_seconds() / 60 for r in rows] == expected


def test_places_follow_the_order_across_ranges(spark):
    rows = schedule.numbered(spark.range(1000).selectExpr("id * 7919 % 1000 as k").repartition(7), "k").collect()
    assert sorted((r.place, r.k) for r in rows) == [(k, k) for k in range(1000)]
