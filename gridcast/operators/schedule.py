"""The earliest start of every planned provider request within the provider's quotas.

Requests of one kind cost the same, so the start of a request follows from its place in the plan: after what
is left of the running minute, hour and day, every further day takes the same number of requests in the same
minutes. Only the places are counted in Spark; the pattern of a kind is four short rules.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left
from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.schema import QUOTA_LIMITS, REQUEST_COST

# Minutes of each quota's window.
WINDOWS = {"minute": 1, "hour": 60, "day": 1440}
PLAN_ORDER = ("latitude", "longitude", "start_date", "box_id")
# More than any plan holds; as a window's share it means no limit.
UNLIMITED = 1 << 60


@dataclass
class Stretch:
    """Requests ``first`` and up of a kind start from ``minute`` on, so many a minute, an hour and a day."""

    first: int
    minute: int
    per_minute: int
    per_hour: int = UNLIMITED
    per_day: int = UNLIMITED

    def start_of(self, place):
        """Minute in which the request at ``place``, an integer or a column, starts."""
        k = place - self.first
        if isinstance(place, Column):
            return F.lit(self.minute) + F.floor(k / self.per_day) * 1440 + F.floor(k % self.per_day / self.per_hour) * 60 + F.floor(
                k % self.per_day % self.per_hour / self.per_minute
            )
        return self.minute + k // self.per_day * 1440 + k % self.per_day // self.per_hour * 60 + k % self.per_day % self.per_hour // self.per_minute


def stretches(minute: int, spent: Mapping[str, Decimal], price: Decimal, limits: Mapping[str, int] = QUOTA_LIMITS) -> list[Stretch]:
    """When requests of one price start, if ``spent`` is used up of the windows around ``minute``."""
    whole = {w: int(limit // price) for w, limit in limits.items()}
    left = {w: int((limits[w] - spent[w]) // price) for w in limits}
    if not min(whole.values()):
        raise ValueError("one request costs more than a whole window's quota")
    per_hour = min(whole["hour"], 60 * whole["minute"])
    now = min(left.values())
    this_hour = min(left["hour"], left["day"], now + (59 - minute % 60) * whole["minute"])
    today = min(left["day"], this_hour + (23 - minute // 60 % 24) * per_hour)
    return [
        Stretch(0, minute, UNLIMITED),
        Stretch(now, minute + 1, whole["minute"]),
        Stretch(this_hour, (minute // 60 + 1) * 60, whole["minute"], per_hour),
        Stretch(today, (minute // 1440 + 1) * 1440, whole["minute"], per_hour, min(whole["day"], 24 * per_hour)),
    ]


def start_of(plan: list[Stretch], place: int) -> int:
    return next(s for s in reversed(plan) if s.first <= place).start_of(place)


def plan_kinds(counts: Mapping[str, int], prices: Mapping[str, float] = REQUEST_COST, limits: Mapping[str, int] = QUOTA_LIMITS) -> dict[str, list[Stretch]]:
    """The stretches of each kind, one kind after the other in the order of ``prices``."""
    minute, spent, plans = 0, dict.fromkeys(limits, Decimal(0)), {}
    for kind, cost in prices.items():
        price, n = Decimal(str(cost)), counts.get(kind, 0)
        plans[kind] = plan = stretches(minute, spent, price, limits)
        if not n:
            continue
        last = start_of(plan, n - 1)
        for window, minutes in WINDOWS.items():
            same = last // minutes == minute // minutes
            begun = bisect_left(range(n), last // minutes * minutes, key=lambda k: start_of(plan, k))
            spent[window] = (spent[window] if same else 0) + (n - begun) * price
        minute = last
    return plans


def numbered(df: DataFrame, *order: str) -> DataFrame:
    """``df`` with ``place``, each row's number from 0 in the given order.

    Rows are sorted in ranges, counted in each range, and moved by the counts of the ranges before; the only
    window without a key is over one row for each range.
    """
    in_range = F.monotonically_increasing_id()
    sorted_rows = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", in_range).checkpoint(eager=True)
    split = sorted_rows.withColumns({"_range": F.shiftright("_at", 33), "_in_range": F.col("_at").bitwiseAND((1 << 33) - 1)})
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = split.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    return split.join(F.broadcast(offsets), "_range").select(*df.columns, (F.col("_before") + F.col("_in_range")).alias("place"))


def fetch_schedule(requests: DataFrame, first_day: dt.date) -> DataFrame:
    """``requests`` with ``starts_at``, the earliest full minute from ``first_day`` (UTC) on that keeps every quota.

    Archive requests start before forecasts, then by location, first date and box.
    """
    kinds = list(REQUEST_COST)
    counts = {r.kind: r["count"] for r in requests.groupBy("kind").count().collect()}
    if unknown := set(counts) - set(kinds):
        raise ValueError(f"requests of unknown kinds: {sorted(map(str, unknown))}")
    ranked = numbered(requests.withColumn("_kind", F.array_position(F.array(*map(F.lit, kinds)), F.col("kind"))), "_kind", *PLAN_ORDER)
    minute, earlier = F.lit(None).cast("long"), 0
    for kind, plan in plan_kinds(counts).items():
        place = F.col("place") - earlier
        for stretch in plan:
            minute = F.when((F.col("kind") == kind) & (place >= stretch.first), stretch.start_of(place)).otherwise(minute)
        earlier += counts.get(kind, 0)
    midnight = int(dt.datetime(first_day.year, first_day.month, first_day.day, tzinfo=dt.timezone.utc).timestamp())
    return ranked.withColumn("starts_at", F.timestamp_seconds(midnight + minute * 60)).drop("place", "_kind")
