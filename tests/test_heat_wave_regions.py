"""Regional heat waves against a plain search of all pairs."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from gridcast.operators import places
from gridcast.operators.components import connected_components

START = dt.date(2024, 6, 1)


def made_up_waves(seed: int):
    """Waves on a grid of 0.35 degrees, the reach itself, of which those of one location never overlap."""
    r = random.Random(seed)
    waves = []
    for i in range(8):
        for j in range(8):
            day = r.randint(0, 25)
            while day < 90:
                n = r.randint(3, 8)
                waves.append((i * 0.35, -70 + j * 0.35, START + dt.timedelta(day), START + dt.timedelta(day + n - 1), n, r.random()))
                day += n + r.randint(20, 60)
    return waves


def plain_events(waves, reach=0.35):
    def touch(v, w):
        return abs(v[0] - w[0]) <= reach and abs(v[1] - w[1]) <= reach and v[2] <= w[3] and w[2] <= v[3]

    rest, events = set(waves), []
    while rest:
        event, todo = set(), [rest.pop()]
        while todo:
            event.add(wave := todo.pop())
            near = {w for w in rest if touch(wave, w)}
            rest -= near
            todo += near
        first = min((w[2], w[0], w[1]) for w in event)
        dates = Counter(w[2] + dt.timedelta(k) for w in event for k in range(w[4]))
        end = max(w[3] for w in event)
        events.append((*first, end, (end - first[0]).days + 1, len({w[:2] for w in event}), max(dates.values()), sum(w[4] for w in event), max(w[5] for w in event)))
    return sorted(events)


def test_events_equal_a_search_of_all_pairs(spark):
    schema = "latitude double, longitude double, start_date date, end_date date, n_days int, peak double"
    for seed in (1, 2):
        waves = made_up_waves(seed)
        expected = plain_events(waves)
        assert 1 < len(expected) < len(waves)
        assert sorted(map(tuple, places.heat_wave_regions(spark.createDataFrame(waves, schema)).collect())) == expected


def test_long_chains_and_hubs_have_one_root(spark):
    chain = [(k, k + 1) for k in range(100, 400)]
    hub = [(500, k) for k in range(501, 700)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame([*chain, *hub, (7, 7)], "a long, b long")).collect()}
    assert found == {k: 100 for k in range(101, 401)} | {k: 500 for k in range(501, 700)}
