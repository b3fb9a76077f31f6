"""Laws between operators, the CSV reader, bootstrap refusal and a restarted weekly stream."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridcast.functions import selectors
from gridcast.operators import rollup, series
from gridcast.plans.history import clean_history, weekly_history
from gridcast.schema import LOCATION, METRICS, OBSERVATIONS_SCHEMA
from gridcast.session import new_work_dir
from gridcast.sources import landed
from gridcast.streaming import weekly


def test_weekly_sums_equal_daily_sums(spark, sf001):
    h = clean_history(spark, sf001)
    main, _, _ = rollup.split_complete_weeks(h)
    daily = main.groupBy(*LOCATION).agg(F.sum(F.coalesce("precipitation_sum", F.lit(0.0))).alias("d"))
    weekly_sums = rollup.rollup_weeks(main).groupBy(*LOCATION).agg(F.sum("precipitation_sum").alias("w"))
    bad = daily.join(weekly_sums, list(LOCATION)).where(F.abs(F.col("d") - F.col("w")) > 1e-6)
    assert bad.count() == 0


def test_undifference_inverts_differences(spark, sf001):
    w = weekly_history(spark, sf001)
    d = series.differences_with_levels(w)
    starts = d.groupBy(*LOCATION).agg(
        F.min_by(F.struct(*[F.col(f"prev_{m}").alias(m) for m in METRICS]), F.col("_monday")).alias("_s")
    ).select(*LOCATION, *[F.col(f"_s.{m}").alias(m) for m in METRICS])
    rebuilt = series.undifference(d.select("year", "week", *LOCATION, *METRICS), starts)
    # Where a NULL removed rows, later levels restart from a different base; compare the
    # locations whose series has no gap in its differences.
    counts_w = w.groupBy(*LOCATION).count().withColumnRenamed("count", "nw")
    counts_d = d.groupBy(*LOCATION).count().withColumnRenamed("count", "nd")
    whole = counts_w.join(counts_d, list(LOCATION)).where(F.col("nw") == F.col("nd") + 1).select(*LOCATION)
    joined = rebuilt.join(whole, list(LOCATION), "left_semi").alias("r").join(
        w.alias("w"), ["year", "week", *LOCATION]
    )
    diff = joined.where(F.abs(F.col("r.temperature_2m_mean") - F.col("w.temperature_2m_mean")) > 1e-6)
    assert diff.count() == 0


def test_daily_csv_is_read_by_name(spark, tmp_path):
    path = tmp_path / "history.csv"
    cols = ["longitude", "date", *reversed(METRICS), "latitude"]
    values = {"longitude": "5.0", "date": "2024-01-02", "latitude": "47.0"}
    values.update({m: str(float(i)) for i, m in enumerate(METRICS)})
    path.write_text(",".join(cols) + "\n" + ",".join(values[c] for c in cols) + "\n")
    row = landed.read_daily_csv(spark, str(path)).first()
    assert row.date == dt.date(2024, 1, 2) and row.latitude == 47.0 and row.longitude == 5.0
    assert [row[m] for m in METRICS] == [float(i) for i in range(len(METRICS))]


def _write_landing_file(spark, rows, folder, index):
    df = spark.createDataFrame(rows, OBSERVATIONS_SCHEMA)
    staged = os.path.join(folder, f"_part-{index}")
    df.coalesce(1).write.parquet(staged)
    for name in os.listdir(staged):
        if name.endswith(".parquet"):
            target = os.path.join(folder, f"hour-{index:04d}.parquet")
            os.rename(os.path.join(staged, name), target)
            os.utime(target, (1_000_000_000 + index, 1_000_000_000 + index))


def _made_up_days(start, n, value, landed_at):
    return [
        (start + dt.timedelta(days=i), 1.0, 2.0, *([value + i] * len(METRICS)), landed_at, "refresh/archive.csv")
        for i in range(n)
    ]


def test_weekly_stream_survives_a_restart(spark):
    work = new_work_dir(spark, "test-weekly-stream")
    landing, out, ck = (os.path.join(work, x) for x in ("landing", "out", "ck"))
    os.makedirs(landing)
    monday = dt.date(2024, 1, 1)
    batches = [
        _made_up_days(monday, 10, 1.0, dt.datetime(2024, 1, 12)),
        _made_up_days(monday + dt.timedelta(days=10), 10, 11.0, dt.datetime(2024, 1, 22)),
        _made_up_days(monday + dt.timedelta(days=20), 15, 21.0, dt.datetime(2024, 2, 6)),
    ]
    _write_landing_file(spark, batches[0], landing, 0)
    _write_landing_file(spark, batches[1], landing, 1)
    weekly.stream_weekly_rollup(spark, os.path.join(landing, "hour-*.parquet"), out, ck, first_monday=monday).awaitTermination()
    first = weekly.read_weekly_output(spark, out).count()
    _write_landing_file(spark, batches[2], landing, 2)
    # a replayed copy of the first batch arrives late and must change nothing
    _write_landing_file(spark, batches[0], landing, 3)
    weekly.stream_weekly_rollup(spark, os.path.join(landing, "hour-*.parquet"), out, ck, first_monday=monday).awaitTermination()
    result = weekly.read_weekly_output(spark, out)
    weeks_out = sorted((r.year, r.week, r.precipitation_sum) for r in result.collect())
    assert first == 2
    assert [w[:2] for w in weeks_out] == [(2024, 1), (2024, 2), (2024, 3), (2024, 4)]
    assert weeks_out[0][2] == sum(1.0 + i for i in range(7))


_DATE = re.compile(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$")


def _py_date(text):
    if not _DATE.match(text):
        return None
    y, m, d = (int(p) for p in text.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def _py_parse(text):
    s = text.strip(" ")
    if ":" in s:
        a, b = s.split(":", 1)
        a, b = _py_date(a.strip(" ")), _py_date(b.strip(" "))
        return ("range", None, a, b) if a and b else ("invalid", None, None, None)
    if "," in s:
        parts = [_py_date(p.strip(" ")) for p in s.split(",")]
        return ("list", sorted(set(parts)), None, None) if all(parts) else ("invalid", None, None, None)
    d = _py_date(s)
    return ("single", [d], None, None) if d else ("invalid", None, None, None)


_piece = st.one_of(
    st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2030, 12, 31)).map(lambda d: f"{d.year}-{d.month}-{d.day:02d}"),
    st.sampled_from(["2023-02-30", "2023-13-01", "latest", "", " 2024-01-05 ", "2024-1-5", "24-01-05"]),
)
_selector = st.one_of(
    _piece,
    st.lists(_piece, min_size=2, max_size=5).map(", ".join),
    st.tuples(_piece, _piece).map(lambda t: f"{t[0]} : {t[1]}"),
)


@settings(max_examples=1, deadline=None)
@given(st.lists(_selector, min_size=60, max_size=60))
def test_date_selector_grammar_matches_a_plain_parser(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = {r.i: r.p for r in selectors.with_date_selector(df, "s", "p").collect()}
    for i, t in enumerate(texts):
        p = got[i]
        assert (p.form, p.items, p.start, p.end) == _py_parse(t), t
