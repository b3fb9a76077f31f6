"""The weekly stream on a few rows built in the test."""

from __future__ import annotations

import datetime as dt

from gridcast.schema import METRICS, OBSERVATIONS_SCHEMA
from gridcast.streaming import weekly


def test_state_has_as_many_partitions_as_asked_for(spark, tmp_path):
    monday = dt.date(2024, 3, 4)
    days = [monday + dt.timedelta(days=k) for k in range(14)]
    rows = [
        {"date": d, "latitude": 47.0, "longitude": 5.0, **dict.fromkeys(METRICS, 1.0),
         "ingested_at": dt.datetime(2024, 3, 20), "source_file": "made up"}
        for d in days
    ]
    data = [tuple(r[c] for c in OBSERVATIONS_SCHEMA.names) for r in rows]
    source, output = str(tmp_path / "landed"), str(tmp_path / "weeks")
    spark.createDataFrame(data, OBSERVATIONS_SCHEMA).coalesce(1).write.parquet(source)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    query = weekly.stream_weekly_rollup(spark, source, output, str(tmp_path / "checkpoint"), partitions=weekly.state_partitions(len(rows)))
    query.awaitTermination()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert {p["stateOperators"][0]["numShufflePartitions"] for p in query.recentProgress if p["stateOperators"]} == {1}
    assert [(r.year, r.week) for r in weekly.read_weekly_output(spark, output).collect()] == [(2024, 10)]
    assert weekly.state_partitions(1_000_000) == 4
