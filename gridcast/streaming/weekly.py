"""Streaming weekly rollup: each Monday-to-Sunday week per location is emitted once it has closed.

The event time is the observation's date. The watermark trails the latest
date seen by ``delay``; a week closes when its end passes the watermark, is
then appended to weekly history, and rows of later batches for it are dropped.
The stream keeps one first landing per day and location, keyed on the week
window as well, so its state lives exactly as long as the week is open. All days
of a week leave the state in one batch, which rolls them up.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridcast.operators.cleaning import first_landing
from gridcast.operators.rollup import rollup_weeks
from gridcast.schema import DAILY_KEY, METRICS, OBSERVATIONS_SCHEMA

# Seven-day windows aligned on Mondays: epoch day 0 is a Thursday, so shift by four days.
WEEK_WINDOW = ("7 days", "7 days", "4 days")


# Late rows are dropped by the watermark that closed their week, not by that of the batch before it.
ONE_WATERMARK = "spark.sql.streaming.statefulOperator.allowMultiple"

# Rows of the input for each partition of the stream's state. Every micro-batch, however small, commits all of them.
ROWS_PER_STATE_PARTITION = 250_000


def state_partitions(rows: int) -> int:
    """How many partitions the state needs if all ``rows`` of the input arrive in the first micro-batch."""
    return max(1, math.ceil(rows / ROWS_PER_STATE_PARTITION))


def closed_days(observations: DataFrame, delay: str = "2 days") -> DataFrame:
    """The streaming plan: the first landing of every day and location, once its week has closed."""
    rows = observations.where(F.col("date").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    events = rows.withColumn("event_ts", F.col("date").cast("timestamp")).withWatermark("event_ts", delay)
    return first_landing(events, [F.window("event_ts", *WEEK_WINDOW).alias("w")])


def stream_weekly_rollup(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    delay: str = "2 days",
    first_monday=None,
    max_files_per_trigger: int | None = 1,
    partitions: int | None = None,
) -> StreamingQuery:
    """Start the weekly stream over landed observation files in ``source``.

    Each micro-batch's closed weeks are written to ``output/epoch=<id>``,
    replacing that folder if the batch is replayed after a restart, so every
    week is stored exactly once; the stateful aggregation emits a week only
    once. Weeks starting before ``first_monday`` (the partial head of the
    data) are skipped. ``partitions`` of the state are fixed at the first start
    (see :func:`state_partitions`); without it the session's number holds.
    """
    reader = spark.readStream.schema(OBSERVATIONS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    plan = closed_days(reader.parquet(source), delay)
    if first_monday is not None:
        plan = plan.where(F.col("date") >= F.lit(first_monday).cast("date"))

    def sink(df: DataFrame, epoch_id: int) -> None:
        rollup_weeks(df.select(*DAILY_KEY, *METRICS)).write.mode("overwrite").parquet(f"{output.rstrip('/')}/epoch={epoch_id}")

    # The query takes the session's settings when it starts.
    settings = {ONE_WATERMARK: "false"} | ({"spark.sql.shuffle.partitions": str(partitions)} if partitions else {})
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        return (
            plan.writeStream.outputMode("append")
            .foreachBatch(sink)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def read_weekly_output(spark: SparkSession, output: str) -> DataFrame:
    """The weeks written by :func:`stream_weekly_rollup`, without the epoch column."""
    from gridcast.schema import WEEKLY_SCHEMA
    from pyspark.sql import types as T

    schema = T.StructType([*WEEKLY_SCHEMA.fields, T.StructField("epoch", T.LongType())])
    return spark.read.schema(schema).parquet(output).drop("epoch")
