"""Streaming jobs over the lookup request log: answers as requests arrive, and hourly request rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridcast.functions import selectors
from gridcast.operators import lookup
from gridcast.schema import LOOKUP_REQUESTS_SCHEMA
from gridcast.sources.store import TableStore

ANSWERS = "daily_answers"
COUNTED = "counted_requests"


def read_requests_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LOOKUP_REQUESTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def answer_batch(store: TableStore, batch: DataFrame, history: DataFrame, forecast: DataFrame, cutoff: Column) -> None:
    """Answer the daily requests of one micro-batch not answered before, and append the answers."""
    fresh = batch.where(F.col("kind") == "daily")
    if store.exists(ANSWERS):
        fresh = fresh.join(store.read_side_table(ANSWERS).select("request_id"), ["request_id"], "left_anti")
    answers = lookup.daily_lookup(fresh, history, forecast, cutoff)
    # The answered ones are out already: no stored row can repeat these.
    store.append_side_table(ANSWERS, answers, ["request_id"], among=F.lit(False))


def stream_daily_lookup(
    spark: SparkSession,
    source: str,
    store: TableStore,
    checkpoint: str,
    history: DataFrame,
    forecast: DataFrame,
    cutoff: Column,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the lookup stream: every new daily request is answered once against static tables."""
    stream = read_requests_stream(spark, source, max_files_per_trigger)
    return (
        stream.writeStream.foreachBatch(lambda df, epoch_id: answer_batch(store, df, history, forecast, cutoff))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def invalid_request(kind: Column, selector: Column, latitude: Column, longitude: Column, metrics: Column) -> Column:
    """True when a request cannot be answered: an unparsable selector or a missing point or metric list."""
    form = F.when(kind == "daily", selectors.parse_date_selector(selector)["form"]).otherwise(
        selectors.parse_week_selector(selector)["form"]
    )
    return (form == selectors.INVALID) | latitude.isNull() | longitude.isNull() | metrics.isNull()


def count_batch(store: TableStore, batch: DataFrame) -> None:
    """Record each request id seen for the first time with its hour, kind and validity."""
    tagged = lookup.distinct_requests(batch).select(
        "request_id",
        F.date_trunc("hour", F.col("received_at")).alias("hour_start"),
        "kind",
        invalid_request(F.col("kind"), F.col("selector"), F.col("latitude"), F.col("longitude"), F.col("metrics")).alias(
            "invalid"
        ),
    )
    store.append_side_table(COUNTED, tagged, ["request_id"], time="hour_start")


def hourly_rates(counted: DataFrame) -> DataFrame:
    """Requests and invalid requests per UTC hour and kind."""
    return counted.groupBy("hour_start", "kind").agg(
        F.count(F.lit(1)).alias("n_requests"), F.count(F.when(F.col("invalid"), 1)).alias("n_invalid")
    )


def stream_request_counts(
    spark: SparkSession, source: str, store: TableStore, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Start the request-rate stream; late rows count in the hour of their own ``received_at``.

    Request ids are kept in a keyed table rather than in streaming state, so
    the set of seen ids can grow with the log without filling executor memory.
    """
    stream = read_requests_stream(spark, source, max_files_per_trigger)
    return (
        stream.writeStream.foreachBatch(lambda df, epoch_id: count_batch(store, df))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
