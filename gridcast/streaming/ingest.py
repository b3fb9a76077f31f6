"""Streaming ingest of landed archive responses into daily history, exactly once per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridcast.schema import RESPONSES_SCHEMA
from gridcast.sources import responses as resp
from gridcast.sources.store import TableStore


def read_responses_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RESPONSES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def ingest_batch(store: TableStore, batch: DataFrame) -> None:
    """Decode one micro-batch of responses and append the days of keys not yet stored.

    Malformed responses go to the ``quarantine`` side table. Within the batch
    the earliest landing of a key wins (the lowest ``response_id`` on a tie);
    keys already stored are left as they are, so replays add nothing.
    """
    archive = batch.where(F.col("kind") == "archive")
    bad = resp.malformed_responses(archive)
    store.append_side_table("quarantine", bad, ["response_id"], time="fetched_at")
    rows = resp.earliest_per_key(resp.decode_responses(archive)).drop("fetched_at")
    store.append("daily_history", rows, on_conflict="ignore")


def stream_daily_ingest(
    spark: SparkSession,
    source: str,
    store: TableStore,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the ingest stream over ``source``; it stops once the files present are consumed."""
    store.create("daily_history")
    stream = read_responses_stream(spark, source, max_files_per_trigger)
    return (
        stream.writeStream.foreachBatch(lambda df, epoch_id: ingest_batch(store, df))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
