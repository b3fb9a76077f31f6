"""Provider outages reported from the fetch log as it grows, each once it is over."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridcast.operators import fetchlog
from gridcast.schema import FETCH_LOG_SCHEMA
from gridcast.streaming.overdue import SAME_TIME, read_stream


def stream_outages(
    spark: SparkSession, log: str, reports: str, checkpoint: str, quiet: str = "10 minutes", max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Write finished outages under ``reports``; stops once the files present are read.

    An outage is over when the log has passed its end by ``quiet``. The calls made meanwhile have landed by
    then and are counted in the log itself. A batch that runs again overwrites its own reports.
    """
    attempts = read_stream(spark, FETCH_LOG_SCHEMA, log, max_files_per_trigger).withWatermark("requested_at", SAME_TIME)

    def report(finished: DataFrame, batch: int) -> None:
        calls = spark.read.schema(FETCH_LOG_SCHEMA).parquet(log)
        fetchlog.with_calls(finished, calls).write.mode("overwrite").parquet(f"{reports}/batch={batch}")

    return (
        fetchlog.outages(attempts, quiet).writeStream.foreachBatch(report).option("checkpointLocation", checkpoint)
        .outputMode("append").trigger(availableNow=True).start()
    )
