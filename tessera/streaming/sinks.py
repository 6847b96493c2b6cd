"""Structured Streaming sinks for log events.

Both sinks append through Spark's file sink, whose commit log makes every
micro-batch exactly-once: a query stopped and restarted from its checkpoint
neither loses nor repeats a row.  Neither sink holds state or a watermark;
routing depends on the row alone, so late and out-of-order events are
stored like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

EVENT_COLUMNS = ["timestamp", "nanoseconds", "hostname", "priority", "message", "metadata"]
# Destination of events whose host or time is unknown.
DEFAULT_BUCKET = "default"


def file_stream(spark: SparkSession, folder: str, schema: StructType, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder`` (optionally only names matching ``file_glob``)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def host_day_bucket(host: str = "hostname", ts: str = "timestamp") -> Column:
    """``host + '_' + UTC date`` of the event, or the default bucket when either is missing."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int")).cast("string")
    return (F.when(F.col(host).isNull() | F.col(ts).isNull(), F.lit(DEFAULT_BUCKET))
            .otherwise(F.concat(F.col(host), F.lit("_"), day)))


def run_sink(writer, target: str, available_now: bool, timeout_s: float | None):
    """Start a file sink; with ``available_now``, wait until it has stored all that has arrived."""
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start(target)
    if available_now:
        query.awaitTermination(timeout_s)
    return query


def append_events(events: DataFrame, target: str, checkpoint: str, available_now: bool = True,
                  timeout_s: float | None = None):
    """Append every arriving event, unchanged, to the Parquet collection at ``target``."""
    writer = (events.select(*EVENT_COLUMNS).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return run_sink(writer, target, available_now, timeout_s)


def append_events_bucketed(events: DataFrame, target: str, checkpoint: str, bucket: Column | None = None,
                           available_now: bool = True, timeout_s: float | None = None):
    """Route each event to the destination named by ``bucket`` (host and day by default).

    Each bucket is its own folder ``bucket=<name>`` under ``target``.  Rows
    are shuffled by bucket first so each micro-batch writes one file per
    bucket instead of one per task and bucket.  The shuffle names its
    partition count, so adaptive execution does not merge small batches into
    a single task that would then write every bucket's file alone.
    """
    b = bucket if bucket is not None else host_day_bucket()
    parts = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    routed = events.select(b.alias("bucket"), *EVENT_COLUMNS).repartition(parts, "bucket")
    writer = (routed.writeStream.format("parquet")
              .partitionBy("bucket").option("checkpointLocation", checkpoint).outputMode("append"))
    return run_sink(writer, target, available_now, timeout_s)
