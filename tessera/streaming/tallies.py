"""Counts that a stream keeps up to date in a collection.

Every micro-batch is counted on its own and added to the stored totals.  The
totals are kept by UTC day.  A batch writes new totals for the days it touches
into its own folder, in one Spark job, and readers take the newest committed
folder of each day.  So the cost of a batch depends on the days it touches, not
on the age of the collection, and late events change their own hour.

A batch that runs again after a failure starts from the totals before it and
replaces its own folder, so nothing is counted twice.  Older folders stay on
disk; deleting those of days that have newer ones is the operator's choice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..store import committed_folders

ERROR_PRIORITIES = ("ERROR", "FATAL")
SCHEMA = "hostname string, hour timestamp, events bigint, errors bigint"


def count_events(events: DataFrame) -> DataFrame:
    """Events and errors per host and UTC hour, with the hour's day."""
    seconds = F.floor(F.unix_seconds("timestamp") / 3600) * 3600
    return (events.groupBy("hostname", F.timestamp_seconds(seconds).alias("hour"))
            .agg(F.count("*").alias("events"), F.count_if(F.col("priority").isin(*ERROR_PRIORITIES)).alias("errors"))
            .withColumn("day", F.coalesce(F.date_from_unix_date(F.floor(F.unix_seconds("hour") / 86400).cast("int")).cast("string"), F.lit("none"))))


def read_totals(spark: SparkSession, target: str, before: int | None = None) -> DataFrame:
    """The stored totals with their day; ``before`` leaves out what that batch and later ones wrote."""
    schema = f"{SCHEMA}, day string, batch bigint"
    folders = [f for f in committed_folders(spark, target, "batch=") if before is None or int(f.rpartition("=")[2]) < before]
    if not folders:
        return spark.createDataFrame([], schema).drop("batch")
    stored = spark.read.schema(schema).option("basePath", target).parquet(*folders)
    newest = stored.groupBy("day").agg(F.max("batch").alias("batch"))
    return stored.join(newest, ["day", "batch"], "left_semi").drop("batch")


def add_batch(events: DataFrame, batch_id: int, target: str) -> None:
    """Add the counts of one micro-batch to the totals; running it again changes nothing."""
    counted = count_events(events).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        touched = read_totals(events.sparkSession, target, before=batch_id).join(counted.select("day").distinct(), "day", "left_semi")
        totals = (counted.unionByName(touched).groupBy("day", "hostname", "hour")
                  .agg(F.sum("events").alias("events"), F.sum("errors").alias("errors")))
        totals.write.mode("overwrite").partitionBy("day").parquet(f"{target.rstrip('/')}/batch={batch_id}")
    finally:
        counted.unpersist()


def tally_events(events: DataFrame, target: str, checkpoint: str, available_now: bool = True, timeout_s: float | None = None):
    """Keep hourly event and error counts per host in the collection at ``target`` while events arrive."""
    writer = (events.select("timestamp", "hostname", "priority").writeStream
              .foreachBatch(lambda batch, batch_id: add_batch(batch, batch_id, target)).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination(timeout_s)
    return query
