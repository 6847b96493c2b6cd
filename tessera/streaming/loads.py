"""Load a stream of keyed rows into a collection, each key once, with columns of a reference table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from .sinks import run_sink

LOADED, QUARANTINED = "loaded", "quarantined"


def load_known(rows: DataFrame, key: str, reference: DataFrame, by: str, target: str, checkpoint: str,
               available_now: bool = True, timeout_s: float | None = None):
    """Append each key of the stream ``rows`` once: with the columns of ``reference``, or to the quarantine.

    ``reference`` holds the column ``by``, which names a row there, and the
    columns to add.  Rows whose ``by`` it lacks are quarantined.  Keys are
    remembered for good, without a watermark, so a copy may arrive at any time
    and no late row is dropped.  The memory holds keys alone; for many of them,
    let the session use the RocksDB state store.  Both collections are folders
    of one sink, whose commit log writes each batch exactly once.
    """
    known = reference.where(F.col(by).isNotNull()).dropDuplicates([by]).withColumn("place", F.lit(LOADED))
    routed = rows.dropDuplicates([key]).join(known, by, "left").withColumn("place", F.coalesce("place", F.lit(QUARANTINED)))
    writer = routed.writeStream.format("parquet").partitionBy("place").option("checkpointLocation", checkpoint).outputMode("append")
    return run_sink(writer, target, available_now, timeout_s)


def read_loaded(spark: SparkSession, target: str, schema: StructType, place: str = LOADED) -> DataFrame:
    """The rows of ``target`` that were loaded, or those in quarantine."""
    stored = spark.read.schema(StructType([*schema.fields, StructField("place", StringType())])).parquet(target)
    return stored.where(F.col("place") == place).drop("place")
