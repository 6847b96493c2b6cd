"""Grouped statistics used by several jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _utc(ts: str) -> Column:
    """The time whose fields, read in the session's zone, are the UTC fields of ``ts``."""
    return F.to_utc_timestamp(ts, F.current_timezone())


def yearly_stats(df: DataFrame, ts: str, value: str) -> DataFrame:
    """Count, sum and mean of ``value`` per UTC calendar year of ``ts``.

    Rows with a null time or value are skipped.
    """
    rows = df.where(F.col(ts).isNotNull() & F.col(value).isNotNull())
    agg = (rows.groupBy(F.year(_utc(ts)).alias("_id"))
           .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(value).cast("double")).alias("sum")))
    return agg.select(
        F.col("_id").cast("int").alias("_id"),
        F.col("n").cast("int").alias("count"),
        (F.col("sum") / F.col("n")).alias("avg"),
        F.col("sum"),
    )


def yearly_average(df: DataFrame, ts: str, value: str) -> DataFrame:
    """Mean of ``value`` per UTC year, the year written as four-digit text."""
    rows = df.where(F.col(ts).isNotNull() & F.col(value).isNotNull())
    return (rows.groupBy(F.date_format(_utc(ts), "yyyy").alias("_id"))
            .agg((F.sum(F.col(value).cast("double")) / F.count(F.lit(1))).alias("value")))


REFRESH_SCHEMA = T.StructType([
    T.StructField("_id", T.IntegerType()),
    T.StructField("count", T.IntegerType()),
    T.StructField("avg", T.DoubleType()),
    T.StructField("sum", T.DoubleType()),
    T.StructField("calculatedAt", T.ArrayType(T.TimestampType())),
    T.StructField("numCalculations", T.IntegerType()),
])


def refresh_yearly_stats(target: DataFrame, stats: DataFrame, run_at: datetime | Column) -> DataFrame:
    """Upsert freshly computed yearly figures into an existing result table.

    Every computed year gets the new count, sum and mean (a set), ``run_at``
    appended to ``calculatedAt`` (a push onto an empty list when new) and
    ``numCalculations`` raised by one (an increment from 0).  Target years that
    were not computed keep every field.
    """
    run = run_at if isinstance(run_at, Column) else F.lit(run_at).cast("timestamp")
    s = stats.select("_id", "count", "avg", "sum").withColumn("_new", F.lit(True))
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in REFRESH_SCHEMA.names])
    j = t.join(s, t["t__id"] == s["_id"], "full")
    hit = F.col("_new").isNotNull()
    return j.select(
        F.coalesce(F.col("_id"), F.col("t__id")).alias("_id"),
        F.when(hit, F.col("count")).otherwise(F.col("t_count")).alias("count"),
        F.when(hit, F.col("avg")).otherwise(F.col("t_avg")).alias("avg"),
        F.when(hit, F.col("sum")).otherwise(F.col("t_sum")).alias("sum"),
        F.when(hit, F.concat(F.coalesce(F.col("t_calculatedAt"), F.array().cast("array<timestamp>")),
                             F.array(run)))
         .otherwise(F.col("t_calculatedAt")).alias("calculatedAt"),
        F.when(hit, F.coalesce(F.col("t_numCalculations"), F.lit(0)) + 1)
         .otherwise(F.col("t_numCalculations")).cast("int").alias("numCalculations"),
    )
