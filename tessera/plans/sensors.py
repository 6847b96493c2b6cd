"""Sensor jobs over ``devices`` and ``device_logs``.

The gateway device holds a large share of all log rows; every aggregation
keyed by device is therefore partially aggregated before its shuffle, and
global orders range-partition on composite keys so a hot device is spread
over several partitions.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.ids import (document_ref, normalize_object_id, object_id_seconds, object_id_time,
                             tagged_object_id)
from ..operators.documents import collection_view, group_lists
from ..operators.ordering import first_n, key_range, key_range_buckets, split_points
from ..sinks.collections import write_unique
from ..sources.tables import read_table
from ..session import dataset_key
from ..store import Store

LOG_COLUMNS = ["_id", "d_id", "v", "timestamp", "loc"]
# Bounds of the key-range job: a half-open range of object ids.
RANGE_LO = "65a000000000000000000000"
RANGE_HI = "65c000000000000000000000"
# Rows per bucket of the key profile, and ranges of the split-point job.
BUCKET_ROWS = 100_000
SPLIT_RANGES = 100
# A late reading lies more than this many seconds before its id's creation second.
LATE_AFTER_SECONDS = 60
# Bounds of the comparison filter.
COMPARE_V_LO, COMPARE_V_HI = 100, 900
COMPARE_SINCE = datetime(2024, 2, 1, tzinfo=timezone.utc)


def logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "device_logs").select(*LOG_COLUMNS)


def devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "devices")


def group_key() -> F.Column:
    """``owner + ' ' + type``; a null part gives a null key."""
    return F.concat(F.col("owner"), F.lit(" "), F.col("type"))


def log_counts(log_rows: DataFrame) -> DataFrame:
    return log_rows.groupBy("d_id").agg(F.count(F.lit(1)).alias("count"))


def device_owner_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_lists(devices(spark, data_dir), group_key(), "_id", "_id", "devices")


def device_log_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_counts(logs(spark, data_dir))


def device_log_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device groups written first, then each device's log count added to its group's ``logs_count``.

    Logs naming an unknown device become stray groups with a null key that
    list only that device id.
    """
    store = Store.for_dataset(spark, data_dir)
    dev = devices(spark, data_dir)
    groups = (group_lists(dev, group_key(), "_id", "_id", "devices")
              .withColumn("logs_count", F.lit(0).cast("bigint")))
    stored = store.replace("device_groups", groups)
    counts = log_counts(logs(spark, data_dir))
    member_counts = (dev.select(group_key().alias("key"), F.col("_id").alias("d_id"))
                     .join(counts, "d_id")
                     .groupBy("key").agg(F.sum("count").alias("add")))
    updated = (stored.join(member_counts, stored["_id"].eqNullSafe(member_counts["key"]), "left")
               .select("_id", "devices",
                       (F.col("logs_count") + F.coalesce(F.col("add"), F.lit(0))).cast("bigint")
                       .alias("logs_count")))
    strays = (counts.join(dev.select(F.col("_id").alias("d_id")), "d_id", "left_anti")
              .select(F.lit(None).cast("string").alias("_id"), F.array("d_id").alias("devices"),
                      F.col("count").alias("logs_count")))
    return store.replace("device_groups", updated.unionByName(strays))


def device_type_owner_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (device type, family name) pair: the unconditioned product of two distinct lists."""
    types = devices(spark, data_dir).select("type").where(F.col("type").isNotNull()).distinct()
    lasts = (read_table(spark, data_dir, "people").select("last")
             .where(F.col("last").isNotNull()).distinct())
    return types.crossJoin(lasts)


def late_device_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings stamped more than a minute before the creation second in their object id."""
    lg = logs(spark, data_dir).select("_id", "d_id", "timestamp")
    secs = object_id_seconds("_id")
    lag_us = secs * F.lit(1_000_000) - F.unix_micros("timestamp")
    out = lg.select("_id", "d_id", "timestamp", secs.alias("id_seconds"), lag_us.alias("_lag"))
    return (out.where(F.col("_lag") > LATE_AFTER_SECONDS * 1_000_000)
            .select("_id", "d_id", "timestamp", "id_seconds",
                    F.floor(F.col("_lag") / F.lit(1_000_000)).cast("bigint").alias("lag_seconds")))


def device_log_id_times(spark: SparkSession, data_dir: str) -> DataFrame:
    ids = logs(spark, data_dir).select("_id").distinct()
    return ids.select("_id", object_id_seconds("_id").alias("seconds"), object_id_time("_id").alias("created"))


def normalize_device_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs(spark, data_dir).select(
        normalize_object_id("_id").alias("oid"), tagged_object_id("_id").alias("tagged"),
        normalize_object_id("d_id").alias("device"))


def device_log_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs(spark, data_dir).select("_id", document_ref("devices", "d_id").alias("device"))


def filter_logs_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    v, ts = F.col("v"), F.col("timestamp")
    return logs(spark, data_dir).where(
        (v >= COMPARE_V_LO) & (v < COMPARE_V_HI) & (ts >= F.lit(COMPARE_SINCE)))


def busiest_device(log_rows: DataFrame) -> F.Column:
    """Scalar subquery: the d_id with the most rows (ties: smallest)."""
    top = (log_counts(log_rows).orderBy(F.col("count").desc(), F.col("d_id")).limit(1).select("d_id"))
    return top.scalar()


def filter_logs_or_mod(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(v % 10 == 0) OR (d_id != busiest device AND v > 1000)``, null v failing both."""
    lg = logs(spark, data_dir)
    v = F.col("v")
    cond = (v.isNotNull() & (v % 10 == 0)) | (~F.col("d_id").eqNullSafe(busiest_device(lg)) & (v > 1000))
    return lg.where(cond)


def filtered_view_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """A SQL count over a log view whose standing filter ``v >= 0`` is ANDed with the query's own."""
    view = f"device_log_view_{dataset_key(data_dir)}"
    collection_view(spark, view, logs(spark, data_dir), ["_id", "d_id", "v"], F.col("v") >= 0)
    return spark.sql(f"SELECT count(*) AS n FROM {view} WHERE v > 500")


def sort_logs_by_device_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs(spark, data_dir).orderBy(
        F.col("d_id"), F.col("timestamp").asc_nulls_first(), F.col("_id"))


def top_logs_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    lg = logs(spark, data_dir).where(F.col("v").isNotNull()).select("_id", "d_id", "v")
    top = first_n(lg, 10, [F.col("v").desc(), F.col("_id")], rank_col="rank")
    return top.select(F.col("rank").cast("int").alias("rank"), "_id", "d_id", "v")


def device_logs_key_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return key_range(logs(spark, data_dir), "_id", RANGE_LO, RANGE_HI)


def device_log_key_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return key_range_buckets(logs(spark, data_dir).where(F.col("v") >= 0), "_id", BUCKET_ROWS)


def device_log_split_points_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_points(logs(spark, data_dir), "_id", SPLIT_RANGES)


def device_logs_unique_write(spark: SparkSession, data_dir: str, on_duplicate: str = "drop") -> DataFrame:
    """Write the logs under a unique key ``_id``: duplicates dropped (or the job fails), files in key order."""
    store = Store.for_dataset(spark, data_dir)
    written = write_unique(store, "device_logs_unique", logs(spark, data_dir), "_id", on_duplicate)
    return written.orderBy("_id")


def copy_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the log collection: start an empty target and append every scanned row."""
    store = Store.for_dataset(spark, data_dir)
    src = logs(spark, data_dir)
    store.create_empty("device_logs_copy", src.schema)
    return store.append("device_logs_copy", src)


LOGS_SQL = "SELECT _id, d_id, v, timestamp, loc FROM device_logs"

DEVICE_OWNER_GROUPS_SQL = """
SELECT owner || ' ' || type AS _id, list_sort(list(_id)) AS devices FROM devices GROUP BY 1
"""
DEVICE_LOG_COUNTS_SQL = "SELECT d_id, count(*) AS count FROM device_logs GROUP BY d_id"
DEVICE_LOG_ROLLUP_SQL = """
WITH c AS (SELECT d_id, count(*) AS n FROM device_logs GROUP BY d_id),
g AS (SELECT owner || ' ' || type AS k, d._id AS dev, c.n FROM devices d LEFT JOIN c ON c.d_id = d._id)
SELECT k AS _id, list_sort(list(dev)) AS devices, CAST(coalesce(sum(n), 0) AS BIGINT) AS logs_count
FROM g GROUP BY k
UNION ALL
SELECT NULL, [d_id], n FROM c WHERE NOT EXISTS (SELECT 1 FROM devices d WHERE d._id = c.d_id)
"""
DEVICE_TYPE_OWNER_GRID_SQL = """
SELECT t.type, l.last FROM (SELECT DISTINCT type FROM devices WHERE type IS NOT NULL) t,
(SELECT DISTINCT last FROM people WHERE last IS NOT NULL) l
"""
_SECS = "CASE WHEN regexp_matches(_id, '^[0-9a-fA-F]{24}$') THEN CAST(('0x' || substr(_id, 1, 8)) AS BIGINT) END"
LATE_DEVICE_LOGS_SQL = f"""
SELECT _id, d_id, timestamp, secs AS id_seconds, CAST(floor((secs * 1000000 - epoch_us(timestamp)) / 1000000) AS BIGINT) AS lag_seconds
FROM (SELECT *, {_SECS} AS secs FROM device_logs)
WHERE timestamp IS NOT NULL AND secs IS NOT NULL AND secs * 1000000 - epoch_us(timestamp) > 60000000
"""
DEVICE_LOG_ID_TIMES_SQL = f"""
SELECT _id, {_SECS} AS seconds, to_timestamp({_SECS}) AS created FROM (SELECT DISTINCT _id FROM device_logs)
"""
_NORM = "CASE WHEN regexp_matches({c}, '^[0-9a-fA-F]{{24}}$') THEN lower({c}) END"
NORMALIZE_DEVICE_IDS_SQL = f"""
SELECT {_NORM.format(c='_id')} AS oid,
  CASE WHEN {_NORM.format(c='_id')} IS NOT NULL THEN {{'oid': {_NORM.format(c='_id')}, 'bsontype': 8}} END AS tagged,
  {_NORM.format(c='d_id')} AS device FROM device_logs
"""
DEVICE_LOG_REFS_SQL = "SELECT _id, {'ref': 'devices', 'id': d_id} AS device FROM device_logs"
FILTER_LOGS_COMPARE_SQL = f"""
{LOGS_SQL} WHERE v >= 100 AND v < 900 AND timestamp >= TIMESTAMPTZ '2024-02-01 00:00:00+00'
"""
FILTER_LOGS_OR_MOD_SQL = f"""
WITH g AS (SELECT d_id FROM device_logs GROUP BY d_id ORDER BY count(*) DESC, d_id LIMIT 1)
{LOGS_SQL} WHERE (v IS NOT NULL AND v % 10 = 0) OR (d_id IS DISTINCT FROM (SELECT d_id FROM g) AND v > 1000)
"""
FILTERED_VIEW_COUNT_SQL = "SELECT count(*) AS n FROM device_logs WHERE v >= 0 AND v > 500"
SORT_LOGS_BY_DEVICE_TIME_SQL = f"{LOGS_SQL} ORDER BY d_id, timestamp NULLS FIRST, _id"
TOP_LOGS_BY_VALUE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY v DESC, _id) AS INTEGER) AS rank, _id, d_id, v
FROM device_logs WHERE v IS NOT NULL ORDER BY v DESC, _id LIMIT 10
"""
DEVICE_LOGS_KEY_RANGE_SQL = f"""
{LOGS_SQL} WHERE _id >= '65a000000000000000000000' AND _id < '65c000000000000000000000'
"""
DEVICE_LOG_KEY_BUCKETS_SQL = """
WITH r AS (SELECT _id, row_number() OVER (ORDER BY _id) - 1 AS pos FROM device_logs WHERE v >= 0),
b AS (SELECT CAST(pos // 100000 AS BIGINT) AS bucket, min(_id) AS lo, count(*) AS n FROM r GROUP BY 1)
SELECT b.bucket, CASE WHEN b.bucket > 0 THEN b.lo END AS lo, nb.lo AS hi, b.n
FROM b LEFT JOIN b nb ON nb.bucket = b.bucket + 1
"""
DEVICE_LOGS_UNIQUE_WRITE_SQL = f"""
{LOGS_SQL} QUALIFY row_number() OVER (PARTITION BY _id) = 1 ORDER BY _id
"""
COPY_COLLECTION_SQL = LOGS_SQL


def device_silent_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days without a reading between each device's first and last reading, to spot dead sensors.

    Only the gaps between neighbouring active days are filled, so the work
    grows with the readings and the result, not with devices times days.
    """
    active = logs(spark, data_dir).where("v IS NOT NULL AND timestamp IS NOT NULL")
    days = active.select("d_id", F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int")).alias("day")).distinct()
    gaps = days.withColumn("before", F.lag("day").over(Window.partitionBy("d_id").orderBy("day"))).where(F.datediff("day", "before") > 1)
    return gaps.select("d_id", F.explode(F.sequence(F.date_add("before", 1), F.date_sub("day", 1))).alias("day"))


def device_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and UTC day of the reading: rows, readings present, min, max and mean reading.

    Late rows count on their own reading day; rows without a time are left
    out.  Partial aggregation keeps the busiest device from landing whole in
    one task.
    """
    lg = logs(spark, data_dir).where(F.col("timestamp").isNotNull())
    day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int"))
    return lg.groupBy("d_id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count("v").alias("readings"),
        F.min("v").alias("min_v"), F.max("v").alias("max_v"), F.avg("v").alias("avg_v"))


DEVICE_DAILY_STATS_SQL = """
SELECT d_id, CAST(timezone('UTC', timestamp) AS DATE) AS day, count(*) AS rows, count(v) AS readings,
  min(v) AS min_v, max(v) AS max_v, avg(v) AS avg_v
FROM device_logs WHERE timestamp IS NOT NULL GROUP BY 1, 2
"""

DEVICE_SILENT_DAYS_SQL = """
WITH a AS (SELECT DISTINCT d_id, CAST(timezone('UTC', timestamp) AS DATE) AS day FROM device_logs
           WHERE v IS NOT NULL AND timestamp IS NOT NULL),
r AS (SELECT d_id, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM a GROUP BY d_id)
SELECT d_id, day FROM r ANTI JOIN a USING (d_id, day)
"""
