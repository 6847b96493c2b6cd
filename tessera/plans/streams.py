"""Stream jobs: drain arriving log events and sensor readings into collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import read_table, table_path
from ..store import Store
from ..streaming.loads import load_known, read_loaded
from ..streaming.sinks import EVENT_COLUMNS, append_events, append_events_bucketed, file_stream
from ..streaming.tallies import read_totals, tally_events


READING_COLUMNS = ["_id", "d_id", "v", "timestamp", "loc"]


def _table_stream(spark: SparkSession, data_dir: str, table: str, columns: list[str]) -> DataFrame:
    schema = read_table(spark, data_dir, table).select(*columns).schema
    # A file stream needs a folder or a pattern; as a pattern the path matches a table of one file and a folder of parts.
    path = table_path(data_dir, table)
    return file_stream(spark, f"{path[:-1]}[{path[-1]}]", schema)


def log_event_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every arriving log event to the event collection; resumes from its checkpoint."""
    loc = Store.for_dataset(spark, data_dir).location("log_event_sink")
    append_events(_table_stream(spark, data_dir, "log_events", EVENT_COLUMNS), f"{loc}/data", f"{loc}/checkpoint")
    return spark.read.parquet(f"{loc}/data")


def log_event_bucketed_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route every arriving log event to a destination named from its host and UTC day."""
    loc = Store.for_dataset(spark, data_dir).location("log_event_buckets")
    stream = _table_stream(spark, data_dir, "log_events", EVENT_COLUMNS)
    append_events_bucketed(stream, f"{loc}/data", f"{loc}/checkpoint")
    schema = T.StructType(stream.schema.fields + [T.StructField("bucket", T.StringType())])
    stored = spark.read.schema(schema).parquet(f"{loc}/data")
    return stored.select("bucket", *EVENT_COLUMNS)


def host_hour_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly event and error counts per host, kept up to date as log events arrive."""
    loc = Store.for_dataset(spark, data_dir).location("host_hour_errors")
    tally_events(_table_stream(spark, data_dir, "log_events", EVENT_COLUMNS), f"{loc}/data", f"{loc}/checkpoint")
    return read_totals(spark, f"{loc}/data").select("hostname", "hour", "events", "errors")


def device_log_stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every arriving reading once, with its device's type and owner; readings of unknown devices are set aside."""
    loc = Store.for_dataset(spark, data_dir).location("device_log_load")
    readings = _table_stream(spark, data_dir, "device_logs", READING_COLUMNS)
    devices = read_table(spark, data_dir, "devices").select(F.col("_id").alias("d_id"), "type", "owner")
    load_known(readings, "_id", devices, "d_id", f"{loc}/data", f"{loc}/checkpoint")
    columns = T.StructType([*readings.schema.fields, *devices.drop("d_id").schema.fields])
    return read_loaded(spark, f"{loc}/data", columns)


LOG_EVENT_SINK_SQL = "SELECT timestamp, nanoseconds, hostname, priority, message, metadata FROM log_events"
LOG_EVENT_BUCKETED_SINK_SQL = """
SELECT CASE WHEN hostname IS NULL OR timestamp IS NULL THEN 'default'
  ELSE hostname || '_' || strftime(timezone('UTC', timestamp), '%Y-%m-%d') END AS bucket,
  timestamp, nanoseconds, hostname, priority, message, metadata FROM log_events
"""
HOST_HOUR_ERRORS_SQL = """
SELECT hostname, date_trunc('hour', timestamp) AS hour, count(*) AS events,
  count(*) FILTER (priority IN ('ERROR', 'FATAL')) AS errors FROM log_events GROUP BY ALL
"""
DEVICE_LOG_STREAM_LOAD_SQL = """
SELECT DISTINCT ON (l._id) l._id, l.d_id, l.v, l.timestamp, l.loc, d.type, d.owner
FROM device_logs l JOIN devices d ON l.d_id = d._id
"""
