"""Log event and event property jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json import conform_sql_table, normalize_schemaless, parse_integer_field
from ..operators.documents import hoist_map
from ..operators.ordering import skip_rows
from ..session import dataset_key
from ..sinks.collections import insert_select, with_generated_ids
from ..sinks.delimited import write_archive
from ..sources.delimited import read_archive
from ..sources.tables import read_table
from ..store import Store

# Keys the metadata map may carry.
METADATA_KEYS = ["app", "region", "env", "pid"]
# Paging of the sorted log listing: rows skipped, then rows returned.
PAGE_SKIP, PAGE_SIZE = 1000, 100


def log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_events")


def insert_select_error_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """``INSERT OVERWRITE`` an error-event table from a SQL select over the log events."""
    log_events(spark, data_dir).createOrReplaceTempView("log_events_source")
    store = Store.for_dataset(spark, data_dir)
    table = f"error_events_{dataset_key(data_dir)}"
    return insert_select(
        spark, table, store.location("error_events"),
        "timestamp TIMESTAMP, hostname STRING, priority STRING, message STRING",
        "SELECT timestamp, hostname, priority, message FROM log_events_source "
        "WHERE priority IN ('ERROR', 'FATAL')")


def log_events_text_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive log events as headerless tab-separated text files and load them back as a typed table."""
    rows = log_events(spark, data_dir).select("timestamp", "nanoseconds", "hostname", "priority", "message")
    folder = f"{Store.for_dataset(spark, data_dir).location('log_events_text')}/{uuid.uuid4().hex}"
    write_archive(rows, folder)
    return read_archive(spark, folder, rows.schema)


def log_events_generated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert log events, which have no key of their own, under ids made from their values."""
    return Store.for_dataset(spark, data_dir).replace("log_events_with_ids", with_generated_ids(log_events(spark, data_dir)))


def event_metadata_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    md = F.col("metadata")
    return log_events(spark, data_dir).select(
        F.try_element_at(md, F.lit("app")).alias("app"),
        F.try_element_at(md, F.lit("env")).alias("env"),
        F.struct(F.col("hostname").alias("host"), F.col("priority").alias("priority")).alias("origin"))


def hoist_event_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = log_events(spark, data_dir).select("timestamp", "hostname", "priority", "message", "metadata")
    return hoist_map(ev, "metadata", METADATA_KEYS)


def normalize_event_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event as one schemaless document: times as epoch milliseconds, the metadata map as an object."""
    ev = log_events(spark, data_dir).select("timestamp", "nanoseconds", "hostname", "priority", "message",
                                            "metadata")
    doc = normalize_schemaless(ev)
    return ev.select(doc.alias("doc"), F.to_json(doc).alias("doc_json"))


def page_of_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = log_events(spark, data_dir).select("timestamp", "nanoseconds", "hostname", "message")
    order = [F.col("timestamp"), F.col("nanoseconds"), F.col("hostname"), F.col("message")]
    page = skip_rows(ev, PAGE_SKIP, PAGE_SIZE, order, position_col="position")
    return page.select(F.col("position").cast("bigint").alias("position"),
                       "timestamp", "nanoseconds", "hostname", "message")


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "events")


def parse_event_props(spark: SparkSession, data_dir: str) -> DataFrame:
    return events(spark, data_dir).select("event_id", parse_integer_field("props", "k").alias("k"))


def conform_props_hive(spark: SparkSession, data_dir: str) -> DataFrame:
    k, k_text = conform_sql_table("props", "k")
    return events(spark, data_dir).select("event_id", k.alias("k"), k_text.alias("k_text"))


INSERT_SELECT_ERROR_EVENTS_SQL = """
SELECT timestamp, hostname, priority, message FROM log_events WHERE priority IN ('ERROR', 'FATAL')
"""
EVENT_METADATA_LOOKUP_SQL = """
SELECT metadata['app'] AS app, metadata['env'] AS env, {'host': hostname, 'priority': priority} AS origin
FROM log_events
"""
HOIST_EVENT_METADATA_SQL = """
SELECT timestamp, hostname, priority, message, metadata['app'] AS app, metadata['region'] AS region,
  metadata['env'] AS env, metadata['pid'] AS pid FROM log_events
"""
PAGE_OF_LOGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY timestamp, nanoseconds, hostname, message) + 1000 AS BIGINT) AS position,
  timestamp, nanoseconds, hostname, message
FROM (SELECT * FROM log_events ORDER BY timestamp, nanoseconds, hostname, message LIMIT 100 OFFSET 1000)
"""
PARSE_EVENT_PROPS_SQL = """
SELECT event_id, CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT'
  AND json_type(props, '$.k') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(props, '$.k') AS BIGINT) END AS k
FROM events
"""
CONFORM_PROPS_HIVE_SQL = """
SELECT event_id,
  CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT'
    AND json_type(props, '$.k') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    THEN TRY_CAST(trunc(TRY_CAST(json_extract(props, '$.k') AS DOUBLE)) AS INTEGER) END AS k,
  CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT' THEN json_extract_string(props, '$.k') END AS k_text
FROM events
"""

LOG_EVENTS_TEXT_ARCHIVE_SQL = "SELECT timestamp, nanoseconds, hostname, priority, message FROM log_events"
