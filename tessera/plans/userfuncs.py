"""Jobs written as user map and reduce functions.

These are the document jobs expressed the way a user of a map/reduce API
writes them: plain Python functions over one document or one key's values,
run by :mod:`tessera.operators.mapreduce`.  Spark still partitions, shuffles
and combines; the functions only see one document or one key at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.mapreduce import map_combine_reduce, map_documents, map_reduce_pairs, reduce_documents
from ..sources.tables import read_table
from ..store import Store
from .rates import rates

_BLANKS = "".join(chr(c) for c in range(33))


def mail_pairs_mapper(doc: dict) -> Iterable[dict]:
    """One keyed document per (sender, recipient) occurrence of a mail."""
    headers = doc.get("headers") or {}
    to = headers.get("To")
    if to is None:
        return
    for member in to.split(","):
        t = member.strip(_BLANKS)
        if t:
            yield {"f": headers.get("From"), "t": t, "n": 1}


def yearly_rate_reducer(year: Any, docs: Iterator[dict]) -> Iterable[dict]:
    """Count, sum and mean of the ten-year rate of one year."""
    vals = [d["bc10Year"] for d in docs if d["bc10Year"] is not None and not _nan(d["bc10Year"])]
    if vals:
        total = math.fsum(vals)
        yield {"_id": int(year), "count": len(vals), "sum": total, "avg": total / len(vals)}


def _nan(x) -> bool:
    return isinstance(x, float) and math.isnan(x)


def rate_year_mapper(doc: dict) -> Iterable[tuple[int, float]]:
    if doc.get("_id") is not None and doc.get("bc10Year") is not None:
        yield doc["_id"].year, doc["bc10Year"]


def mean_reducer(key: Any, values: Iterator[float]) -> float:
    vals = list(values)
    return math.fsum(vals) / len(vals)


def device_log_mapper(doc: dict) -> Iterable[tuple[str, int]]:
    yield doc["d_id"], 1


def sum_values(key: Any, values: Iterator[int]) -> int:
    return sum(values)


def user_map_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user generator over every mail: one (sender, recipient, 1) document per recipient occurrence."""
    mail = read_table(spark, data_dir, "mail_messages").select("headers")
    return map_documents(mail, mail_pairs_mapper, "f string, t string, n bigint")


def user_reduce_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate documents grouped by year, each group reduced by a user function to one statistics document."""
    r = rates(spark, data_dir).where(F.col("_id").isNotNull()).select(
        F.year("_id").alias("year"), "bc10Year")
    return reduce_documents(r, "year", yearly_rate_reducer, "_id int, count int, avg double, sum double")


def user_map_reduce_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key/value functions: (year, ten-year rate) pairs, reduced to the mean and wrapped as a value document."""
    r = rates(spark, data_dir).select("_id", "bc10Year")
    return map_reduce_pairs(r, rate_year_mapper, mean_reducer, "int", "double", "_id int, value double")


def user_map_combine_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows per device with a mapper, a combiner that pre-sums inside each map task, and a reducer, written to a collection."""
    logs = read_table(spark, data_dir, "device_logs").select("d_id")
    totals = map_combine_reduce(logs, device_log_mapper, sum_values, "string", "bigint",
                                "_id string, value bigint", combiner=sum_values)
    return Store.for_dataset(spark, data_dir).replace("device_log_totals", totals)


# DuckDB: one row per recipient occurrence.
USER_MAP_DOCUMENTS_SQL = r"""
SELECT f, t, 1 AS n FROM (
  SELECT f, regexp_replace(raw, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM (
    SELECT headers."From" AS f, unnest(string_split(headers."To", ',')) AS raw
    FROM mail_messages WHERE headers."To" IS NOT NULL))
WHERE t <> ''
"""
USER_MAP_COMBINE_REDUCE_SQL = "SELECT d_id AS _id, count(*) AS value FROM device_logs GROUP BY d_id"
USER_REDUCE_DOCUMENTS_SQL = """
WITH r AS (SELECT * FROM ({parsed}) WHERE _id IS NOT NULL)
SELECT CAST(year(_id) AS INTEGER) AS _id, CAST(count(*) AS INTEGER) AS count,
       sum(bc10Year) / count(*) AS avg, sum(bc10Year) AS sum
FROM r WHERE bc10Year IS NOT NULL GROUP BY 1
"""
USER_MAP_REDUCE_PAIRS_SQL = """
WITH r AS (SELECT * FROM ({parsed}) WHERE _id IS NOT NULL AND bc10Year IS NOT NULL)
SELECT CAST(year(_id) AS INTEGER) AS _id, avg(bc10Year) AS value FROM r GROUP BY 1
"""


def _with_parsed(sql: str) -> str:
    from .rates import PARSED_RATES_SQL
    return sql.replace("{parsed}", PARSED_RATES_SQL)


USER_REDUCE_DOCUMENTS_SQL = _with_parsed(USER_REDUCE_DOCUMENTS_SQL)
USER_MAP_REDUCE_PAIRS_SQL = _with_parsed(USER_MAP_REDUCE_PAIRS_SQL)
