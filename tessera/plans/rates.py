"""Rate feed jobs: ingest the daily XML entries and compute yearly figures of the ten-year rate."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.aggregates import REFRESH_SCHEMA, refresh_yearly_stats, yearly_average, yearly_stats
from ..sources.rates import RATE_COLUMNS, RATE_FIELDS, one_entry_per_date, parse_rate_entries
from ..sources.tables import read_table
from ..store import Store

log = logging.getLogger(__name__)

# Dates strictly after this instant form the second source of the union job.
UNION_CUTOFF = datetime(1997, 12, 30, tzinfo=timezone.utc)
# The two run times of the refresh job, in run order.
REFRESH_RUNS = [datetime(2024, 1, 1, tzinfo=timezone.utc), datetime(2024, 2, 1, tzinfo=timezone.utc)]


def rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed open-market entries, one per date (greatest entry_id), undated entries kept."""
    return one_entry_per_date(parse_rate_entries(read_table(spark, data_dir, "rate_feed")))


def ingest_rate_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rate collection keyed by date; entries with a bad date go to a side collection too."""
    store = Store.for_dataset(spark, data_dir)
    parsed = rates(spark, data_dir).select(*RATE_COLUMNS)
    written = store.replace("rates", parsed.repartitionByRange("_id"), sort_within=["_id"])
    bad = store.replace("rates_bad_dates", written.where(F.col("_id").isNull()))
    n_bad = bad.count()
    if n_bad:
        log.warning("rate feed: %d entries have an unreadable date and were stored without one", n_bad)
    return written


def yearly_rate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sum and mean of the ten-year rate per year, stored as one document per year."""
    stats = yearly_stats(rates(spark, data_dir), "_id", "bc10Year")
    return Store.for_dataset(spark, data_dir).replace("yearly_rate_stats", stats)


def yearly_rate_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean ten-year rate per year, the year as four-digit text."""
    return yearly_average(rates(spark, data_dir), "_id", "bc10Year")


def yearly_rate_stats_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly figures over the bag union of all entries and the entries after the cutoff."""
    a = rates(spark, data_dir)
    b = a.where(F.col("_id") > F.lit(UNION_CUTOFF))
    return yearly_stats(a.unionByName(b), "_id", "bc10Year")


def yearly_rate_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the yearly refresh twice into one result table and return it after the second run."""
    store = Store.for_dataset(spark, data_dir)
    stats = yearly_stats(rates(spark, data_dir), "_id", "bc10Year")
    target = store.create_empty("yearly_rate_refresh", REFRESH_SCHEMA)
    for run_at in REFRESH_RUNS:
        target = store.replace("yearly_rate_refresh", refresh_yearly_stats(target, stats, run_at))
    return target


_WS = "chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)"


def _element(tag: str) -> str:
    return f"regexp_extract(xml, '<{tag}>(.*?)</{tag}>', 1)"


def _number(tag: str) -> str:
    t = f"trim({_element(tag)}, {_WS})"
    return (f"CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
            f"THEN TRY_CAST({t} AS DOUBLE) END")


# DuckDB: parsed rate entries, one per date (greatest entry_id), undated kept.
PARSED_RATES_SQL = f"""
WITH parsed AS (
  SELECT entry_id,
    CASE WHEN regexp_matches(trim({_element('NEW_DATE')}, {_WS}), '^[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}$')
         THEN try_strptime(trim({_element('NEW_DATE')}, {_WS}), '%m-%d-%Y') END AS _id,
    CASE WHEN xml LIKE '%<DAY_OF_WEEK>%' THEN {_element('DAY_OF_WEEK')} END AS dayOfWeek,
    {", ".join(f"{_number(e)} AS {f}" for e, f in RATE_FIELDS)}
  FROM rate_feed
  WHERE length({_element('BOND_MKT_UNAVAIL')}) = 0
)
SELECT * FROM parsed
QUALIFY _id IS NULL OR row_number() OVER (PARTITION BY _id ORDER BY entry_id DESC) = 1
"""

INGEST_RATE_FEED_SQL = PARSED_RATES_SQL

YEARLY_RATE_STATS_SQL = f"""
WITH r AS ({PARSED_RATES_SQL})
SELECT CAST(year(_id) AS INTEGER) AS _id, CAST(count(*) AS INTEGER) AS count,
       sum(bc10Year) / count(*) AS avg, sum(bc10Year) AS sum
FROM r WHERE _id IS NOT NULL AND bc10Year IS NOT NULL GROUP BY 1
"""

YEARLY_RATE_AVERAGE_SQL = f"""
WITH r AS ({PARSED_RATES_SQL})
SELECT strftime(_id, '%Y') AS _id, avg(bc10Year) AS value
FROM r WHERE _id IS NOT NULL AND bc10Year IS NOT NULL GROUP BY 1
"""

YEARLY_RATE_STATS_UNION_SQL = f"""
WITH r AS ({PARSED_RATES_SQL}),
u AS (SELECT * FROM r UNION ALL SELECT * FROM r WHERE _id > TIMESTAMP '1997-12-30 00:00:00')
SELECT CAST(year(_id) AS INTEGER) AS _id, CAST(count(*) AS INTEGER) AS count,
       sum(bc10Year) / count(*) AS avg, sum(bc10Year) AS sum
FROM u WHERE _id IS NOT NULL AND bc10Year IS NOT NULL GROUP BY 1
"""

YEARLY_RATE_REFRESH_SQL = f"""
WITH s AS ({YEARLY_RATE_STATS_SQL})
SELECT _id, count, avg, sum,
       [TIMESTAMP '2024-01-01 00:00:00', TIMESTAMP '2024-02-01 00:00:00'] AS calculatedAt,
       2 AS numCalculations
FROM s
"""


def rate_curve_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the mean gap between the ten-year and three-month rates on days quoting both."""
    r = rates(spark, data_dir).where(
        F.col("_id").isNotNull() & F.col("bc10Year").isNotNull() & F.col("bc3Month").isNotNull())
    gap = F.col("bc10Year") - F.col("bc3Month")
    agg = r.groupBy(F.year(F.to_utc_timestamp("_id", F.current_timezone())).alias("_id")).agg(F.count(F.lit(1)).alias("days"), F.sum(gap).alias("total"))
    return agg.select(F.col("_id").cast("int").alias("_id"), F.col("days").cast("int").alias("days"),
                      (F.col("total").cast("double") / F.col("days")).alias("avg_spread"))


RATE_CURVE_SPREAD_SQL = f"""
WITH r AS ({PARSED_RATES_SQL})
SELECT CAST(year(_id) AS INTEGER) AS _id, CAST(count(*) AS INTEGER) AS days, avg(bc10Year - bc3Month) AS avg_spread
FROM r WHERE _id IS NOT NULL AND bc10Year IS NOT NULL AND bc3Month IS NOT NULL GROUP BY 1
"""
