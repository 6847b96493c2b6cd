"""Mail jobs: sender-recipient pair counts, header projections and filters.

One sender writes a large share of the mail; pair counts are aggregated
partially on the map side, and the per-sender top list uses a ranked window
whose limit Spark pushes below the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ids import to_binary
from ..functions.text import split_members
from ..operators.documents import count_documents, map_columns, project_fields
from ..operators.recommend import top_n
from ..operators.replies import with_replies
from ..sinks.collections import pairs_to_documents
from ..sources.tables import read_table
from ..session import dataset_key
from ..store import Store

# Recipients kept per sender in the top list.
TOP_RECIPIENTS = 5
# Flat column names and the mail fields they are read from.
MAIL_COLUMN_MAPPING = {
    "id": "mail_id",
    "sender": "headers.From",
    "recipients": "headers.To",
    "sent": "headers.Date",
    "msgid": "headers.Message-ID",
}


def mail(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mail_messages")


def to_header():
    return F.col("headers").getField("To")


def pair_counts(messages: DataFrame) -> DataFrame:
    """``(f, t, count)``: each To member (trimmed of code points <= 32, empty dropped) counted per sender."""
    pairs = messages.select(F.col("headers").getField("From").alias("f"),
                            F.explode(split_members(to_header())).alias("t"))
    return pairs.groupBy("f", "t").agg(F.count(F.lit(1)).alias("count"))


def mail_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair counts, stored as a collection keyed by (f, t)."""
    counts = pair_counts(mail(spark, data_dir))
    return Store.for_dataset(spark, data_dir).replace("mail_pairs", counts, sort_within=["f", "t"])


def mail_pairs_as_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairs_to_documents(pair_counts(mail(spark, data_dir)), ["f", "t"], "count")


def mail_top_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    ranked = top_n(pair_counts(mail(spark, data_dir)), ["f"], [F.col("count").desc(), F.col("t")],
                   TOP_RECIPIENTS)
    return ranked.select("f", F.col("rank").cast("int").alias("rank"), "t", "count")


def messages_to_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened mails whose whole To field equals the most common address (a list holding it does not)."""
    view = f"mail_flat_{dataset_key(data_dir)}"
    mail(spark, data_dir).select("mail_id", to_header().alias("to"), "body").createOrReplaceTempView(view)
    return spark.sql(f"""
        SELECT mail_id, `to`, body FROM {view}
        WHERE `to` = (SELECT `to` FROM {view} WHERE `to` IS NOT NULL
                      GROUP BY `to` ORDER BY count(*) DESC, `to` LIMIT 1)""")


def mail_with_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    m = mail(spark, data_dir)
    return m.where(F.col("headers").isNotNull() & to_header().isNotNull())


def project_mail_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return project_fields(mail(spark, data_dir), include=["headers.From", "headers.Subject", "body"])


def map_mail_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return map_columns(mail(spark, data_dir), MAIL_COLUMN_MAPPING)


def count_mail_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    m = mail(spark, data_dir)
    return count_documents(m, with_to=F.col("headers").isNotNull() & to_header().isNotNull())


def body_to_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    return mail(spark, data_dir).select("mail_id", to_binary("body").alias("body_bytes"))


def mail_reply_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender and recipient: mails, how many were answered, and the mean wait for an answer in seconds."""
    header = F.col("headers").getField
    sent = (mail(spark, data_dir).select("mail_id", header("From").alias("f"), to_header().alias("to"), F.unix_micros(header("Date")).alias("at"))
            .where("f is not null and to is not null and at is not null").dropDuplicates(["mail_id"]))
    pairs = sent.select("f", F.explode(F.array_distinct(split_members(F.col("to")))).alias("t"), "at").where("f <> t")
    wait = F.col("replied") - F.col("at")
    return with_replies(pairs).groupBy("f", "t").agg(
        F.count("*").alias("mails"), F.count("replied").alias("answered"), (F.avg(wait) / 1e6).alias("mean_wait"))


_CTRL = r"regexp_replace(raw, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
# DuckDB: sender-recipient pair counts.
PAIRS_SQL = f"""
SELECT f, t, count(*) AS count FROM (
  SELECT f, {_CTRL} AS t FROM (
    SELECT headers."From" AS f, unnest(string_split(headers."To", ',')) AS raw
    FROM mail_messages WHERE headers."To" IS NOT NULL))
WHERE t <> '' GROUP BY ALL
"""
MAIL_PAIR_COUNTS_SQL = PAIRS_SQL
# The first answer is the next later mail in the other direction.
MAIL_REPLY_TIMES_SQL = f"""
WITH one AS (SELECT DISTINCT mail_id, headers."From" AS f, headers."To" AS raws, headers.Date AS sent FROM mail_messages),
m AS (SELECT DISTINCT mail_id, f, {_CTRL} AS t, sent FROM (SELECT mail_id, f, sent, unnest(string_split(raws, ',')) AS raw FROM one)
  WHERE f IS NOT NULL AND sent IS NOT NULL),
p AS (SELECT * FROM m WHERE t <> '' AND t <> f)
SELECT p.f, p.t, count(*) AS mails, count(r.sent) AS answered, avg(epoch_us(r.sent) - epoch_us(p.sent)) / 1e6 AS mean_wait
FROM p ASOF LEFT JOIN (SELECT DISTINCT f, t, sent FROM p) r ON p.f = r.t AND p.t = r.f AND p.sent < r.sent GROUP BY ALL
"""
MAIL_PAIRS_AS_DOCUMENTS_SQL = f"SELECT {{'f': f, 't': t}} AS _id, count AS value FROM ({PAIRS_SQL})"
MAIL_TOP_RECIPIENTS_SQL = f"""
SELECT f, CAST(rank AS INTEGER) AS rank, t, count FROM (
  SELECT *, row_number() OVER (PARTITION BY f ORDER BY count DESC, t) AS rank FROM ({PAIRS_SQL}))
WHERE rank <= 5
"""
MESSAGES_TO_ADDRESS_SQL = """
WITH a AS (SELECT headers."To" AS t FROM mail_messages WHERE headers."To" IS NOT NULL
           GROUP BY 1 ORDER BY count(*) DESC, t LIMIT 1)
SELECT mail_id, headers."To" AS "to", body FROM mail_messages WHERE headers."To" = (SELECT t FROM a)
"""
MAIL_WITH_RECIPIENTS_SQL = """
SELECT * FROM mail_messages WHERE headers IS NOT NULL AND headers."To" IS NOT NULL
"""
PROJECT_MAIL_FIELDS_SQL = """
SELECT CASE WHEN headers IS NOT NULL THEN {'From': headers."From", 'Subject': headers.Subject} END AS headers,
       body FROM mail_messages
"""
MAP_MAIL_COLUMNS_SQL = """
SELECT mail_id AS id, headers."From" AS sender, headers."To" AS recipients, headers.Date AS sent,
       headers."Message-ID" AS msgid FROM mail_messages
"""
COUNT_DOCUMENTS_SQL = """
SELECT count(*) AS total, count(*) FILTER (WHERE headers IS NOT NULL AND headers."To" IS NOT NULL) AS with_to
FROM mail_messages
"""
BODY_TO_BINARY_SQL = "SELECT mail_id, encode(body) AS body_bytes FROM mail_messages"


def mail_sender_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender: mails sent (copies included) and distinct recipients over all its mails.

    A null sender is one group.  Distinct recipients are counted from the
    pair counts, so the hot sender's recipients are de-duplicated by a
    partial aggregation before they meet in one task.
    """
    m = mail(spark, data_dir)
    sent = m.groupBy(F.col("headers").getField("From").alias("f")).agg(F.count(F.lit(1)).alias("mails"))
    reach = pair_counts(m).groupBy("f").agg(F.count(F.lit(1)).alias("recipients"))
    j = sent.join(reach, sent["f"].eqNullSafe(reach["f"]), "left")
    return j.select(sent["f"], "mails", F.coalesce(F.col("recipients"), F.lit(0)).alias("recipients"))


MAIL_SENDER_TOTALS_SQL = f"""
WITH s AS (SELECT headers."From" AS f, count(*) AS mails FROM mail_messages GROUP BY 1),
r AS (SELECT f, count(*) AS recipients FROM ({PAIRS_SQL}) GROUP BY f)
SELECT s.f, s.mails, coalesce(r.recipients, 0) AS recipients FROM s LEFT JOIN r ON s.f IS NOT DISTINCT FROM r.f
"""
