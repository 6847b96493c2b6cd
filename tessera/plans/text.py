"""Text jobs over document texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import tokenize_words
from ..sources.tables import read_table
from ..sources.text import text_lines


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each lowercase ASCII word over all document texts, ordered by word."""
    docs = read_table(spark, data_dir, "documents").select("text")
    words = docs.select(F.explode(tokenize_words("text")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count")).orderBy("word")


def scan_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every document text, with its doc_id."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return text_lines(docs, "text", keep=["doc_id"])


# DuckDB: word occurrences, same word rule (lowercase, then a-z runs not touching a-z, 0-9 or _).
WORD_COUNT_SQL = r"""
WITH t AS (SELECT lower(text) AS s FROM documents WHERE text IS NOT NULL)
SELECT word, count(*) AS count FROM (
  SELECT unnest(list_filter(regexp_extract_all(s, '[a-z0-9_]+', 0), lambda x: regexp_matches(x, '^[a-z]+$'))) AS word
  FROM t) GROUP BY word ORDER BY word
"""

SCAN_TEXT_LINES_SQL = r"""
SELECT doc_id, unnest(string_split_regex(regexp_replace(text, '(\r\n|\n|\r)$', ''), '\r\n|\n|\r')) AS line
FROM documents WHERE text IS NOT NULL AND text <> ''
"""
