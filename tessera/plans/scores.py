"""Single-tenant score file jobs: import as text and typed reads."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import strip_whitespace
from ..operators import als
from ..operators.conform import parse_fractional, parse_integral
from ..operators.setops import union_tagged
from ..sources.tables import read_table
from ..store import Store

log = logging.getLogger(__name__)

# Stored field names of the score collection, in the file's column order.
SCORE_DOCUMENT_FIELDS = {"customer_id": "CustomerID", "product_id": "ProductID", "score": "Score"}


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scores")


def import_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the score collection with every row of the file, all fields kept as text; log the count."""
    docs = scores(spark, data_dir).select(*[F.col(a).alias(b) for a, b in SCORE_DOCUMENT_FIELDS.items()])
    store = Store.for_dataset(spark, data_dir)
    store.create_empty("scores", docs.schema)
    stored = store.append("scores", docs)
    log.warning("score import: %d documents stored", stored.count())
    return stored


def conform_scores_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each field read as an integer from its untrimmed text; a failure nulls that field only."""
    s = scores(spark, data_dir)
    return s.select(parse_integral("customer_id", "bigint").alias("customer_id"),
                    parse_integral("product_id", "bigint").alias("product_id"),
                    parse_integral("score", "int").alias("score"))


# Recommendations kept per customer and per product.
TOP_N = 10


def clean_scores(raw: DataFrame) -> DataFrame:
    """Scores read from trimmed decimal text; unparsable or non-positive scores and empty ids dropped;
    repeated (customer, product) pairs add their scores."""
    s = raw.select("customer_id", "product_id", parse_fractional(strip_whitespace("score")).alias("score"))
    kept = s.where((F.col("score") > 0) & (F.length("customer_id") > 0) & (F.length("product_id") > 0))
    return kept.groupBy("customer_id", "product_id").agg(F.sum("score").alias("score"))


def score_file_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implicit ALS on the score file; ten products per customer and ten customers per product,
    each written as its own table, returned together tagged by kind."""
    r = clean_scores(scores(spark, data_dir)).withColumn("g", F.lit(""))
    users, items = als.fit(r, "g", "customer_id", "product_id", "score")
    per_customer = als.recommend(users, items, "g", "customer_id", "product_id", n=TOP_N).select(
        F.col("customer_id").alias("subject_id"), "rank", F.col("product_id").alias("other_id"), "score")
    per_product = als.recommend(items, users, "g", "product_id", "customer_id", n=TOP_N).select(
        F.col("product_id").alias("subject_id"), "rank", F.col("customer_id").alias("other_id"), "score")
    store = Store.for_dataset(spark, data_dir)
    c = store.replace("recommendations_per_customer", per_customer)
    p = store.replace("recommendations_per_product", per_product)
    return union_tagged({"customer": c, "product": p}, "kind")


IMPORT_SCORES_SQL = 'SELECT customer_id AS "CustomerID", product_id AS "ProductID", score AS "Score" FROM scores'
CONFORM_SCORES_PARSED_SQL = """
SELECT CASE WHEN regexp_matches(customer_id, '^[+-]?[0-9]+$') THEN TRY_CAST(customer_id AS BIGINT) END AS customer_id,
  CASE WHEN regexp_matches(product_id, '^[+-]?[0-9]+$') THEN TRY_CAST(product_id AS BIGINT) END AS product_id,
  CASE WHEN regexp_matches(score, '^[+-]?[0-9]+$') THEN TRY_CAST(score AS INTEGER) END AS score
FROM scores
"""
