"""Book catalogue and social post jobs over nested documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.conform import conform_sql_table
from ..operators.documents import extract_path, keyed_documents, wrap_as_tuples
from ..operators.reshape import renamed_extract
from ..sources.tables import read_table
from ..store import Store

#: Types that a reader declares for posts.
DECLARED_POST = ("post_id bigint, user struct<id:string,screen_name:string,time_zone:int>, "
                 "entities struct<hashtags:array<struct<text:string,indices:array<smallint>>>>")

#: Fields of a post that are handed on, and their names there.
SHARED_POST_FIELDS = ["post_id", "user.screen_name", "user.time_zone", "entities.hashtags.text"]
SHARED_POST_NAMES = {"post_id": "id", "user": "author", "user.screen_name": "author.name", "user.time_zone": "author.zone",
                     "entities": "topics", "entities.hashtags": "topics.tags", "entities.hashtags.text": "topics.tags.label"}

BOOK_FIELDS = ["book_id", "title", "author", "year", "price"]


def tag_index(books: DataFrame) -> DataFrame:
    """Inverted index: each exact tag with the books carrying it (one entry per occurrence), sorted by book id."""
    entries = books.select(F.struct(*BOOK_FIELDS).alias("b"), F.explode("tags").alias("tag"))
    return (entries.where(F.col("tag").isNotNull())
            .groupBy("tag").agg(F.array_sort(F.collect_list("b")).alias("books")))


def book_tag_index(spark: SparkSession, data_dir: str) -> DataFrame:
    idx = tag_index(read_table(spark, data_dir, "books"))
    return Store.for_dataset(spark, data_dir).replace("book_tags", idx)


def wrap_tags_as_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    books = read_table(spark, data_dir, "books")
    return books.select("book_id", wrap_as_tuples(F.col("tags"), "tag").alias("tag_bag"))


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


def post_time_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    p = posts(spark, data_dir).where(F.col("user").isNotNull())
    return p.groupBy(F.col("user.time_zone").alias("time_zone")).agg(F.count(F.lit(1)).alias("count"))


def post_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag occurrences; only ``entities.hashtags.text`` is read from storage."""
    tags = posts(spark, data_dir).select(F.explode(F.col("entities.hashtags.text")).alias("hashtag"))
    return (tags.where(F.col("hashtag").isNotNull())
            .groupBy("hashtag").agg(F.count(F.lit(1)).alias("count")))


def conform_posts_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts read into declared nested types; one value that does not fit makes its whole column null."""
    return conform_sql_table(read_table(spark, data_dir, "posts"), T._parse_datatype_string(DECLARED_POST))


def posts_renamed_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts as another team reads them: fewer fields, under new names."""
    return renamed_extract(read_table(spark, data_dir, "posts"), SHARED_POST_NAMES, SHARED_POST_FIELDS)


def posts_keyed_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed_documents(posts(spark, data_dir), "user.time_zone")


def post_path_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts(spark, data_dir).select(
        "post_id",
        extract_path("entities.hashtags.0.text").alias("first_tag"),
        extract_path("entities.hashtags.1.text").alias("second_tag"),
        extract_path("user.time_zone").alias("tz"),
        extract_path("user.id").alias("uid"))


BOOK_TAG_INDEX_SQL = """
SELECT tag, list_sort(list({'book_id': book_id, 'title': title, 'author': author, 'year': year, 'price': price}))
  AS books
FROM (SELECT book_id, title, author, year, price, unnest(tags) AS tag FROM books) WHERE tag IS NOT NULL GROUP BY tag
"""
WRAP_TAGS_AS_TUPLES_SQL = "SELECT book_id, list_transform(tags, lambda x: {'tag': x}) AS tag_bag FROM books"
POST_TIME_ZONE_COUNTS_SQL = """
SELECT "user".time_zone AS time_zone, count(*) AS count FROM posts WHERE "user" IS NOT NULL GROUP BY 1
"""
POST_HASHTAG_COUNTS_SQL = """
SELECT h.text AS hashtag, count(*) AS count FROM (SELECT unnest(entities.hashtags) AS h FROM posts)
WHERE h.text IS NOT NULL GROUP BY 1
"""
POSTS_KEYED_BY_PATH_SQL = """
SELECT "user".time_zone AS key,
  {'post_id': post_id, 'created_at': created_at, 'text': text, 'user': "user", 'entities': entities} AS document
FROM posts
"""
POST_PATH_VALUES_SQL = """
SELECT post_id, entities.hashtags[1].text AS first_tag, entities.hashtags[2].text AS second_tag,
  "user".time_zone AS tz, "user".id AS uid FROM posts
"""

POSTS_RENAMED_EXTRACT_SQL = """
SELECT post_id AS id,
  CASE WHEN "user" IS NOT NULL THEN struct_pack(name := "user".screen_name, zone := "user".time_zone) END AS author,
  CASE WHEN entities IS NOT NULL THEN struct_pack(tags := list_transform(entities.hashtags, lambda h: struct_pack(label := h.text))) END AS topics
FROM posts
"""
CONFORM_POSTS_NESTED_SQL = """
SELECT post_id,
  CASE WHEN "user" IS NOT NULL AND "user".time_zone IS NULL
    THEN struct_pack(id := "user".id::VARCHAR, screen_name := "user".screen_name, time_zone := NULL::INT) END AS "user",
  CASE WHEN coalesce(len(list_filter(flatten(list_transform(entities.hashtags, lambda h: h.indices)),
    lambda i: i NOT BETWEEN -32768 AND 32767)), 0) = 0 THEN entities END AS entities
FROM posts
"""
