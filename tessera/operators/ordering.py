"""Global ordering jobs: sorts, top-k, paging, key ranges and equal-count key buckets.

Positions over a whole table are computed without a single-partition
window: rows are range-partitioned on the key and sorted inside each
partition, per-partition row counts (one row per partition, so a proven
small table) give each partition its starting offset, and every row's
position is its offset plus its index inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.order_keys import RANK as _RANK
from ..functions.order_keys import variant_order_key
from ..session import ensure_checkpoint_dir


def sort_by_keys(df: DataFrame, *order) -> DataFrame:
    """Global sort (range-partitioned, so it scales out)."""
    return df.orderBy(*order)


def first_n(df: DataFrame, n: int, order: list, rank_col: str | None = None) -> DataFrame:
    """The first ``n`` rows under ``order`` (per-partition top-k, then one merge of at most n rows each)."""
    top = df.orderBy(*order).limit(n)
    if rank_col:
        top = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return top


def skip_rows(df: DataFrame, skip: int, n: int, order: list, position_col: str | None = None) -> DataFrame:
    """Rows ``skip+1 .. skip+n`` under ``order``; only ``skip + n`` rows per partition are kept before merging."""
    page = df.orderBy(*order).offset(skip).limit(n)
    if position_col:
        page = page.withColumn(position_col, F.row_number().over(Window.orderBy(*order)) + F.lit(skip))
    return page


def key_range(df: DataFrame, key: str | list[str], lo=None, hi=None) -> DataFrame:
    """Rows with ``lo <= key < hi``; a missing bound (None) leaves that side open.

    A compound key is a list of columns with tuple bounds, compared field by
    field like a struct.  Single-column bounds reach the Parquet scan as
    pushed filters.
    """
    if isinstance(key, str):
        k = F.col(key)
        lo_c = F.lit(lo) if lo is not None else None
        hi_c = F.lit(hi) if hi is not None else None
    else:
        k = F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(key)])
        lo_c = F.struct(*[F.lit(v).alias(f"k{i}") for i, v in enumerate(lo)]) if lo is not None else None
        hi_c = F.struct(*[F.lit(v).alias(f"k{i}") for i, v in enumerate(hi)]) if hi is not None else None
    cond = F.lit(True)
    if lo_c is not None:
        cond = cond & (k >= lo_c)
    if hi_c is not None:
        cond = cond & (k < hi_c)
    return df.where(cond)


def with_positions(df: DataFrame, order: list[str], pos_col: str = "position") -> DataFrame:
    """Every row with its 0-based position under ``order`` (ties in any order)."""
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
              .withColumn("_p", F.spark_partition_id())
              .withColumn("_m", F.monotonically_increasing_id()))
    ensure_checkpoint_dir(spark)
    ranged = ranged.checkpoint(eager=True)
    sizes = ranged.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"), F.min("_m").alias("_m0"))
    offsets = sizes.withColumn(
        "_start", F.sum("_n").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = offsets.select("_p", F.coalesce("_start", F.lit(0)).alias("_start"), "_m0")
    return (ranged.join(F.broadcast(offsets), "_p")
            .withColumn(pos_col, F.col("_start") + F.col("_m") - F.col("_m0"))
            .drop("_p", "_m", "_start", "_m0"))


def key_range_buckets(df: DataFrame, key: str, rows: int) -> DataFrame:
    """Equal-count ranges of ``key``: ``(bucket, lo, hi, n)`` with ``rows`` rows in every bucket but the last.

    ``lo`` is the smallest key in the bucket (null, i.e. open, for the first),
    ``hi`` the next bucket's ``lo`` (null for the last).
    """
    pos = with_positions(df.select(key), [key])
    b = (pos.groupBy(F.floor(F.col("position") / rows).cast("bigint").alias("bucket"))
         .agg(F.min(key).alias("lo"), F.count(F.lit(1)).alias("n")))
    nxt = b.select((F.col("bucket") - 1).alias("bucket"), F.col("lo").alias("hi"))
    return (b.join(nxt, "bucket", "left")
            .select("bucket", F.when(F.col("bucket") > 0, F.col("lo")).alias("lo"), "hi", "n"))


def split_points(df: DataFrame, key: str, ranges: int = 100) -> DataFrame:
    """``ranges - 1`` keys cutting the table into ranges of (near) equal row counts.

    Split ``q`` is the key found at position ``floor(q * rows / ranges)``.
    """
    pos = with_positions(df.select(key), [key]).persist()
    total = pos.count()
    spark = df.sparkSession
    if total == 0:
        return spark.createDataFrame([], "q int, split string")
    wanted = spark.createDataFrame(
        [(q, (q * total) // ranges) for q in range(1, ranges)], "q int, position bigint")
    return (pos.join(F.broadcast(wanted), "position")
            .select("q", F.col(key).alias("split")))


def _rank_from_type(v: Column, t: Column) -> Column:
    is_obj = t.startswith("OBJECT")

    def has(name: str) -> Column:
        return F.variant_get(v, f"$.{name}", "variant").isNotNull()

    return (F.when(v.isNull() | (t == "VOID"), F.lit(_RANK["null"]))
            .when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL"),
                  F.lit(_RANK["number"]))
            .when(t == "STRING", F.lit(_RANK["string"]))
            .when(t.startswith("ARRAY"), F.lit(_RANK["array"]))
            .when(t == "BINARY", F.lit(_RANK["binary"]))
            .when(t == "BOOLEAN", F.lit(_RANK["boolean"]))
            .when(t.isin("TIMESTAMP", "TIMESTAMP_NTZ", "DATE"), F.lit(_RANK["date"]))
            .when(is_obj & has("$minKey"), F.lit(_RANK["minkey"]))
            .when(is_obj & has("$maxKey"), F.lit(_RANK["maxkey"]))
            .when(is_obj & has("oid") & has("bsontype"), F.lit(_RANK["objectid"]))
            .when(is_obj & has("pattern") & has("flags"), F.lit(_RANK["regex"]))
            .when(is_obj & has("code"), F.lit(_RANK["code"]))
            .otherwise(F.lit(_RANK["document"])))


def variant_type_rank(v) -> Column:
    """Rank of a variant value in :data:`~tessera.functions.order_keys.TYPE_ORDER`.

    Objects shaped ``{oid, bsontype}`` are object ids, ``{$minKey}`` and
    ``{$maxKey}`` are the bound sentinels, ``{pattern, flags}`` a regex and
    ``{code, ...}`` code; other objects are documents.  A SQL null or a
    variant null ranks as null.
    """
    return _rank_from_type(v, F.schema_of_variant(v))


def _typed_keys(v: Column, rank: Column) -> list[Column]:
    """One key per kind of value; only lists and documents leave the JVM for theirs."""
    return [*_scalar_keys(v, rank), variant_order_key(F.when(rank.isin(_RANK["document"], _RANK["array"]), v))]


def _scalar_keys(v: Column, rank: Column) -> list[Column]:
    return [
        F.when(rank == _RANK["number"], F.try_variant_get(v, "$", "double")),
        F.when(rank == _RANK["string"], F.try_variant_get(v, "$", "string")),
        F.when(rank == _RANK["objectid"], F.try_variant_get(v, "$.oid", "string")),
        F.when(rank == _RANK["boolean"], F.try_variant_get(v, "$", "boolean")),
        F.when(rank == _RANK["date"], F.try_variant_get(v, "$", "timestamp")),
        F.when(rank == _RANK["binary"], F.try_variant_get(v, "$", "binary")),
        F.when(rank.isin(_RANK["regex"], _RANK["code"]), F.to_json(v)),
    ]


def mixed_sort_keys(v) -> list[Column]:
    """Sort keys for a variant column: type rank, then the value compared within its type.

    Numbers compare as doubles, strings by code point, booleans false before
    true, dates by instant, object ids by their hex text, binaries by their
    bytes.  Arrays compare element by element, documents field by field (type,
    name, value; fields in the order of their names), shorter ones first, and
    so do the values inside them at any depth.
    """
    rank = variant_type_rank(v)
    return [rank, *_typed_keys(v, rank)]


def sort_mixed_types(df: DataFrame, col: str, *tie_breakers) -> DataFrame:
    """Order rows by a column of mixed value types: type rank first, then the value within its type.

    The value's type is inspected once per row into plain sort columns, so
    sampling for the range partitioner and the sort itself compare ordinary
    values.  The ranges are as many as the session's shuffle partitions and are
    never merged: the keys shrink so well in a shuffle that merging by shuffled
    size would give one task far more rows than it can hold in memory.
    """
    v = F.col(col)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    typed = df.withColumn("_t", F.schema_of_variant(v))
    ranked = typed.withColumn("_rank", _rank_from_type(v, F.col("_t")))
    keyed = ranked.withColumn("_k", F.struct(*[k.alias(f"k{i}") for i, k in
                                                enumerate(_typed_keys(v, F.col("_rank")))]))
    order = [F.col("_rank"), F.col("_k"), *tie_breakers]
    return keyed.drop("_t").repartitionByRange(parts, *order).sortWithinPartitions(*order).drop("_rank", "_k")
