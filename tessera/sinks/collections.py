"""Writers that shape rows into stored documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.order_keys import order_key
from ..operators.keyed import duplicate_keys, latest_per_key
from ..store import Store, _fs_and_path


def pairs_to_documents(df: DataFrame, key: str | list[str], value: str, id_wins: str = "key") -> DataFrame:
    """Key/value rows as documents: the key (one column, or a struct of several) becomes ``_id``.

    A struct value is inlined as the document's fields; any other value goes
    under ``value``.  When an inlined value carries its own ``_id``,
    ``id_wins='value'`` keeps it and ``'key'`` overrides it with the key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    kid = F.col(keys[0]) if len(keys) == 1 else F.struct(*[F.col(k) for k in keys])
    vtype = df.schema[value].dataType
    if isinstance(vtype, T.StructType):
        names = [f.name for f in vtype.fields]
        idc = kid
        if "_id" in names and id_wins == "value":
            idc = F.coalesce(F.col(value).getField("_id"), kid)
        rest = [F.col(value).getField(n).alias(n) for n in names if n != "_id"]
        return df.select(idc.alias("_id"), *rest)
    return df.select(kid.alias("_id"), F.col(value).alias("value"))


def load_keyed_table(rows: DataFrame, schema, key: str | list[str], order: list[str]) -> DataFrame:
    """Rows cast to the declared ``schema`` and keyed: one row per key, the greatest ``order`` winning.

    Casts are strict-but-safe (``try_cast``): a value that does not fit its
    column becomes null rather than failing the load.  Loading the same rows
    twice gives the same table.
    """
    from pyspark.sql.types import StructType, _parse_datatype_string
    st = schema if isinstance(schema, StructType) else _parse_datatype_string(schema)
    typed = rows.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in st.fields])
    return latest_per_key(typed, key, order)


def insert_with_id(df: DataFrame, id_col: str | None = None) -> DataFrame:
    """Documents whose ``_id`` is taken from ``id_col``; without one every row gets a fresh unique id."""
    if id_col:
        return df.select(F.col(id_col).alias("_id"), *[c for c in df.columns if c != id_col])
    return df.select(F.expr("uuid()").alias("_id"), *df.columns)


def with_generated_ids(df: DataFrame, name: str = "_id") -> DataFrame:
    """Every row, copies kept, under an id of 24 hexadecimal digits made from its values.

    The id is a digest of the row and its number among equal rows, so the same
    rows get the same ids in whatever order and portions they are read, and
    however often a task runs.  Equal rows are counted before they are spread
    out again, so many copies of one row do not meet in one task.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    digest = F.md5(order_key(row, df.select(row.alias("r")).schema["r"].dataType))
    same = df.groupBy(digest.alias("_digest")).agg(F.first(row).alias("_row"), F.count("*").alias("_copies"))
    numbered = same.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return numbered.select(F.substring(F.md5(F.concat_ws(":", "_digest", "_copy")), 1, 24).alias(name), "_row.*")


def write_unique(store: Store, name: str, df: DataFrame, key: str | list[str], on_duplicate: str = "drop",
                 order: list[str] | None = None, sparse: bool = False) -> DataFrame:
    """Write ``df`` under a unique index on ``key`` (one column or several), in key order.

    ``on_duplicate='drop'`` keeps one row per key (rows sharing a key are
    assumed to be copies); ``'fail'`` raises before writing anything.  With
    ``sparse`` rows whose key is entirely null are not indexed: they are all
    kept and never conflict.  Range partitioning on the key feeds both the
    deduplication and the sorted files, so there is a single shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    no_key = F.lit(True)
    for k in keys:
        no_key = no_key & F.col(k).isNull()
    indexed, loose = (df.where(~no_key), df.where(no_key)) if sparse else (df, None)
    if on_duplicate == "fail":
        dup = duplicate_keys(indexed, keys).limit(1).collect()
        if dup:
            raise ValueError(f"duplicate key {tuple(dup[0][k] for k in keys)!r} under a unique index")
    elif on_duplicate != "drop":
        raise ValueError("on_duplicate must be 'drop' or 'fail'")
    unique = indexed.repartitionByRange(*keys).dropDuplicates(keys)
    if loose is not None:
        unique = unique.unionByName(loose)
    return store.replace(name, unique, sort_within=order or keys)


def insert_select(spark, table: str, location: str, schema: str, query: str, overwrite: bool = True) -> DataFrame:
    """``INSERT OVERWRITE`` (or ``INSERT INTO``) an external Parquet table from a SQL ``SELECT``."""
    fs, path = _fs_and_path(spark, location)
    fs.mkdirs(path)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({schema}) USING parquet LOCATION '{location}'")
    spark.sql(f"INSERT {'OVERWRITE' if overwrite else 'INTO'} TABLE {table} {query}")
    return spark.table(table)
