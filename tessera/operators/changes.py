"""Compare two versions of a keyed table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def changed_rows(before: DataFrame, after: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Rows of ``after`` that are new or differ: ``(key, kind, fields)``.

    ``kind`` is ``inserted`` or ``updated``, ``fields`` the differing ones of
    ``fields`` in their order; an inserted row is compared with one of nulls.
    Two nulls are equal, and a null list equals an empty one.  Keys are unique
    in both tables and not null; rows missing from ``after`` are not reported.
    """
    def value(side: str, name: str) -> Column:
        column = F.col(f"{side}.`{name}`")
        return F.coalesce(column, F.array()) if isinstance(after.schema[name].dataType, T.ArrayType) else column

    old = before.select(key, *fields, F.lit(True).alias("_known")).alias("old")
    pairs = after.select(key, *fields).alias("new").join(old, F.col(f"new.`{key}`") == F.col(f"old.`{key}`"), "left")
    differing = F.array_compact(F.array(*[F.when(~value("new", f).eqNullSafe(value("old", f)), f) for f in fields]))
    found = pairs.select(F.col(f"new.`{key}`"), F.when(F.col("_known"), "updated").otherwise("inserted").alias("kind"), differing.alias("fields"))
    return found.where((F.col("kind") == "inserted") | (F.size("fields") > 0))
