"""Keyed-table helpers: latest row per key, uniqueness checks, dense ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | list[str], order: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (nulls lowest).

    A plain aggregation (the greatest struct of the other columns), so rows are
    pre-reduced on the map side and shuffled with each column once.  Loading the
    same rows twice, or with repeats, gives the same table.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = df.columns
    rest = [c for c in cols if c not in keys and c not in order]
    found = df.groupBy(*keys).agg(F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_r"))
    return found.select(*[F.col(c) if c in keys else F.col(f"_r.{c}") for c in cols])


def duplicate_keys(df: DataFrame, key: str | list[str]) -> DataFrame:
    """Keys held by more than one row, with their row count."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
