"""Bag unions of tagged or filtered inputs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_tagged(frames: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Bag union of several results, each row tagged with the name of its frame."""
    out = None
    for tag, df in frames.items():
        t = df.select(F.lit(tag).alias(tag_col), *df.columns)
        out = t if out is None else out.unionByName(t)
    if out is None:
        raise ValueError("union_tagged needs at least one frame")
    return out


def union_sources(sources: Iterable[tuple[DataFrame, Column | None, list[str] | None]]) -> DataFrame:
    """Bag union of sources, each with its own filter and projection; missing columns become null."""
    out = None
    for df, cond, cols in sources:
        part = df.where(cond) if cond is not None else df
        if cols:
            part = part.select(*cols)
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    if out is None:
        raise ValueError("union_sources needs at least one source")
    return out
