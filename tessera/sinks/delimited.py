"""Delimited text sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.delimited import to_field


def write_archive(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write every row to headerless tab-separated text files that lose nothing.

    Columns are texts, numbers, booleans, dates and timestamps.  The folder must not exist yet.
    """
    fields = [to_field(F.col(f"`{f.name}`"), f.dataType) for f in df.schema]
    df.select(F.concat_ws("\t", *fields).alias("value")).write.option("lineSep", "\n").option("compression", compression).text(path)
