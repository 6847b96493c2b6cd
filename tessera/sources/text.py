"""Text sources: files as lines, and text columns split into lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import split_lines


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one row per line (column ``value``)."""
    return spark.read.text(path)


def text_lines(df: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per line of each text, with the columns in ``keep`` carried along.

    Lines break at LF, CRLF or CR; a final terminator adds no empty line and a
    null or empty text has no lines.  Whole texts are split, never prefixes.
    """
    keep = keep or []
    return df.select(*keep, F.explode(split_lines(text_col)).alias("line"))
