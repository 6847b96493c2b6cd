"""Edge lists written as text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import whitespace_tokens


def parse_edges(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Directed edges ``(src, dst)`` from lines of white-space separated tokens.

    The first token is the source and the second the target, both kept as
    text; further tokens are ignored and lines with fewer than two tokens give
    no edge.  Repeats, parallel edges and self-loops are all kept.
    """
    keep = keep or []
    tok = lines.select(*keep, whitespace_tokens(line_col).alias("_t"))
    return (tok.where(F.size("_t") >= 2)
            .select(*keep, F.col("_t")[0].alias("src"), F.col("_t")[1].alias("dst")))
