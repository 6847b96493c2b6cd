"""Joins whose keys may be hot: both sides of a hot key are cut into blocks.

A plain equi-join sends every row of one key to one task, and when both sides
hold many rows for that key the task must produce all of their combinations.
Here each key is first sized on both sides.  A key with more than
``block_rows`` rows on a side is split into ``ceil(rows / block_rows)`` blocks
on that side (rows assigned by a hash of their id), and the other side's rows
of that key are copied once per block.  Every task then joins at most
``block_rows x block_rows`` combinations, and all combinations of a hot key
are still produced exactly once, spread over many tasks.  Keys small on both
sides are not copied at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BLOCK_ROWS = 512


def blocked_join(left: DataFrame, right: DataFrame, keys: list[str],
                 left_id: str, right_id: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Inner join of ``left`` and ``right`` on ``keys`` with hot keys split into blocks.

    ``left_id`` / ``right_id`` name a column of each side used to spread its
    rows over blocks.  The result has the columns of both sides (key columns
    once) and no helper columns.
    """
    nl = left.groupBy(*keys).agg(F.count(F.lit(1)).alias("_nl"))
    nr = right.groupBy(*keys).agg(F.count(F.lit(1)).alias("_nr"))
    hot = (nl.join(nr, keys)
           .select(*keys,
                   F.ceil(F.col("_nl") / block_rows).cast("int").alias("_sl"),
                   F.ceil(F.col("_nr") / block_rows).cast("int").alias("_sr"))
           .where((F.col("_sl") > 1) | (F.col("_sr") > 1)))
    one = F.lit(1)
    lh = left.join(hot, keys, "left")
    sl, sr = F.coalesce(F.col("_sl"), one), F.coalesce(F.col("_sr"), one)
    lh = (lh.withColumn("_a", F.pmod(F.xxhash64(F.col(left_id)), sl).cast("int"))
          .withColumn("_b", F.explode(F.sequence(F.lit(0), sr - 1)))
          .drop("_sl", "_sr"))
    rh = right.join(hot, keys, "left")
    rh = (rh.withColumn("_b", F.pmod(F.xxhash64(F.col(right_id)), sr).cast("int"))
          .withColumn("_a", F.explode(F.sequence(F.lit(0), sl - 1)))
          .drop("_sl", "_sr"))
    return lh.join(rh, keys + ["_a", "_b"]).drop("_a", "_b")
