"""Intermediate tables on storage that every executor can read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tessera.session import ensure_checkpoint_dir


def staged(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the session's checkpoint folder and read it back.

    The result no longer depends on the executors that computed it, and later
    steps that read it twice do not compute it twice.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/stage-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
