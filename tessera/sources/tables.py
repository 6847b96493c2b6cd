"""Loading the input tables of a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table (a Parquet file or folder named ``<name>.parquet``)."""
    return spark.read.parquet(table_path(data_dir, name))


def scan_table(spark: SparkSession, fmt: str, options: dict[str, str] | None = None,
               columns: list[str] | None = None, path: str | None = None) -> DataFrame:
    """Full scan of any Spark data source (a file format or a connector), keeping ``columns``.

    Selecting the columns in the same plan lets the source prune everything else.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    df = reader.load(path) if path else reader.load()
    return df.select(*columns) if columns else df


def scan_collection(spark: SparkSession, fmt: str, schema, options: dict[str, str] | None = None,
                    path: str | None = None) -> DataFrame:
    """Scan nested documents with a declared schema (no sampling); fields outside it are skipped."""
    reader = spark.read.format(fmt).schema(schema).options(**(options or {}))
    return reader.load(path) if path else reader.load()
