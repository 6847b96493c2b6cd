"""Delimited text and JSON-lines sources with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.delimited import from_field


def scan_delimited(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = ",",
                   header: bool = False, mode: str = "PERMISSIVE") -> DataFrame:
    """Headerless (or headed) delimited files read with supplied column names and types.

    With an all-string schema every value is kept as text; ``mode='FAILFAST'``
    makes a malformed line fail the job instead of becoming nulls.
    """
    return (spark.read.schema(schema).option("sep", sep).option("header", str(header).lower())
            .option("mode", mode).csv(path))


def read_archive(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Headerless tab-separated files written by ``write_archive``, with the supplied names and types."""
    st = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    fields = spark.read.option("lineSep", "\n").text(path).select(F.split("value", "\t", -1).alias("f"))
    return fields.select(*[from_field(F.col("f")[i], f.dataType).alias(f.name) for i, f in enumerate(st.fields)])


def ingest_json(spark: SparkSession, path: str, schema: T.StructType | str,
                corrupt_column: str | None = None) -> DataFrame:
    """JSON-lines documents read with a declared schema; unparsable lines become nulls
    (kept whole in ``corrupt_column`` when one is named)."""
    st = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    if corrupt_column and corrupt_column not in st.names:
        st = T.StructType(st.fields + [T.StructField(corrupt_column, T.StringType())])
    reader = spark.read.schema(st).option("mode", "PERMISSIVE")
    if corrupt_column:
        reader = reader.option("columnNameOfCorruptRecord", corrupt_column)
    return reader.json(path)


def import_json_lines(spark: SparkSession, path: str, schema: T.StructType | str, quarantine: str,
                      timestamp_format: str | None = None) -> DataFrame:
    """Documents of the whole JSON lines under ``path``, with the declared types.

    A line that is cut off, or whose values don't fit the types, gives no row.
    It is written to text files under ``quarantine`` as it stands.
    """
    st = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    broken = "broken_line"
    while broken in st.names:
        broken += "_"
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": broken}
    if timestamp_format:
        options["timestampFormat"] = timestamp_format
    doc = F.from_json("value", T.StructType([*st.fields, T.StructField(broken, T.StringType())]), options)
    lines = spark.read.option("lineSep", "\n").text(path).withColumn("doc", doc)
    whole = F.col("doc").isNotNull() & F.col("doc")[broken].isNull()
    lines.where(~whole).select("value").write.mode("overwrite").option("lineSep", "\n").text(quarantine)
    return lines.where(whole).select(*(F.col("doc")[f.name].alias(f.name) for f in st.fields))


def parse_json_column(df: DataFrame, col: str, schema: T.StructType | str, alias: str = "doc") -> DataFrame:
    """A JSON text column parsed into a struct of the declared schema (invalid text gives null)."""
    return df.withColumn(alias, F.from_json(F.col(col), schema))
