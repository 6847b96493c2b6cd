"""Binary document dump jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..sinks.dumps import export_dump
from ..sources.dumps import ingest_dump
from ..sources.tables import read_table
from ..store import Store

# Declared schema people are read back with.
PEOPLE_SCHEMA = T.StructType([
    T.StructField("person_id", T.LongType()),
    T.StructField("first", T.StringType()),
    T.StructField("last", T.StringType()),
    T.StructField("age", T.DoubleType()),
    T.StructField("cars", T.ArrayType(T.StringType())),
])


def people_dump_round_trip(spark: SparkSession, data_dir: str, max_file_bytes: int = 4 * 1024 * 1024,
                           split_bytes: int = 1024 * 1024) -> DataFrame:
    """Export people to dump files, then ingest them back in parallel with the declared schema."""
    folder = f"{Store.for_dataset(spark, data_dir).location('people_dump')}/{uuid.uuid4().hex}"
    people = read_table(spark, data_dir, "people").select(*PEOPLE_SCHEMA.names)
    export_dump(people, folder, max_file_bytes=max_file_bytes)
    return ingest_dump(spark, folder, PEOPLE_SCHEMA, split_bytes=split_bytes)


PEOPLE_DUMP_ROUND_TRIP_SQL = "SELECT person_id, first, last, age, cars FROM people"
