"""Reading folders of binary document dumps in parallel.

Dump files have no sync markers, so a reader cannot start at an arbitrary
byte.  Ingest therefore runs in two distributed stages:

1. one task per file hops over the documents' length prefixes (reading four
   bytes per document, never the bodies) and cuts the file into byte ranges
   of about ``split_bytes`` that start and end on document boundaries;
2. the ranges are spread over tasks and decoded in parallel into rows of the
   declared schema.

Compressed files (chosen by extension) cannot be cut and are read by one
task each.  Hidden files (names starting with ``.`` or ``_``) are skipped by
Spark's file listing.

Python workers must be able to open the paths for this (a local path in local
mode, a shared mount on a cluster).  Dumps on any other storage that the session
reaches go through Spark's own reader, which hands each file to one task whole;
:func:`~tessera.sinks.dumps.write_dump` bounds the files it writes for that.
"""

from __future__ import annotations

import bz2
import datetime as dt
import gzip
import lzma
import os
import re
from collections.abc import Callable, Iterator
from itertools import islice
from urllib.parse import unquote, urlparse

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from .bson import decode, iter_documents

# Default and smallest byte size of one read range.
DEFAULT_SPLIT_BYTES = 64 * 1024 * 1024
MIN_SPLIT_BYTES = 1024 * 1024
# Dump file names: a .bson suffix (any case), optionally followed by a compression suffix.
DUMP_NAME = re.compile(r"(?i)\.bson(\.(gz|gzip|bz2|zst|zstd|xz))?$")
COMPRESSED_NAME = re.compile(r"(?i)\.(gz|gzip|bz2|zst|zstd|xz)$")
RANGE_SCHEMA = "path string, start bigint, end bigint, codec string"


def local_path(uri: str) -> str:
    u = urlparse(uri)
    if u.scheme in ("", "file"):
        return unquote(u.path)
    raise ValueError(f"dump files must be on a path Python tasks can open, not {uri!r}")


def is_local(uri: str) -> bool:
    """Whether Python tasks can open the path."""
    return urlparse(uri).scheme in ("", "file")


def codec_of(name: str) -> str:
    m = DUMP_NAME.search(name)
    ext = (m.group(2) or "").lower() if m else ""
    return {"gzip": "gz", "zstd": "zst"}.get(ext, ext) or "none"


def open_decompressed(path, codec: str):
    """The plain bytes of a file, given as a path or as an open binary stream."""
    if codec == "none":
        return path if hasattr(path, "read") else open(path, "rb")
    if codec == "gz":
        return gzip.open(path, "rb")
    if codec == "bz2":
        return bz2.open(path, "rb")
    if codec == "xz":
        return lzma.open(path, "rb")
    if codec == "zst":
        import zstandard
        return zstandard.ZstdDecompressor().stream_reader(path if hasattr(path, "read") else open(path, "rb"), closefd=True, read_across_frames=True)
    raise ValueError(f"unknown codec {codec!r}")


def dump_files(spark: SparkSession, path: str, stock_filter: bool = True) -> DataFrame:
    """``(path, length)`` of the dump files under ``path`` (recursively), without reading their bytes."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(path).select("path", "length"))
    if stock_filter:
        files = files.where(files["path"].rlike(DUMP_NAME.pattern))
    return files


def _hop(batches: Iterator[pd.DataFrame], split_bytes: int) -> Iterator[pd.DataFrame]:
    for files in batches:
        out = []
        for uri, length in zip(files["path"], files["length"]):
            codec = codec_of(uri)
            if codec != "none":
                out.append((uri, 0, -1, codec))
                continue
            p = local_path(uri)
            start = pos = 0
            with open(p, "rb") as fh:
                while pos < length:
                    fh.seek(pos)
                    head = fh.read(4)
                    n = int.from_bytes(head, "little", signed=True) if len(head) == 4 else -1
                    if n < 5 or pos + n > length:
                        raise ValueError(f"{uri}: broken document length at byte {pos}")
                    pos += n
                    if pos - start >= split_bytes:
                        out.append((uri, start, pos, codec))
                        start = pos
            if pos > start:
                out.append((uri, start, pos, codec))
        yield pd.DataFrame(out, columns=["path", "start", "end", "codec"])


def split_ranges(files: DataFrame, split_bytes: int = DEFAULT_SPLIT_BYTES) -> DataFrame:
    """Cut every dump file into document-aligned ``(path, start, end, codec)`` ranges."""
    return files.mapInPandas(lambda it: _hop(it, split_bytes), RANGE_SCHEMA)


def _converter(t: T.DataType) -> Callable:
    """Function that gives a decoded value in the declared type, or None when it does not fit."""
    if isinstance(t, T.StringType):
        return lambda v: v if isinstance(v, str) else None
    if isinstance(t, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        top = 2 ** ({T.LongType: 64, T.IntegerType: 32, T.ShortType: 16, T.ByteType: 8}[type(t)] - 1)
        return lambda v: v if isinstance(v, int) and not isinstance(v, bool) and -top <= v < top else None
    if isinstance(t, (T.DoubleType, T.FloatType)):
        return lambda v: float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
    if isinstance(t, T.BooleanType):
        return lambda v: v if isinstance(v, bool) else None
    if isinstance(t, (T.TimestampType, T.TimestampNTZType)):
        return lambda v: v if isinstance(v, dt.datetime) else None
    if isinstance(t, T.DateType):
        return lambda v: v.date() if isinstance(v, dt.datetime) else None
    if isinstance(t, T.BinaryType):
        return lambda v: v if isinstance(v, bytes) else None
    if isinstance(t, T.ArrayType):
        element = _converter(t.elementType)
        return lambda v: [element(x) for x in v] if isinstance(v, list) else None
    if isinstance(t, T.MapType):
        value = _converter(t.valueType)
        return lambda v: {k: value(x) for k, x in v.items()} if isinstance(v, dict) else None
    if isinstance(t, T.StructType):
        document, binary, reference = document_converter(t), t.names == ["subtype", "data"], t.names == ["ref", "id"]

        def struct(v):
            if binary and isinstance(v, bytes):
                return {"subtype": getattr(v, "subtype", 0), "data": bytes(v)}
            if reference and isinstance(v, dict) and "$ref" in v:
                v = {"ref": v["$ref"], "id": v.get("$id")}
            return document(v) if isinstance(v, dict) else None

        return struct
    return lambda v: None


def document_converter(schema: T.StructType) -> Callable[[dict], dict]:
    """Function that gives a decoded document the fields of ``schema``; types are looked at once, not per document."""
    fields = [(f.name, _converter(f.dataType)) for f in schema.fields]
    return lambda doc: {name: convert(doc.get(name)) for name, convert in fields}


def decode_ranges(ranges: DataFrame, schema: T.StructType, batch_rows: int = 4096) -> DataFrame:
    """Decode each range into rows of ``schema``; absent or mistyped fields read as null."""
    arrow_schema = to_arrow_schema(schema)
    names = schema.names
    conform = document_converter(schema)

    def flush(rows):
        return pa.RecordBatch.from_pydict(
            {n: [r[n] for r in rows] for n in names}, schema=arrow_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                p, start, end, codec = local_path(r["path"]), r["start"], r["end"], r["codec"]
                with open_decompressed(p, codec) as fh:
                    if codec == "none":
                        fh.seek(start)
                    limit = None if end < 0 else end - start
                    rows = []
                    for raw in iter_documents(fh, limit):
                        rows.append(conform(decode(raw)))
                        if len(rows) >= batch_rows:
                            yield flush(rows)
                            rows = []
                    if rows:
                        yield flush(rows)

    return ranges.mapInArrow(run, schema)


def read_dump(spark: SparkSession, path: str, schema: T.StructType, batch_rows: int = 4096) -> DataFrame:
    """Read the dump files under a path or URI of any storage the session reaches.

    One task holds a whole file, of at most 2 GB.  Hidden files are skipped.
    References are read as ``ref`` and ``id``, binaries also as ``subtype`` and ``data``.
    """
    arrow_schema = to_arrow_schema(schema)
    conform = document_converter(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                suffix = COMPRESSED_NAME.search(uri)
                codec = codec_of(f".bson{suffix[0]}") if suffix else "none"
                with open_decompressed(pa.BufferReader(content.as_buffer()), codec) as stream:
                    documents = iter_documents(stream)
                    while rows := [conform(decode(d)) for d in islice(documents, batch_rows)]:
                        yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInArrow(run, schema)


def ingest_dump(spark: SparkSession, path: str, schema: T.StructType,
                split_bytes: int = DEFAULT_SPLIT_BYTES, stock_filter: bool = True) -> DataFrame:
    """Read every dump file under ``path`` into a DataFrame with the declared ``schema``.

    Like Spark's own file splits, a range is at most ``split_bytes`` and at
    most the total size divided by the cluster's cores (but not under 1 MiB),
    so a few small files still spread over every core.  Many small files share
    a task up to that size, with a few tasks per core at least.  Files on
    storage that Python tasks cannot open are read whole.
    """
    if not is_local(path):
        return read_dump(spark, path, schema)
    files = dump_files(spark, path, stock_filter)
    total = files.agg(F.sum("length")).first()[0] or 0
    cores = spark.sparkContext.defaultParallelism
    split_bytes = min(split_bytes, max(MIN_SPLIT_BYTES, total // max(cores, 1)))
    ranges = split_ranges(files, split_bytes)
    from ..session import ensure_checkpoint_dir
    ensure_checkpoint_dir(spark)
    ranges = ranges.checkpoint(eager=True)
    n = max(1, min(ranges.count(), max(4 * cores, total // split_bytes)))
    return decode_ranges(ranges.repartition(n), schema)


def ingest_dump_folder(spark: SparkSession, path: str, schema: T.StructType,
                       split_bytes: int = DEFAULT_SPLIT_BYTES) -> DataFrame:
    """Read a folder of plain and compressed dumps (codec by file extension); hidden files are skipped."""
    if is_local(path) and not os.path.isdir(local_path(path)):
        raise FileNotFoundError(path)
    return ingest_dump(spark, path, schema, split_bytes)
