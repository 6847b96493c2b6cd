"""Writing binary document dumps through a Python data source.

Each task writes its rows to hidden in-progress files in the target folder;
the files are renamed to their final names only when Spark commits the
whole job, and a failed job removes the in-progress files it made.  Readers
never see a partial dump.  The target folder must be a path that both the
executors' Python workers and the driver can open (local in local mode, a
shared mount on a cluster).
"""

from __future__ import annotations

import bz2
import gzip
import lzma
import os
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from ..sources.bson import ObjectId, Typed, encode, iter_documents
from ..sources.dumps import local_path, open_decompressed, split_ranges

FORMAT = "tessera_dump"
# File suffix written for each codec.
CODEC_SUFFIX = {"none": ".bson", "gz": ".bson.gz", "bz2": ".bson.bz2", "xz": ".bson.xz", "zst": ".bson.zst"}
_OID = re.compile(r"^[0-9a-fA-F]{24}$")


def plain_values(column: pa.Array) -> list:
    """The Python values of an Arrow column, whole columns at a time where Arrow's own conversion goes value by value."""
    kind = column.type
    if pa.types.is_struct(kind) and kind.num_fields:
        names = [f.name for f in kind]
        rows = [dict(zip(names, row)) for row in zip(*map(plain_values, column.flatten()))]
        return [r if known else None for r, known in zip(rows, column.is_valid().to_numpy(zero_copy_only=False))] if column.null_count else rows
    if pa.types.is_string(kind) or pa.types.is_binary(kind) or (pa.types.is_integer(kind) and not column.null_count):
        return column.to_numpy(zero_copy_only=False).tolist()
    if pa.types.is_timestamp(kind):
        return column.cast(pa.timestamp(kind.unit)).to_pylist()
    return column.to_pylist(maps_as_pydicts="strict")


def _open_out(path: str, codec: str):
    if codec == "none":
        return open(path, "wb")
    if codec == "gz":
        return gzip.open(path, "wb")
    if codec == "bz2":
        return bz2.open(path, "wb")
    if codec == "xz":
        return lzma.open(path, "wb")
    if codec == "zst":
        import zstandard
        return zstandard.ZstdCompressor().stream_writer(open(path, "wb"), closefd=True)
    raise ValueError(f"unknown codec {codec!r}")


@dataclass
class DumpFiles(WriterCommitMessage):
    files: list = field(default_factory=list)


class _Writer(DataSourceArrowWriter):
    def __init__(self, options: dict):
        self.folder = local_path(options["path"])
        self.codec = options.get("codec", "none")
        self.max_bytes = int(options.get("max_file_bytes", "0"))
        self.object_ids = [c for c in options.get("object_ids", "").split(",") if c]
        self.ranges = options.get("input", "rows") == "ranges"

    def _names(self):
        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        tag = uuid.uuid4().hex[:12]
        n = 0
        while True:
            final = f"part-{part:05d}-{n:04d}-{tag}{CODEC_SUFFIX[self.codec]}"
            yield os.path.join(self.folder, f".{final}.inprogress"), os.path.join(self.folder, final)
            n += 1

    def _doc(self, row: dict) -> dict:
        for c in self.object_ids:
            v = row.get(c)
            if isinstance(v, str) and _OID.match(v):
                row[c] = ObjectId(v.lower())
        return row

    def _cut_compressed(self, row: dict, names) -> list[tuple[str, str]]:
        """Cut a compressed dump, which can only be read from its start, at document boundaries."""
        done, out, size = [], None, 0
        with open_decompressed(local_path(row["path"]), row["codec"]) as src:
            for document in iter_documents(src, None):
                if out is None or (self.max_bytes and size >= self.max_bytes):
                    if out is not None:
                        out.close()
                    done.append(next(names))
                    out, size = _open_out(done[-1][0], self.codec), 0
                out.write(document)
                size += len(document)
        if out is not None:
            out.close()
        return done

    def write(self, iterator: Iterator[pa.RecordBatch]) -> DumpFiles:
        os.makedirs(self.folder, exist_ok=True)
        names = self._names()
        done, out, size, current = [], None, 0, None
        try:
            for batch in iterator:
                for row in plain_values(batch.to_struct_array()):
                    if self.ranges and row["codec"] != "none":
                        done += self._cut_compressed(row, names)
                        continue
                    if self.ranges:
                        tmp, final = next(names)
                        with open(local_path(row["path"]), "rb") as src, _open_out(tmp, self.codec) as dst:
                            src.seek(row["start"])
                            left = row["end"] - row["start"]
                            while left > 0:
                                chunk = src.read(min(left, 1 << 20))
                                if not chunk:
                                    raise ValueError(f"{row['path']}: range ends past the file")
                                dst.write(chunk)
                                left -= len(chunk)
                        done.append((tmp, final))
                        continue
                    data = encode(self._doc(row))
                    if out is None or (self.max_bytes and size + len(data) > self.max_bytes and size > 0):
                        if out is not None:
                            out.close()
                            done.append(current)
                        current = next(names)
                        out, size = _open_out(current[0], self.codec), 0
                    out.write(data)
                    size += len(data)
            if out is not None:
                out.close()
                done.append(current)
                out = None
        except BaseException:
            if out is not None:
                out.close()
                done.append(current)
            for tmp, _ in done:
                if os.path.exists(tmp):
                    os.remove(tmp)
            raise
        return DumpFiles(files=done)

    def commit(self, messages) -> None:
        for m in messages:
            for tmp, final in m.files:
                os.replace(tmp, final)

    def abort(self, messages) -> None:
        for m in messages:
            if m is None:
                continue
            for tmp, _ in m.files:
                if os.path.exists(tmp):
                    os.remove(tmp)


class DumpDataSource(DataSource):
    """``df.write.format('tessera_dump')``: rows (or byte ranges of other dumps) to dump files."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self):
        return "path string, start bigint, end bigint, codec string"

    def writer(self, schema, overwrite: bool) -> _Writer:
        return _Writer(self.options)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(DumpDataSource)


def write_dump(df: DataFrame, path: str, types: dict[str, str] | None = None, codec: str = "none", max_documents: int = 100_000) -> None:
    """Write every row as one document to dump files under a path or URI of any storage the session reaches.

    ``types`` names the columns stored as special values, by a key of
    :data:`tessera.sources.bson.TYPED`: for example ``reference`` for a struct of
    ``ref`` and ``id``.  A file holds at most ``max_documents`` documents, so that
    one task can read it whole.  ``codec`` is none, gzip, bzip2 or zstd.  The
    folder must not exist yet.

    Every document ends with a zero byte, so Spark's text writer, with a zero
    byte as line end, writes a valid dump and brings its commit protocol along.
    """
    typed = dict(types or {})

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in plain_values(batch.to_struct_array()):
                out.append(encode({k: Typed(typed[k], v) if k in typed else v for k, v in row.items()})[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["document"])

    (df.mapInArrow(documents, "document binary").select(F.col("document").cast("string").alias("value"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", max_documents).option("compression", codec).text(path))


def export_dump(df: DataFrame, path: str, codec: str = "none", max_file_bytes: int = 0,
                object_ids: list[str] | None = None) -> None:
    """Write every row of ``df`` as one document into dump files under ``path`` (one or more per task).

    ``object_ids`` names text columns stored as object ids when they hold 24
    hex digits.  Timestamps are stored with millisecond precision.  An input
    with fewer partitions than the cluster has cores is spread out first, so
    the encoding work uses every core.
    """
    spark = df.sparkSession
    register(spark)
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        df = df.repartition(cores)
    (df.write.format(FORMAT).mode("append")
     .option("codec", codec).option("max_file_bytes", str(max_file_bytes))
     .option("object_ids", ",".join(object_ids or []))
     .save(path))


def rechunk_dump(spark: SparkSession, src: str, dst: str, target_bytes: int, codec: str = "gz") -> None:
    """Cut all dumps under ``src``, plain and compressed, at document boundaries into files of about ``target_bytes``
    (before compression), each compressed separately with ``codec``, written under ``dst``."""
    from ..sources.dumps import dump_files
    ranges = split_ranges(dump_files(spark, src), target_bytes)
    register(spark)
    (ranges.repartition(max(1, int(spark.conf.get("spark.sql.shuffle.partitions"))))
     .write.format(FORMAT).mode("append").option("codec", codec).option("input", "ranges")
     .option("max_file_bytes", str(target_bytes)).save(dst))
