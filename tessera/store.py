"""A collection store: named tables kept as versioned Parquet folders.

A *collection* is the file-backed stand-in for a document collection or a
keyed table.  Each write that replaces a collection goes to a new version
folder; readers see the newest version whose Spark job committed (its
``_SUCCESS`` marker exists).  The previous version therefore stays readable
until the new one is complete, which is what "keep the old table until the
write succeeds" and "a retry starts from the old table" need.  Appends add
files to the newest version through Spark's own commit protocol.

Old versions are never deleted by the library; retention is the operator's
choice (for example a periodic job that keeps the newest few).
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from .session import dataset_key, store_root


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def committed_folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Folders directly under ``path`` whose name starts with ``prefix`` and whose Spark job committed."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    found = [st.getPath() for st in fs.listStatus(p) if st.isDirectory()]
    return sorted(f"{path.rstrip('/')}/{f.getName()}" for f in found if f.getName().startswith(prefix) and fs.exists(new_path(f, "_SUCCESS")))


class Store:
    """Named collections under one root folder, separated per input dataset."""

    def __init__(self, spark: SparkSession, root: str | None = None, namespace: str | None = None):
        self.spark = spark
        base = (root or store_root(spark)).rstrip("/")
        self.root = f"{base}/{namespace}" if namespace else base

    @classmethod
    def for_dataset(cls, spark: SparkSession, data_dir: str) -> "Store":
        """The store whose collections belong to the tables in ``data_dir``."""
        return cls(spark, namespace=dataset_key(data_dir))

    def location(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str) -> list[str]:
        return [f.rpartition("/")[2] for f in committed_folders(self.spark, self.location(name), "v")]

    def latest_path(self, name: str) -> str | None:
        versions = self._versions(name)
        return f"{self.location(name)}/{versions[-1]}" if versions else None

    def exists(self, name: str) -> bool:
        return self.latest_path(name) is not None

    def _new_version_path(self, name: str) -> str:
        """A new version folder numbered one past every version present, committed or not.

        The number orders versions; the random suffix keeps concurrent writers
        apart.  The creation time is kept for operators reading the folder names.
        """
        fs, p = _fs_and_path(self.spark, self.location(name))
        seq = 0
        if fs.exists(p):
            for st in fs.listStatus(p):
                n = st.getPath().getName()
                if st.isDirectory() and n.startswith("v") and n[1:13].isdigit():
                    seq = max(seq, int(n[1:13]) + 1)
        stamp = f"{int(time.time() * 1000):015d}"
        return f"{self.location(name)}/v{seq:012d}-{stamp}-{uuid.uuid4().hex[:8]}"

    def read(self, name: str) -> DataFrame:
        path = self.latest_path(name)
        if path is None:
            raise FileNotFoundError(f"collection {name!r} has no committed version under {self.root}")
        return self.spark.read.parquet(path)

    def replace(self, name: str, df: DataFrame, sort_within: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the new version of ``name`` and return it read back.

        The earlier version stays in place and readable until this write commits.
        """
        path = self._new_version_path(name)
        if sort_within:
            df = df.sortWithinPartitions(*sort_within)
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def create_empty(self, name: str, schema: StructType) -> DataFrame:
        """Start ``name`` as an empty collection with ``schema`` (a drop, as readers see it).

        Earlier versions stay on disk but are no longer the newest committed one.
        """
        return self.replace(name, self.spark.createDataFrame([], schema))

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append every row of ``df`` to the newest version of ``name`` (created when absent)."""
        path = self.latest_path(name)
        if path is None:
            return self.replace(name, df)
        df.write.mode("append").parquet(path)
        return self.spark.read.parquet(path)
